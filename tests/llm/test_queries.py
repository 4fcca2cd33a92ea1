"""Tests for every corpus query against brute force on ingested, edge-case and empty inputs."""

import zlib

import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows, run_checks_concurrently
from tests.limits import tiny_limits
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_ITEMS,
    make_edge_case_rows,
    make_document_rows,
    write_corpus,
)

QUERY_NAMES = (
    "quality_verdicts",
    "document_languages",
    "repeated_passages",
    "personal_data_spans",
    "near_duplicates",
    "packed_pieces",
    "benchmark_contamination",
    "stored_tokens",
    "document_licenses",
)


def check_query(spark, input_dir, name):
    docs = pq.read_table(f"{input_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] or "" for doc in docs}
    result_df = getattr(queries, name)(spark, input_dir)
    rows = result_df.collect()
    if name == "packed_pieces":
        padding_ratio = brute_force.assert_valid_packing(rows, texts)
        assert padding_ratio < 0.05 or {row.sequence_id for row in rows} == {0}
    elif name == "document_languages":
        actual = [(row.doc_id, row.held_out, row.lang_pred != "und") for row in rows]
        expected = [
            (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0, any(map(str.isalpha, text)))
            for doc_id, text in texts.items()
        ]
        assert_same_rows(actual, expected)
        assert all(0 <= row.score <= 1 for row in rows)
    elif name == "benchmark_contamination":
        items = list(
            zip(*pq.read_table(f"{input_dir}/benchmark.parquet").to_pydict().values())
        )
        assert_same_rows(rows, brute_force.benchmark_contamination(texts, items))
        assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, input_dir)
    else:
        expected = getattr(brute_force, name)(texts)
        num_columns = max(map(len, expected), default=0)
        assert_same_rows([row[:num_columns] for row in rows], expected)


@pytest.fixture(scope="module")
def landed_corpus(request, spark, small_tables):
    return run_checks_concurrently(
        request, lambda name: check_query(spark, small_tables, name)
    )


@pytest.fixture(scope="module")
def odd_corpus(request, spark, tmp_path_factory):
    input_dir = write_corpus(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_rows(), BENCHMARK_ITEMS
    )
    with tiny_limits():
        return run_checks_concurrently(
            request, lambda name: check_query(spark, input_dir, name)
        )


@pytest.fixture(scope="module")
def textless_corpus(request, spark, tmp_path_factory):
    input_dir = write_corpus(
        tmp_path_factory.mktemp("textless"),
        make_document_rows([None, ""]),
        BENCHMARK_ITEMS,
    )
    return run_checks_concurrently(
        request, lambda name: check_query(spark, input_dir, name)
    )


@pytest.fixture(scope="module")
def empty_corpus(request, spark, tmp_path_factory):
    input_dir = write_corpus(tmp_path_factory.mktemp("empty corpus"), [], [])
    return run_checks_concurrently(
        request, lambda name: check_query(spark, input_dir, name)
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_on_ingested_corpus(landed_corpus, name):
    landed_corpus[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_on_edge_cases_using_large_data_code_paths(odd_corpus, name):
    odd_corpus[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_on_empty_corpus(empty_corpus, name):
    empty_corpus[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_on_null_and_empty_texts(textless_corpus, name):
    textless_corpus[name].result()
