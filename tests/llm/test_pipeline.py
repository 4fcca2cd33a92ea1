"""End-to-end pipeline tests. All test documents, including the email address, are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_TEXT,
    documents,
    generate_prose,
    make_document_rows,
    write_corpus,
)


def test_stages_consume_upstream_output_and_rerun_skips_completed_stages(
    spark, tmp_path
):
    clean_texts = [generate_prose(n, 100 + 7 * n) for n in range(120)] + [
        generate_prose("long", 5_000)
    ]
    pii_text = (
        f"{generate_prose('p')} write to someone@example.com {generate_prose('q')}"
    )
    leaked_text = f"{generate_prose('l')} {BENCHMARK_TEXT}"
    duplicate_texts = [clean_texts[3], clean_texts[-1] + " coda"]
    low_quality_texts = [
        generate_prose("j").replace(" ", "### "),
        "spam " * 200,
        "too short",
        "",
        None,
    ]
    texts = [*clean_texts, pii_text, leaked_text, *duplicate_texts, *low_quality_texts]
    rows = make_document_rows(texts)
    input_dir = write_corpus(tmp_path, rows + rows[:2], [(1, BENCHMARK_TEXT)])
    output_dir = str(tmp_path / "out")
    pieces = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        corpus_pipeline.read_stage(spark, output_dir, name) for name in stage_names
    ]
    source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    assert [df.count() - len(clean_texts) for df in stage_dfs] == [6, 2, 1, 1]
    expected_texts = [*clean_texts, pii_text.replace("someone@example.com", "[EMAIL]")]
    assert (
        brute_force.assert_valid_packing(pieces, dict(enumerate(expected_texts))) < 0.1
    )

    output_files = sorted(Path(output_dir).rglob("*.parquet"))
    assert sorted(
        corpus_pipeline.run(spark, input_dir, output_dir).collect()
    ) == sorted(pieces)
    assert sorted(Path(output_dir).rglob("*.parquet")) == output_files


def test_failed_run_preserves_output_and_changed_input_is_reprocessed(
    spark, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs

    def run_pipeline(condition):
        stages = [
            ("first", first_stage),
            ("last", lambda spark, docs, _: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), output_dir).count()

    output_dir = str(tmp_path / "out")
    write_corpus(tmp_path, make_document_rows(["a"]), [(1, BENCHMARK_TEXT)])
    assert run_pipeline("true") == 1

    write_corpus(tmp_path, make_document_rows(["a", "b"]), [(1, BENCHMARK_TEXT)])
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline("assert_true(doc_id = 0, 'made-up failure') IS NULL")
    assert corpus_pipeline.read_stage(spark, output_dir, "last").count() == 1
    assert run_pipeline("true") == 2 and len(calls) == 2


def test_all_stages_accept_empty_input_with_extra_columns(spark, tmp_path):
    input_dir = write_corpus(tmp_path, [], [(1, BENCHMARK_TEXT)])
    docs = documents(spark, [])
    *filtered_dfs, packed_df = (
        stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.isEmpty() and df.dtypes == docs.dtypes for df in filtered_dfs)
    assert packed_df.isEmpty()
