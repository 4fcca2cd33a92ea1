"""Tests for word-level encoding and token shard files, using synthetic text and a corrupt shard."""

import io
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import tasks
from holdfast.llm.ragged import Ragged
from holdfast.llm.token_files import to_arrow_uri, read_tokens, write_tokens
from holdfast.llm.token_format import (
    DOCUMENT_DTYPE,
    ShardLayout,
    ShardReader,
    write_shard,
)
from holdfast.llm.tokens import Encoder, vocabulary_path
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZs1é́  　\x85\x1c\0Σ語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), min_size=1
)


def encode_texts(encoder, texts):
    ids = encoder.encode(Ragged.of_bytes(pa.array(texts)))
    return [text_ids.tolist() for text_ids in np.split(ids.values, ids.offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_level_encoding_matches_full_text_encoding(name):
    encoder = Encoder.from_file(vocabulary_path(name), end_id=7)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert encoder.by_word

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXT_LISTS)
    @example(["ends with a blank line\n\n", "next"])
    @example(["\n\n<|endoftext|>"])
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_encodings_match()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_and_large_ids_use_uint32(
    tmp_path,
):
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    encoder = Encoder.from_file(str(path), end_id=70_000)
    assert (encoder.by_word, encoder.id_type) == (False, "<u4")
    ids = (
        Tokenizer.from_file(str(path))
        .encode(generate_prose(1), add_special_tokens=False)
        .ids
    )
    assert encode_texts(encoder, ["", generate_prose(1), ""]) == [
        [70_000],
        [*ids, 70_000],
        [70_000],
    ]


def test_full_word_cache_evicts_entries_and_returns_correct_values(monkeypatch):
    def double_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()], pa.large_binary())

    monkeypatch.setattr(tasks, "MEMO_BYTES", 400)
    cache_misses = []
    cache = tasks.WordCache(double_words)
    for batch in range(8):
        words = [
            b"the",
            *(b"%d" % (n % 40) for n in range(9 * batch, 9 * batch + 12)),
            b"the",
        ]
        values, indices = cache.look_up(pa.array(words, pa.large_binary()))
        assert values.take(indices).to_pylist() == [word * 2 for word in words]
    assert cache_misses.count(b"the") == 1 and cache_misses.count(b"30") > 1


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize(("id_type", "size"), [("<u2", 0), ("<u2", 203), ("<u4", 200)])
def test_shard_range_reads_round_trip(planes, id_type, size):
    ids = (
        np.random.default_rng(0)
        .integers(0, np.iinfo(id_type).max, size)
        .astype(id_type)
    )
    file = io.BytesIO()
    write_shard(
        file, ids, np.array([(-5, True, size)], DOCUMENT_DTYPE), ShardLayout(50, planes)
    )
    reader = ShardReader(file)
    assert reader.documents.tolist() == [(-5, True, size)]
    for start in range(0, size + 1, 25):
        for stop in (*range(start, size, 33), size):
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, size + 1)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    file = io.BytesIO()
    write_shard(
        file, np.arange(200, dtype="<u2"), np.zeros(0, DOCUMENT_DTYPE), ShardLayout(100)
    )
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))
    file.getbuffer()[30] ^= 1
    assert ShardReader(file).read(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(file).read(0, 1)


def test_shards_round_trip_in_doc_id_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    ids = [*range(40, 0, -1), 7, None, 41, 42]
    texts = [*(generate_prose(n, 10 * n) for n in ids[:41]), "no id", None, ""]
    encoder = Encoder.from_file(vocabulary_path("word_bpe_49k.json"), end_id=2)
    docs_df = documents(spark, texts, ids)
    path = str(tmp_path / "my tokens")
    catalog = write_tokens(
        docs_df, encoder, path, ShardLayout(64, "bit"), shard_ids=500
    ).collect()
    assert len(catalog) > 10
    assert all(
        Path(path, shard.file).stat().st_size == shard.n_bytes for shard in catalog
    )
    Path(path, "shards", "000000-0000-lost.tokens").write_bytes(b"half a shard")

    texts_by_id = {doc_id: text or "" for doc_id, text in zip(ids, texts)}
    expected = brute_force.tokenize_texts(texts_by_id, "word_bpe_49k.json", 2)
    start = 0
    actual = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [None, *sorted(filter(None, ids))]
    for row in actual:
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (
            start,
            expected[row.doc_id],
        )
        start += row.n_tokens
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, encoder, path)


@pytest.mark.parametrize(
    "hadoop, arrow", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_hadoop_uri_schemes_are_converted_for_arrow(hadoop, arrow):
    # The URI is a placeholder, not a real location.
    assert to_arrow_uri(f"{hadoop}://example/s3a:x") == f"{arrow}://example/s3a:x"
