"""Run each corpus operator on a data directory's full ``documents`` table with production settings.

Results have a flat schema, with texts and ID lists replaced by hashes, so runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.packing import pack_documents
from holdfast.llm.personal_data import BASE_KINDS, LEARNED_KIND, find_personal_data
from holdfast.llm.quality import evaluate_quality
from holdfast.llm.repeats import remove_duplicate_substrings
from holdfast.llm.simhash import find_near_duplicate_groups
from holdfast.llm.token_files import read_tokens, write_tokens
from holdfast.llm.tokens import Encoder, vocabulary_path, cast_ids_to_uint32
from holdfast.sources.tables import read_table
from holdfast.storage.scratch import new_scratch_path

# Maximum fraction of padding in the training sequences.
MAX_PADDING = 0.001

_HELD_OUT = "crc32(STRING(doc_id)) % 5 <=> 0"


def load_packing_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level tokenizer for training sequences, with end-of-document token ID 0."""
    return Encoder.from_file(
        vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; report removals per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained with 20% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    model = fit_language_model(docs.filter(f"NOT ({_HELD_OUT})"), vocab_path)
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    encoder = load_packing_encoder(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, encoder, window=1024, max_padding=MAX_PADDING)
    checksum_expr = "crc32(ids) AS ids_crc32"
    return cast_ids_to_uint32(chunks, encoder).selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, based on 10-gram matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII spans and the identifiers found by learned patterns."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    validated_expr = f"filter(spans, s -> s.kind != '{LEARNED_KIND}')"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(spans.kind, k -> k = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans(validated_expr)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards, then read them back and summarize each document."""
    path = output_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder.from_file(
        vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_tokens(read_table(spark, data_dir, "documents"), encoder, path)
    return read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(base)) AS n_base",
        "BIGINT(array_min(base.start)) AS first_word",
        "BIGINT(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
