"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve their input columns,
including extra ones. Null and empty texts fail the quality rules, duplicate rows are removed in the
second stage, null ids are treated like any other id, and an empty input gives an empty result.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.packing import pack_documents
from holdfast.llm.personal_data import redact_personal_data
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.queries import MAX_PADDING, load_packing_encoder
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokens import cast_ids_to_uint32
from holdfast.sources.tables import read_table
from holdfast.storage.scratch import new_scratch_path, scratch_scope
from holdfast.storage.versioned_table import VersionedTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and learned identifiers with placeholders."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 1,024: one row per chunk, with 32-bit ids and their CRC."""
    encoder = load_packing_encoder()
    packed_df = pack_documents(docs, encoder, window=1024, max_padding=MAX_PADDING)
    return cast_ids_to_uint32(packed_df, encoder).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table under ``output_dir``, which defaults to a scratch directory.
    Stages already completed there for the same input files are reused; the rest are written to new
    directories. Nothing is overwritten, so a failed run cannot corrupt existing results.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    signature = _compute_input_signature(spark, sf_dir)
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        if table.load() != signature:
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir), signature)
        docs = table.read()
    return docs


def read_stage(
    spark: SparkSession, output_dir: str, name: str = "packing"
) -> DataFrame:
    """Read the latest committed output of one of the ``STAGES``."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()


def _compute_input_signature(spark: SparkSession, sf_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    hash_expr = "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    return files_df.selectExpr(hash_expr).first()[0]


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's table"
    )
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), options.input, options.output)


if __name__ == "__main__":
    main()
