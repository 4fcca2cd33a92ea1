"""Tests that file-level operations do not scale with line count. All data is synthetic."""

from holdfast.sources.text_folder import CountedLines, scan_text


def test_paths_are_read_from_one_row_per_split(spark, tmp_path):
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_text("line\n" * 500)
    paths_df = CountedLines(scan_text(spark.read, str(tmp_path))).paths()
    assert sorted(row.path.rpartition("/")[2] for row in paths_df.collect()) == [
        "1.csv",
        "2.csv",
    ]
    assert spark.read.parquet(*paths_df.inputFiles()).count() == 2
