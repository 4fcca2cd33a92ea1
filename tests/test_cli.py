"""Tests for the CLI, run in the shared test SparkSession with synthetic customer data."""

import pyarrow.parquet as pq
import pytest

from holdfast.cli import main
from holdfast.jobs.refresh import BatchRefresh
from holdfast.sinks.extracts import ExtractFolder
from holdfast.sources.tables import ACCOUNT_CHANGES_SCHEMA, SUBSCRIBER_RECORDS_SCHEMA
from holdfast.streaming.totals import ContractTotals
from tests.builders import (
    HEADER,
    HIGH_RISK_FIELDS,
    make_arrow_table,
    make_change,
    make_csv_line,
    numbered,
    record,
)
from tests.compare import collect_by_customer


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_extract_fails_on_invalid_records_unless_quarantine_is_enabled(
    spark, inbox, output, caplog
):
    lines = [
        make_csv_line("B", **HIGH_RISK_FIELDS),
        make_csv_line("A", **HIGH_RISK_FIELDS),
        make_csv_line("C", senior_citizen="Yes"),
    ]
    (inbox / "customers.csv").write_text("\n".join([HEADER, *lines]))
    command = ["extract", "--input", str(inbox / "customers.csv"), "--output", output]
    assert main(command) == 1 and "Nothing was published" in caplog.text
    assert main([*command, "--quarantine", "--top-n", "1", "--no-multiline"]) == 0
    assert collect_by_customer(
        ExtractFolder(spark, output).read("detail"), "churn_risk_score"
    ) == {"A": 70}


@pytest.mark.usefixtures("spark")
def test_extract_reports_missing_input_file(inbox, output, caplog):
    assert (
        main(["extract", "--input", str(inbox / "absent.csv"), "--output", output]) == 1
    )
    assert "absent.csv" in caplog.text


def test_refresh_loads_exports_table(spark, inbox, output):
    exports = make_arrow_table(numbered([record("A", 3)]), SUBSCRIBER_RECORDS_SCHEMA)
    pq.write_table(exports, inbox / "exports.parquet")
    assert main(["refresh", "--input", str(inbox), "--output", output]) == 0
    assert BatchRefresh(spark, output).load_log().first()[:3] == (3, 1, 0)


def test_stream_processes_available_data_and_exits(spark, inbox, output):
    pq.write_table(
        make_arrow_table([make_change(1, "A", 0)], ACCOUNT_CHANGES_SCHEMA),
        inbox / "1.parquet",
    )
    assert (
        main(["stream", "contract-totals", "--input", str(inbox), "--output", output])
        == 0
    )
    assert ContractTotals(spark, output).read().collect() == [("One Year", 1, 0, 50, 0)]


def test_query_writes_result_and_side_outputs_to_same_directory(
    spark, small_tables, output
):
    assert (
        main(["query", "csv_quarantine", "--input", small_tables, "--output", output])
        == 0
    )
    result_df = spark.read.parquet(f"{output}/csv_quarantine.parquet")
    assert (
        result_df.count() == spark.read.parquet(f"{output}/rejected-lines").count() > 0
    )


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "overview_kpis: The headline figures over all customers."
        in capsys.readouterr().out
    )


def test_stream_scores_requires_statistics_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "scores", "--input", "anywhere"])
    assert "--statistics" in capsys.readouterr().err
