"""Tests for the streaming jobs on synthetic changes, covering late data, duplicates and restarts."""

import math
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.operators.statistics import Statistics
from holdfast.schema import (
    WINSORIZED_FIELDS,
    MEDIAN_IMPUTED_FIELDS,
    MODE_IMPUTED_FIELDS,
)
from holdfast.sources.tables import ACCOUNT_CHANGES_SCHEMA, SUBSCRIBER_RECORDS_SCHEMA
from holdfast.sources.text_folder import watch_folder_text
from holdfast.storage.commits import CommitLog
from holdfast.streaming.alerts import RiskAlerts
from holdfast.streaming.base import STATE_STORE_SETTING, MicroBatchJob, watch_table
from holdfast.streaming.customers import LatestCustomers, LiveExtracts
from holdfast.streaming.ingest import CsvIngest
from holdfast.streaming.scores import ScoredChanges
from holdfast.streaming.totals import ChurnWindows, ContractTotals
from tests.builders import (
    HEADER,
    HIGH_RISK_FIELDS,
    make_arrow_table,
    make_change,
    make_changes_df,
    make_csv_line,
    numbered,
    record,
)
from tests.compare import collect_by_customer


class StreamHarness:
    """Feeds a streaming job from an input directory, restarting the job for each delivery."""

    def __init__(self, spark, folder, make_job, schema=ACCOUNT_CHANGES_SCHEMA):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self._new_job = partial(make_job, spark, str(folder / "job"))
        self._schema = schema
        read_stream = (
            partial(watch_table, schema=schema) if schema else watch_folder_text
        )
        self._watch = partial(read_stream, spark, str(self.inbox))

    def send(self, *rows, crash=False):
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self._schema), self.inbox / file_name)
        return self.catch_up(crash)

    def catch_up(self, crash=False):
        """Process all pending files with a new job and return it.

        With ``crash``, a first attempt fails after processing its batch but before checkpointing.
        """
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                _inject_crash(self._new_job()).catch_up(self._watch())
        job = self._new_job()
        job.catch_up(self._watch())
        return job


def _inject_crash(job: MicroBatchJob) -> MicroBatchJob:
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("power cut")

    job.process = process_then_crash
    return job


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_ingests_each_file_exactly_once(feed):
    harness = feed(CsvIngest, schema=None)
    lines = [
        HEADER,
        make_csv_line("A", churn_flag="Yes"),
        make_csv_line("A"),
        '"cut',
        "",
    ]
    (harness.inbox / "export_2.csv").write_text("\n".join(lines))
    (harness.inbox / "notes.txt").write_text("call the sender")
    (harness.inbox / "mirror_2.csv").write_text("\n".join(lines))
    harness.catch_up(crash=True)
    (harness.inbox / "export_1.csv").write_text("id;flag\nA;1\n")
    (harness.inbox / "again_2.csv").write_text("\n".join(lines))
    job = harness.catch_up()
    assert sorted(job.file_summary().collect()) == [(1, 0, 1, 0, 0), (2, 2, 1, 1, 1)]
    assert sorted(job.landed.read().select("file_id", "line_no").collect()) == [
        (2, 2),
        (2, 3),
    ]
    assert {
        row.path.rpartition("/")[2]: row.reason for row in job.files.read().collect()
    } == {
        "export_2.csv": None,
        "export_1.csv": "bad_header",
        "notes.txt": "no_file_id",
        "mirror_2.csv": "duplicate_file_id",
        "again_2.csv": "duplicate_file_id",
    }


def test_older_record_is_counted_once_without_overwriting_latest(feed):
    harness = feed(LatestCustomers, SUBSCRIBER_RECORDS_SCHEMA)
    records = [record("A", 2, gender=" Male"), record("NA"), record("A", 1)]
    newer, missing_id, older = numbered(records)
    assert collect_by_customer(harness.send(newer).read(), "record_count") == {"A": 1}
    latest_df = harness.send(missing_id, older, crash=True).read()
    assert collect_by_customer(latest_df, "gender", "record_count") == {
        "A": ("Male", 2),
        None: ("Female", 1),
    }


def test_extracts_refit_statistics_and_drop_empty_segments(feed):
    def get_segment_revenue(job):
        segments_df = job.releases.current().read("segments")
        return dict(
            segments_df.select("contract_type", "total_monthly_revenue").collect()
        )

    harness = feed(LiveExtracts)
    null_charges = make_change(2, "B", 0, monthly_charges=None)
    job = harness.send(make_change(1, "A", 0, contract_type="Two Year"), null_charges)
    assert get_segment_revenue(job) == {"Two Year": 50, "One Year": 50}
    low_charges = make_change(4, "C", 1, monthly_charges=20)
    job = harness.send(make_change(3, "A", 1, "delete"), low_charges, crash=True)
    assert get_segment_revenue(job) == {"One Year": 40}
    assert len(job.releases.all_notes()) == 2


def test_scores_each_change_once_with_fixed_statistics(spark, feed):
    statistics = Statistics(
        medians=dict.fromkeys(MEDIAN_IMPUTED_FIELDS, 40.0),
        bounds=dict.fromkeys(WINSORIZED_FIELDS, (1.0, 80.0)),
        modes=dict.fromkeys(MODE_IMPUTED_FIELDS, "Two Year"),
    )
    harness = feed(partial(ScoredChanges, statistics=statistics))
    first_change = make_change(
        1, "A", 300, monthly_charges=math.nan, contract_type="NA"
    )
    invalid_change = make_change(2, "B", 300, senior_citizen=300)
    harness.send(
        first_change, first_change, invalid_change, make_change(3, "A", 301, "delete")
    )
    job = harness.send(
        first_change, invalid_change, make_change(4, "A", 0, monthly_charges=999.0)
    )
    assert sorted(job.read().select("change_id", "projected_clv").collect()) == [
        (1, 960),
        (4, 960),
    ]
    assert collect_by_customer(job.quarantine(), "reason") == {"B": "out_of_range"}
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_late_changes_add_update_and_retract_alerts(feed):
    def collect_alerts(job):
        return dict(job.read().select("change_id", "previous_score").collect())

    harness = feed(RiskAlerts)
    on_time_changes = [
        make_change(1, "added", 1, **HIGH_RISK_FIELDS),
        make_change(2, "added", 5, **HIGH_RISK_FIELDS),
        make_change(3, "corrected", 5, **HIGH_RISK_FIELDS),
        make_change(4, "withdrawn", 1),
        make_change(5, "withdrawn", 2, num_products=1),
        make_change(6, "withdrawn", 5, **HIGH_RISK_FIELDS),
        make_change(7, "churned", 5, churn_flag=1, **HIGH_RISK_FIELDS),
    ]
    assert collect_alerts(harness.send(*on_time_changes)) == {1: None, 3: None, 6: 10}
    late_changes = [
        make_change(11, "added", 3, "delete"),
        make_change(12, "corrected", 3, tech_support="No"),
        make_change(13, "withdrawn", 3, **HIGH_RISK_FIELDS),
    ]
    assert collect_alerts(
        harness.send(*late_changes, on_time_changes[1], crash=True)
    ) == {1: None, 2: None, 3: 5, 13: 10}


def test_on_time_changes_do_not_read_change_history(spark, tmp_path):
    job = RiskAlerts(spark, str(tmp_path))
    job.process(
        make_changes_df(spark, [make_change(n, f"C{n % 5}", n) for n in range(20)]), 0
    )
    # Deliberately corrupt the change history so that any read of it fails.
    for part_file in (tmp_path / "trail").rglob("*.parquet"):
        part_file.write_bytes(b"damaged")
    job.process(
        make_changes_df(
            spark,
            [make_change(30, "C1", 30, **HIGH_RISK_FIELDS), make_change(31, "new", 0)],
        ),
        1,
    )
    assert collect_by_customer(job.read(), "previous_score") == {"C1": 0}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job.process(make_changes_df(spark, [make_change(32, "C1", 3)]), 2)


@pytest.mark.parametrize(
    ("make_job", "commits", "expected"),
    [
        (RiskAlerts, 3, {"change_id": 3, "previous_score": 0}),
        (ContractTotals, 2, {"total_customers": 2, "total_monthly_revenue": 50.1}),
    ],
)
def test_recovers_from_crash_between_any_two_commits(
    spark, tmp_path, monkeypatch, make_job, commits, expected
):
    def commit_then_crash(log, entry, original_commit=CommitLog.commit):
        original_commit(log, entry)
        raise OSError("power cut")

    job = make_job(spark, str(tmp_path))
    outlier_change = make_change(2, "A", 5, monthly_charges=1e300, **HIGH_RISK_FIELDS)
    other_change = make_change(5, "B", 0, monthly_charges=0.1, contract_type=None)
    job.process(
        make_changes_df(spark, [make_change(1, "A", 1), outlier_change, other_change]),
        0,
    )
    batch_df = make_changes_df(
        spark,
        [
            make_change(3, "A", 3, **HIGH_RISK_FIELDS),
            make_change(4, "A", 9, **HIGH_RISK_FIELDS),
        ],
    )
    monkeypatch.setattr(CommitLog, "commit", commit_then_crash)
    for _ in range(commits):
        with pytest.raises(OSError, match="power cut"):
            job.process(batch_df, 1)
    job.process(batch_df, 1)
    assert [row.asDict() for row in job.read().select(*expected).collect()] == [
        expected
    ]


def test_newer_change_replaces_account_contribution_to_totals(feed):
    harness = feed(ContractTotals)
    job = harness.send(
        make_change(1, "A", 1), make_change(2, "B", 1), make_change(3, "C", 9, "delete")
    )
    assert job.read().collect() == [("One Year", 2, 0, 100, 0)]
    job = harness.send(
        make_change(4, "A", 2, contract_type=" two year", churn_flag=1),
        make_change(5, "B", 2, contract_type=None, monthly_charges=math.inf),
        make_change(6, "C", 1),
        crash=True,
    )
    totals = sorted(job.read().collect())
    assert totals == [("Month-to-Month", 1, 0, 0, 0), ("Two Year", 1, 1, 50, 50)]


def test_change_counts_once_in_seven_sliding_windows_regardless_of_lateness(feed):
    harness = feed(ChurnWindows)
    december_change = make_change(1, "A", 350, "delete", churn_flag=1)
    harness.send(december_change)
    late_changes = [
        make_change(2, "B", 0, "insert"),
        make_change(3, "B", 6.99, churn_flag=1),
        make_change(4, "B", 7),
    ]
    job = harness.send(december_change, *late_changes, crash=True)
    windows = {row[0]: row[1:] for row in job.read().collect()}
    assert len(windows) == 7 + 14
    assert windows[date(2024, 1, 1)] == (2, 1, 0, 1, 50)
    assert windows[date(2024, 12, 10)] == (1, 0, 1, 0, 0)
