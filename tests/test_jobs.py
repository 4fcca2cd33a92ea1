"""End-to-end tests for the batch jobs, from input to published output. All data is synthetic."""

import csv
from pathlib import Path

import pytest

from holdfast.jobs import refresh
from holdfast.jobs.extract import (
    run_change_feed_extract,
    run_csv_extract,
    run_folder_extract,
)
from holdfast.jobs.landing import land_exports
from holdfast.jobs.purge import RetainedExportStore, get_deleted_account_ids
from holdfast.jobs.reports import RunLog
from holdfast.jobs.restartable import RestartableExtract
from holdfast.jobs.upserts import AccountTable, CustomerTable
from holdfast.operators.cleaning import UnreadableValueError, clean_records
from holdfast.quality.audit import cleaning_audit
from holdfast.reports.dashboard import build_overview
from holdfast.schema import DETAIL_COLUMNS, FIELDS
from holdfast.sources.csv_file import BrokenCsvError
from holdfast.sources.deliveries import Delivery
from tests.builders import (
    HEADER,
    HIGH_RISK_FIELDS,
    make_change,
    make_changes_df,
    make_csv_line,
    make_lines_df,
    record,
    make_records_df,
)
from tests.compare import assert_same_rows, collect_by_customer

EXPORTS = [
    record("A", 1, **HIGH_RISK_FIELDS),
    record("B", 1, senior_citizen="Yes"),
    record(None, 1),
    record("A", 4, churn_flag="Yes", monthly_charges=90),
    record("NA", 4, monthly_charges=None),
    record("C", 4, **HIGH_RISK_FIELDS),
    record("C", 4, **HIGH_RISK_FIELDS),
    record("B", 9, **HIGH_RISK_FIELDS),
]


def read_detail_customer_ids(folder):
    return [row.customer_id for row in folder.read("detail").collect()]


def read_parquet_output(folder, name):
    return folder.spark.read.parquet(folder.path(name, "parquet"))


def read_reported_counts(folder):
    audit_rows = (
        read_parquet_output(folder, "reports/cleaning_audit")
        .select("metric", "metric_value")
        .collect()
    )
    metrics = (
        dict(audit_rows)
        | read_parquet_output(folder, "reports/run_summary").first().asDict()
    )
    return {
        name: metrics[name]
        for name in ("raw_rows", "removed", "set_aside", "customers")
    }


def test_csv_job_publishes_and_overwrites_previous_output(spark, tmp_path):
    source = tmp_path / "in.csv"
    output = tmp_path / "out"
    source.write_text("\n".join([HEADER, make_csv_line("gone", **HIGH_RISK_FIELDS)]))
    run_csv_extract(spark, str(source), str(output))
    lines = [
        make_csv_line("A"),
        make_csv_line(" B", num_products=1, **HIGH_RISK_FIELDS),
        make_csv_line("A", **HIGH_RISK_FIELDS),
    ]
    source.write_text(
        "\n".join([HEADER, *lines, make_csv_line("C", total_charges="NA")])
    )
    report = run_csv_extract(spark, str(source), str(output))

    assert report.summary == (4, 20, 3, 2, 2)
    audit = {row[:3]: row.metric_value for row in report.audit}
    assert audit["dedup", "customer_id", "removed"] == 1
    assert audit["derive", "total_charges", "filled"] == 1
    for dataset in ("segments", "detail"):
        read = report.published.read
        assert read(dataset, "csv").collect() == read(dataset, "parquet").collect()
    (part_file,) = (output / "detail.csv").glob("*.csv")
    header, *rows = csv.reader(part_file.read_text().splitlines())
    assert tuple(header) == DETAIL_COLUMNS and [row[0] for row in rows] == [" B", "A"]
    assert "## detail (2 rows)" in (output / "data_dictionary.md").read_text()


def test_csv_job_publishes_nothing_on_unparseable_value(spark, tmp_path):
    source = tmp_path / "in.csv"
    output = tmp_path / "out"
    source.write_text(
        "\n".join(
            [HEADER, make_csv_line("A"), make_csv_line("B", senior_citizen="Yes")]
        )
    )
    with pytest.raises(UnreadableValueError):
        run_csv_extract(spark, str(source), str(output))
    assert not output.exists()


def test_csv_job_does_not_publish_or_log_on_unclosed_quote(spark, tmp_path):
    source = tmp_path / "in.csv"
    output = tmp_path / "out"
    log = RunLog(spark, f"{tmp_path}/log")
    lines = [
        make_csv_line(f"C{n}") + (',"cut off' if n == 10 else ",") for n in range(1000)
    ]
    source.write_text("\n".join([f"{HEADER},agent_note", *lines]))
    with pytest.raises(BrokenCsvError, match="Record 11 "):
        run_csv_extract(spark, str(source), str(output), strict=False, log=log)
    assert not output.exists() and log.read().isEmpty()


def test_landing_accepts_or_rejects_each_file_atomically(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    valid_csv = f'note,{HEADER}\n"a,\r\n""b""",{make_csv_line("A", gender="NA")}\n'
    for name, text in {
        "1.csv": valid_csv,
        "2.csv": valid_csv + '"cut',
        "notes.txt": valid_csv,
    }.items():
        (input_dir / name).write_bytes(text.encode())
    landed_df, rejected_df = land_exports(
        spark, str(input_dir), str(tmp_path / "out"), ["note"]
    )
    assert collect_by_customer(landed_df, "batch_id", "gender", "note") == {
        "A": (1, None, 'a,\r\n"b"')
    }
    assert_same_rows(
        rejected_df.select("batch_id", "record_no", "reason").collect(),
        [(2, 2, "unclosed_quote"), (None, None, "no_file_id")],
    )


def test_folder_job_quarantines_invalid_files_lines_and_customers(spark, tmp_path):
    input_dir = tmp_path / "in"
    reversed_fields = FIELDS[::-1]
    files = {
        "export_9.csv": [
            HEADER,
            make_csv_line("A"),
            make_csv_line("B", **HIGH_RISK_FIELDS),
            '"cut',
        ],
        "export_10.csv": [
            ",".join(reversed_fields),
            make_csv_line("A", reversed_fields, **HIGH_RISK_FIELDS),
            make_csv_line("B", reversed_fields, senior_citizen=300),
        ],
        "export_11.csv": ["id;flag", "A;1"],
        "notes.txt": ["call the sender"],
        "resent_9.csv": [HEADER, make_csv_line("resent", **HIGH_RISK_FIELDS)],
    }
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_text("\r\n".join(lines))
    folder = run_folder_extract(spark, str(input_dir), str(tmp_path / "out"))

    assert read_detail_customer_ids(folder) == ["A"]
    assert collect_by_customer(
        read_parquet_output(folder, "quarantine/customers"), "reason"
    ) == {"B": "out_of_range"}
    assert_same_rows(
        read_parquet_output(folder, "quarantine/files")
        .select("file_id", "reason")
        .collect(),
        [(11, "bad_header"), (None, "no_file_id"), (9, "duplicate_file_id")],
    )
    assert read_reported_counts(folder) == {
        "raw_rows": 4,
        "removed": 2,
        "set_aside": 1,
        "customers": 1,
    }
    rejected_lines = (
        read_parquet_output(folder, "quarantine/lines").drop("line_text").collect()
    )
    assert sorted(rejected_lines) == [(9, 4, "bad_quote"), (11, 2, "bad_header")]


def test_change_feed_job_applies_deletes_and_quarantines_invalid_accounts(
    spark, tmp_path
):
    changes = [
        make_change(1, "deleted", 0, **HIGH_RISK_FIELDS),
        make_change(2, "deleted", 1, "delete"),
        make_change(3, "NULL", 0, **HIGH_RISK_FIELDS),
        make_change(4, "unreadable", 0, senior_citizen=None, **HIGH_RISK_FIELDS),
    ]
    log = RunLog(spark, f"{tmp_path}/log")
    for _ in range(2):
        folder = run_change_feed_extract(
            make_changes_df(spark, changes * 2), str(tmp_path), log=log
        )
    assert read_detail_customer_ids(folder) == ["NULL"]
    assert read_reported_counts(folder) == {
        "raw_rows": 2,
        "removed": 0,
        "set_aside": 1,
        "customers": 1,
    }
    assert log.read().groupBy("job_name", "batch_id").count().collect() == [
        ("database", None, 19)
    ]
    quarantined_df = read_parquet_output(folder, "quarantine/customers")
    assert collect_by_customer(quarantined_df, "reason") == {"unreadable": "missing"}


def test_interrupted_run_is_not_published_and_resumes_without_input(spark, tmp_path):
    def make_job(run_id):
        return RestartableExtract(spark, str(tmp_path), run_id)

    make_job("first").run(make_records_df(spark, EXPORTS[:3]))
    stages = make_job("second").run(
        make_records_df(spark, EXPORTS), stop_after="segments"
    )
    assert stages == ["clean", "segments"]
    assert read_detail_customer_ids(make_job("reader").releases.current()) == ["A"]

    empty_df = spark.range(0)
    assert make_job("second").run(empty_df) == ["detail", "release"]
    published = make_job("reader").releases.current()
    assert read_detail_customer_ids(published) == ["B", "C"]
    assert Path(published.location, "data_dictionary.md").exists()
    assert read_reported_counts(published) == {
        "raw_rows": 8,
        "removed": 4,
        "set_aside": 0,
        "customers": 4,
    }
    assert make_job("second").run(empty_df) == make_job("first").run(empty_df) == []
    assert make_job("reader").releases.current() == published


def test_incremental_refresh_matches_full_recompute_after_crash(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*args, **kwargs):
        raise OSError("storage is unreachable")

    def run_refresh(records_df):
        return refresh.BatchRefresh(spark, str(tmp_path), log=log).run(records_df)

    def recompute_overview(records_df):
        return build_overview(clean_records(records_df).features).first()

    exports_df = make_records_df(spark, EXPORTS)
    log = RunLog(spark, f"{tmp_path}/log")
    assert run_refresh(exports_df.filter("batch_id = 1")) == [1]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(refresh, "publish", fail_publish)
        run_refresh(exports_df)
    assert run_refresh(exports_df) == [4, 9]
    assert run_refresh(exports_df) == []

    job = refresh.BatchRefresh(spark, str(tmp_path))
    expected = [
        (
            batch_id,
            *counts,
            *recompute_overview(exports_df.filter(f"batch_id <= {batch_id}")),
        )
        for batch_id, counts in {1: (3, 0), 4: (1, 2), 9: (0, 1)}.items()
    ]
    assert_same_rows(job.load_log().collect(), expected, ordered=True)
    assert read_detail_customer_ids(job.releases.current()) == ["B", "C"]
    with pytest.raises(ValueError, match="older"):
        run_refresh(make_records_df(spark, [record("D", 2)]))

    raw_counts_df = (
        log.read().filter("metric = 'raw_rows'").select("batch_id", "metric_value")
    )
    assert raw_counts_df.collect() == [(1, 3), (4, 7), (9, 8)]
    audit_df = cleaning_audit(clean_records(exports_df.filter("batch_id <= 4")))
    logged_df = (
        log.read()
        .filter("batch_id = 4 AND step != 'summary'")
        .select(*audit_df.columns)
    )
    assert_same_rows(logged_df.collect(), audit_df.collect())


def test_refresh_loads_late_arriving_records_and_scans_input_at_most_twice(
    spark, tmp_path
):
    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def run_refresh(rows):
        records_df, rows_read.value = make_records_df(spark, rows), 0
        loaded_batch_ids = job.run(
            records_df.mapInArrow(count_rows_read, records_df.schema)
        )
        assert rows_read.value <= 2 * len(rows)
        return loaded_batch_ids

    job = refresh.BatchRefresh(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    rows = [record("A", 1), record("B", 2, monthly_charges=70)]
    assert run_refresh(rows) == [1, 2]
    rows += [
        record("late", 1, **HIGH_RISK_FIELDS),
        record("B", 1, monthly_charges=10),
        record("C", 3),
    ]
    assert run_refresh(rows) == [3]
    assert job.load_log().collect()[-1][:4] == (3, 1, 0, 4)
    rows += [record("later", 2, churn_flag="Yes"), record("C", 2)]
    assert run_refresh(rows) == [3]
    assert run_refresh(rows) == []

    expected_overview = build_overview(
        clean_records(make_records_df(spark, rows)).features
    ).first()
    *earlier_loads, last_load = job.load_log().collect()
    assert [row[:4] for row in earlier_loads] == [(1, 1, 0, 1), (2, 1, 0, 2)]
    assert last_load == (3, 0, 1, *expected_overview) and read_detail_customer_ids(
        job.releases.current()
    ) == ["late"]
    assert read_reported_counts(job.releases.current())["raw_rows"] == len(rows)


def test_pending_loads_are_merged_once_and_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    def spy_parse(records, parse=refresh.parse):
        parse_calls.append(records)
        return parse(records)

    job = refresh.BatchRefresh(spark, str(tmp_path))
    parse_calls = []
    initial_rows = [record("A", 1), record("B", 2, monthly_charges=70)]
    all_rows = [
        *initial_rows,
        record("B", 1, monthly_charges=10),
        record("A", 3, **HIGH_RISK_FIELDS),
        record(None, 3),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(job, "_release", lambda loads: None)
        job.run(make_records_df(spark, initial_rows))
    monkeypatch.setattr(refresh, "parse", spy_parse)
    assert (
        job.run(make_records_df(spark, all_rows)) == [1, 2, 3] and len(parse_calls) == 1
    )
    expected = [
        (
            *counts,
            *build_overview(
                clean_records(make_records_df(spark, rows)).features
            ).first(),
        )
        for counts, rows in {
            (1, 1, 0): initial_rows[:1],
            (2, 1, 0): initial_rows,
            (3, 1, 1): all_rows,
        }.items()
    ]
    assert_same_rows(job.load_log().collect(), expected, ordered=True)


def test_export_is_deduplicated_only_by_upsert(spark, tmp_path, monkeypatch):
    def spy_upsert(df, *args):
        upsert_row_counts.append(df.count())
        original_upsert(df, *args)

    job = refresh.BatchRefresh(spark, str(tmp_path))
    upsert_row_counts = []
    original_upsert = job.customers.upsert
    monkeypatch.setattr(job.customers, "upsert", spy_upsert)
    job._load(
        make_records_df(spark, [record("A"), record("A"), record("NA"), record(None)])
    )
    assert upsert_row_counts == [4] and collect_by_customer(
        job.customers.read(), "record_id"
    ) == {"A": 1, None: 3}


def test_purge_removes_all_records_of_deleted_accounts_only(spark, tmp_path):
    records = [
        record(key, batch_id, **HIGH_RISK_FIELDS)
        for key in ("gone", "back", "NA")
        for batch_id in (1, 2)
    ]
    changes = [
        make_change(n, key, 1, "delete") for n, key in enumerate(("gone", "back", "NA"))
    ]
    deleted_ids = get_deleted_account_ids(
        make_changes_df(spark, [*changes, *changes, make_change(9, "back", 2)])
    )
    store = RetainedExportStore(spark, str(tmp_path))
    store.replace(make_records_df(spark, records))
    expected = store.records.read().filter("customer_id != 'gone'").collect()
    for _ in range(2):
        store.purge(deleted_ids)
        assert_same_rows(store.records.read().collect(), expected)
        assert read_detail_customer_ids(store.published) == ["back", None]


@pytest.mark.parametrize(
    "arrival", [(0, 1, 2), (2, 1, 0, 1)], ids=["in order", "late, repeated"]
)
def test_account_table_is_unaffected_by_out_of_order_or_replayed_changes(
    spark, tmp_path, arrival
):
    change_batches = [
        [
            make_change(1, "left", 1, "insert"),
            make_change(2, "back", 1),
            make_change(9, "tied", 1),
        ],
        [
            make_change(3, "left", 2, "delete"),
            make_change(4, "back", 2, "delete"),
            make_change(8, "tied", 1),
        ],
        [make_change(5, "unknown", 3, "delete"), make_change(6, "back", 3, "DELETE")],
    ]
    accounts = AccountTable(spark, str(tmp_path))
    for batch_index in arrival:
        accounts.apply(make_changes_df(spark, change_batches[batch_index]))
    assert collect_by_customer(accounts.read(), "change_id") == {"back": 6, "tied": 9}


def test_merge_delivery_is_idempotent_for_customer_fields(spark, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.merge_exports(
        make_records_df(spark, [record("kept"), record("same"), record(None)])
    )
    lines = [
        HEADER,
        make_csv_line("same"),
        make_csv_line("NA", gender=None),
        make_csv_line("new"),
    ]
    delivery = Delivery.of(make_lines_df(spark, {1: lines}))
    table.merge_delivery(delivery)
    merged_df = table.read()
    expected_actions = {
        "kept": "kept",
        "same": "unchanged",
        None: "updated",
        "new": "inserted",
    }
    assert collect_by_customer(merged_df, "merge_action") == expected_actions
    table.merge_delivery(delivery)
    assert_same_rows(
        table.read().select(*FIELDS).collect(), merged_df.select(*FIELDS).collect()
    )
