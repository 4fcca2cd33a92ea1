"""Tests for file sinks, scratch tables and persistent tables, including their state after failures."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.actions import collect_bounded, run_concurrently
from holdfast.operators.dedup import keep_last
from holdfast.sinks.formats import FILE_FORMATS, read_files, write_files
from holdfast.storage import kept_table
from holdfast.storage.append_table import AppendTable
from holdfast.storage.commits import CommitLog
from holdfast.storage.scratch import materialize, scratch_scope, get_shared_root
from holdfast.storage.versioned_table import VersionedTable
from tests.builders import make_df
from tests.compare import assert_same_rows

VERSIONS_SCHEMA = "key STRING, version INT"


def inject_failure(df):
    return df.repartition(1).filter("raise_error(concat('lost ', version)) IS NULL")


def open_kept_table(spark, directory):
    keep_latest = partial(keep_last, keys=["key"], order=["version"])
    return kept_table.UpsertTable(spark, str(directory), "key", keep_latest)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_values_round_trip_without_duplicates(spark, tmp_path, file_format):
    # Synthetic labels that incorrect quoting, escaping or null handling would corrupt.
    labels = [
        'a, "b"',
        "\\",
        " padded ",
        "",
        None,
        "nan",
        "é",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#",
        '""',
    ]
    schema = "label STRING, x DOUBLE"
    rows = [(label, 1e7 / 3 * n) for n, label in enumerate(labels)]
    rows.append(("no number", None))
    path = str(tmp_path / "out")
    for _ in range(2):
        write_files(make_df(spark, rows, schema), path, file_format)
    assert sorted(
        read_files(spark, path, file_format, schema).collect(), key=repr
    ) == sorted(make_df(spark, rows, schema).collect(), key=repr)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        assert get_file_path(scoped_df).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert get_file_path(unscoped_df).exists() and not get_file_path(scoped_df).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="at most 2 rules"):
        collect_bounded(spark.range(3), 2, "rules")


def test_commit_log_finds_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    stale_writer = CommitLog(spark, str(tmp_path))
    assert stale_writer.latest() is None
    for commit_number in range(11):
        writer.commit({"number": commit_number})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": commit_number}
    with pytest.raises(FileExistsError):
        stale_writer.commit({"number": -1})


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [("a", 1)], VERSIONS_SCHEMA))
    with pytest.raises(Exception, match="lost 1"):
        table.replace(inject_failure(table.read()))
    assert table.read().collect() == [("a", 1)]


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), VERSIONS_SCHEMA)
    assert table.read().isEmpty()
    for load_id in (0, 1, 1):
        table.append(make_df(spark, [("a", load_id)], VERSIONS_SCHEMA), load_id)
    assert sorted(table.read().collect()) == [("a", 0, 0), ("a", 1, 1)]


def test_upsert_table_matches_reference_dict_after_each_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(kept_table, "MAX_PARTS", 3)
    initial_keys = [None, *map(str, range(60))]
    loads = [
        initial_keys,
        ["3", None],
        [],
        ["3", "new"],
        initial_keys[:20],
        [f"x{n}" for n in range(70)],
    ]
    expected = {}
    for load_id, keys in enumerate(loads):
        table = open_kept_table(spark, tmp_path)
        table.upsert(
            make_df(spark, [(key, load_id) for key in keys * 2], VERSIONS_SCHEMA),
            load_id,
        )
        expected |= dict.fromkeys(keys, load_id)
        assert_same_rows(table.read().collect(), expected.items())


def test_upsert_is_idempotent_and_atomic(spark, tmp_path):
    table = open_kept_table(spark, tmp_path)
    table.upsert(make_df(spark, [("a", 1)], VERSIONS_SCHEMA), load=1)
    table.upsert(make_df(spark, [("a", 9)], VERSIONS_SCHEMA), load=1)
    with pytest.raises(Exception, match="lost 2"):
        table.upsert(
            inject_failure(make_df(spark, [("a", 2)], VERSIONS_SCHEMA)), load=2
        )
    assert table.read().collect() == [("a", 1)] and table.last_load() == 1
