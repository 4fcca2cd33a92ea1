"""Tests for reading customer CSV files. All data is synthetic; some is deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from holdfast.operators.cleaning import last_records
from holdfast.quality.deliveries import build_header_report
from holdfast.schema import FIELDS, MissingColumnsError
from holdfast.sources.csv_file import CSV_ORDER, BrokenCsvError, read_customer_csv
from holdfast.sources.csv_records import CsvExports
from holdfast.sources.deliveries import Delivery
from holdfast.sources.text_folder import read_folder
from tests.builders import HEADER, make_csv_line, make_lines_df
from tests.compare import assert_same_rows, collect_by_customer


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, *lines):
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def test_columns_resolve_by_name_and_short_records_are_null_padded(spark, tmp_path):
    columns = ["Gender", *reversed(FIELDS), "gender"]
    full_line = (
        "x,"
        + make_csv_line("A", columns[1:-1], payment_method='"a, ""b"""')
        + ",second"
    )
    path = write(tmp_path / "in.csv", "\ufeff" + ",".join(columns), full_line, "x,7")
    actual = collect_by_customer(
        read_customer_csv(spark, path).records, "gender", "payment_method"
    )
    assert actual == {"A": ("Female", 'a, "b"'), None: (None, None)}


def test_detects_multiline_quoted_fields(spark, tmp_path):
    path = write(
        tmp_path / "in.csv",
        f"{HEADER},note",
        make_csv_line("A") + ',"x\nB,1"',
        make_csv_line("C"),
    )
    source = read_customer_csv(spark, path)
    assert set(collect_by_customer(source.records, "gender")) == {"A", "C"}
    assert source.records.count() == 2


def test_cr_line_endings_are_supported_unless_fields_are_multiline(spark, tmp_path):
    text = "\r".join([f"{HEADER},note", make_csv_line("A"), make_csv_line("B")])
    assert (
        read_customer_csv(spark, write(tmp_path / "a.csv", text)).records.count() == 2
    )
    with pytest.raises(BrokenCsvError, match="LF or CRLF"):
        read_customer_csv(spark, write(tmp_path / "b.csv", text + ',"x\ry"'))


@pytest.mark.parametrize(
    "later_note", ["fine", '"a, b"'], ids=["at the end", "by a later quote"]
)
def test_unclosed_quote_raises(spark, tmp_path, later_note):
    notes = ['"two\nlines"', '"cut off', later_note, "fine"]
    lines = [f"{make_csv_line(f'C{n}')},{note}" for n, note in enumerate(notes)]
    with pytest.raises(
        BrokenCsvError, match="Record 2 of .*in.csv opens a quoted field"
    ):
        read_customer_csv(spark, write(tmp_path / "in.csv", f"{HEADER},note", *lines))


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("multiline", [None, True])
def test_unescaped_quote_is_preserved_and_file_stays_splittable(
    spark, tmp_path, multiline
):
    genders = {f"C{n}": "Male" for n in range(500)} | {
        "C7": '"VIP" caller',
        "C9": '5" tall',
    }
    lines = [
        make_csv_line(customer_id, gender=gender)
        for customer_id, gender in genders.items()
    ]
    path = write(tmp_path / "my é+%41.csv", HEADER, *lines)
    records_df = read_customer_csv(spark, path, multiline).records
    assert collect_by_customer(records_df, "gender") == genders
    assert multiline or records_df.select("split_start").distinct().count() > 5


@pytest.mark.usefixtures("as_if_huge")
def test_multiline_parsing_matches_stdlib_csv(spark):
    def random_text():
        return "".join(rng.choices([*'"",\na ', "\r\n"], k=rng.randrange(6)))

    rng, files, expected = random.Random(1), {}, []
    for file_id, line_terminator in enumerate(["\n", "\r\n"]):
        rows = [[random_text(), random_text(), random_text()] for _ in range(150)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [FIELDS, [], *rows]
        )
        files[file_id] = buffer.getvalue().split("\n")
        expected += [
            (file_id, record_no, row) for record_no, row in enumerate(rows, start=1)
        ]
    files[2] = [*files[0], 'A,"cut', "B,1"]
    files[3] = [HEADER, "A", make_csv_line("B") + ",", '"cut']
    files[4], files[5] = ["id;flag", "A;1"], ['"cut', HEADER]
    exports = CsvExports.of(make_lines_df(spark, files))
    assert_same_rows(
        exports.parsed.select("file_id", "record_no", "fields").collect(), expected
    )
    assert sorted(exports.refused.collect()) == [
        (2, 151, "unclosed_quote"),
        (3, 2, "too_many_fields"),
        (4, 0, "missing_columns"),
        (5, 0, "unclosed_quote"),
    ]


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("multiline", [None, True])
def test_dedup_keeps_last_record_across_splits_and_part_files(
    spark, tmp_path, multiline
):
    lines = [make_csv_line(f"C{n % 7}", total_charges=n) for n in range(1000)]
    write(tmp_path / "part-10.csv", HEADER, *lines[997:])
    write(tmp_path / "part-2.csv", HEADER, *lines[:997])
    records_df = read_customer_csv(spark, str(tmp_path), multiline).records
    assert multiline or records_df.select("split_start").distinct().count() > 5
    expected = {f"C{n % 7}": str(n) for n in range(993, 1000)}
    assert (
        collect_by_customer(last_records(records_df, CSV_ORDER), "total_charges")
        == expected
    )


@pytest.mark.parametrize("lines", [[HEADER.replace("gender", " gender")], []])
def test_missing_columns_raise_before_records_are_read(spark, tmp_path, lines):
    with pytest.raises(MissingColumnsError, match="gender"):
        read_customer_csv(spark, write(tmp_path / "in.csv", *lines))


@pytest.mark.parametrize("extra", ["note", "", "Gender"])
def test_part_files_allow_extra_columns_but_require_matching_headers(
    spark, tmp_path, extra
):
    for customer_id in "AB":
        write(
            tmp_path / f"{customer_id}.csv",
            f"{extra},{HEADER}",
            "x," + make_csv_line(customer_id),
        )
    actual = collect_by_customer(
        read_customer_csv(spark, str(tmp_path)).records, "gender"
    )
    assert actual == {"A": "Female", "B": "Female"}

    write(tmp_path / "C.csv", f"{HEADER},{extra}", make_csv_line("C") + ",x")
    with pytest.raises(Exception, match="different headers|does not conform"):
        read_customer_csv(spark, str(tmp_path)).records.collect()


def test_record_with_too_many_fields_raises_instead_of_truncating(spark, tmp_path):
    path = write(tmp_path / "in.csv", HEADER, make_csv_line("A") + ",")
    with pytest.raises(PySparkException, match="more fields than the header"):
        read_customer_csv(spark, path).records.select("customer_id").collect()


@pytest.mark.usefixtures("small_splits")
def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {2: [f"line {n}" * (n % 5) for n in range(3000)], 10: ["", "a\r", "b\rc"]}
    for file_id, lines in files.items():
        write(tmp_path / f"crm 2025_{file_id}.csv", *lines)
    lines_df = read_folder(spark, str(tmp_path)).lines
    assert_same_rows(lines_df.collect(), make_lines_df(spark, files).collect())


def test_files_with_missing_or_duplicate_id_are_rejected(spark, tmp_path):
    for name in ("a_1.csv", "b_01.csv", "notes.txt"):
        write(tmp_path / name, name)
    files_df, lines_df = read_folder(spark, str(tmp_path))
    reasons = {row.path.rpartition("/")[2]: row.reason for row in files_df.collect()}
    assert reasons == {
        "a_1.csv": None,
        "b_01.csv": "duplicate_file_id",
        "notes.txt": "no_file_id",
    }
    assert lines_df.collect() == [(1, 1, "a_1.csv")]


def test_delivered_lines_are_parsed_or_rejected_with_reason(spark):
    valid_line = make_csv_line("007", gender='"NA"', partner="none")
    files = {
        1: [
            "\ufeff" + HEADER + "\r",
            valid_line + "\r",
            "",
            "\r",
            '"cut',
            valid_line + ",",
            HEADER,
            "7",
        ],
        2: [HEADER.replace(",", ";"), '"cut'],
    }
    delivery = Delivery.of(make_lines_df(spark, files))
    actual = collect_by_customer(
        delivery.records, "line_no", "gender", "partner", "last_activity_days"
    )
    assert actual == {"007": (2, None, "none", "5"), "7": (8, None, None, None)}
    assert_same_rows(
        delivery.rejected_lines.collect(),
        [
            (1, 5, "bad_quote", '"cut'),
            (1, 6, "too_many_fields", valid_line + ","),
            (1, 7, "repeated_header", HEADER),
            (2, 2, "bad_header", '"cut'),
        ],
    )


def test_header_report_lists_missing_extra_and_duplicate_columns(spark):
    files = {
        1: [f"z,{HEADER},a,gender,z"],
        2: [HEADER.replace("partner", "Partner")],
        3: ['"'],
    }
    assert_same_rows(
        build_header_report(make_lines_df(spark, files)).collect(),
        [
            (1, 24, True, "", "z,a", "z,gender"),
            (2, 20, False, "partner", "Partner", ""),
            (3, 0, False, HEADER, "", ""),
        ],
    )
