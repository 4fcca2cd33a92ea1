"""Generate edge-case test data for all landing tables.

All data is synthetic, and much of the text is deliberately malformed. The data is also skewed: one
account has a third of the records and changes, and one file has a third of the lines.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from holdfast.schema import DECLARED_LABELS, FIELDS, CATEGORICAL_FIELDS, NUMERIC_FIELDS
from holdfast.sources.tables import ACCOUNT_CHANGES_SCHEMA, SUBSCRIBER_RECORDS_SCHEMA
from tests.builders import (
    HEADER,
    LINES_SCHEMA,
    BASE_DATETIME,
    make_arrow_table,
    make_change,
    numbered,
)

SCHEMAS = {
    "subscriber_records": SUBSCRIBER_RECORDS_SCHEMA,
    "account_changes": ACCOUNT_CHANGES_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "csv_files": (
        "file_id BIGINT, file_name STRING, source_system STRING, received_at TIMESTAMP_NTZ, "
        "declared_rows BIGINT"
    ),
    "load_batches": "batch_id BIGINT, period_start TIMESTAMP_NTZ, period_end TIMESTAMP_NTZ",
    "risk_rules": (
        "rule_id BIGINT, scheme_name STRING, field_name STRING, comparison STRING, "
        "number_value DOUBLE, text_value STRING, points INT"
    ),
    "band_edges": (
        "band_id BIGINT, scheme_name STRING, field_name STRING, lower_edge DOUBLE, "
        "upper_edge DOUBLE, band_label STRING"
    ),
}

BATCHES = (-2, 0, 1, 5, 6, 3_000_000_000)

_MISSING_VALUES = (None, "", "NA", "None", "nan", "#N/A N/A")
_EDGE_CASE_IDS = (
    *_MISSING_VALUES,
    "c1",
    " C1",
    "C1\t",
    "007",
    "7",
    "000",
    "0",
    " ",
    "none",
    "é",
    "É",
    "\U0001f600",
    "\uffee",
    "#1",
    "\0",
)
_EDGE_CASE_NUMBERS = (
    *_MISSING_VALUES,
    " 12 ",
    "+240",
    ".5",
    "30.",
    "1e3",
    "-5",
    "0",
    "-0",
    "9999",
    "12d",
    "$70",
    "1,000",
    "1_000",
    "0x1p3",
    "inf",
    "1e999",
    " ",
    ".",
    "1.2.3",
    "\xa012",
    "\uff11\uff12",
    "12\x1f",
    "75",
    "12",
)
_EDGE_CASE_LABELS = (
    *_MISSING_VALUES,
    " ",
    "none",
    " NA",
    "yes",
    "No ",
    "\xa0DSL\u3000",
    "two YEAR",
    " one year\x1c",
    "Annual",
    'say "hi", then',
    "back\\slash",
    "it's",
    "${x}",
    "é",
    "e\u0301",
    "#1",
    "x" * 300,
    "a\0b",
    "a\rb",
    '"',
    '""',
    "\\",
    "\ufeffDSL",
)
_FLAG_VALUES = (
    "No",
    "No",
    "No",
    "0",
    "false",
    "Yes",
    "1",
    " TRUE\t",
    "Y",
    "1.0",
    "pending",
    None,
)
_SENIOR_CITIZEN_VALUES = ("0", "1") * 8 + (
    " true",
    "FALSE",
    "1.0",
    "-0.5",
    "2",
    "127.9",
    "128",
    "Yes",
    None,
)
_NUMERIC_UPPER_BOUNDS = {
    "tenure_months": 72,
    "monthly_charges": 120,
    "total_charges": 5000,
    "num_products": 4,
    "last_activity_days": 60,
}

_RULES = [
    ("strict", "tenure_months", "le", 12.0, None, 70),
    ("strict", "tenure_months", "le", 12.0, None, 70),
    ("strict", "churn_risk_score", "ge", 50.0, None, 10),
    ("it's ${odd}", "payment_method", "eq", None, "back\\slash", 40),
    ("it's ${odd}", "senior_citizen", "eq", 1.0, "1", -15),
    ("it's ${odd}", "num_products", "lt", math.inf, None, 5),
    ("unusable", "Tenure_Months", "lt", 12.0, None, 20),
    ("unusable", "gender", "gt", None, "A", 20),
    ("unusable", "gender", "eq", 1.0, None, 20),
    ("unusable", "monthly_charges", "ne", 1.0, None, 20),
]
_BANDS = [
    ("open", "tenure_months", None, 12.0, "young"),
    ("open", "tenure_months", 6.0, None, None),
    ("open", "num_products", None, None, "any"),
    ("empty", "monthly_charges", 50.0, 50.0, "no width"),
    ("empty", "monthly_charges", math.nan, 50.0, "no lower edge"),
    ("empty", "total_charges", 0.0, math.nan, "no upper edge"),
    ("empty", "churn_risk_score", 0.0, 100.0, "not a numeric"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables as Parquet files and return the output directory."""
    rng = random.Random(seed)
    files = _generate_files(rng)
    month = timedelta(days=30)
    periods = [
        (b, BASE_DATETIME + i * month, BASE_DATETIME + (i + 1) * month)
        for i, b in enumerate(BATCHES)
    ]
    manifest_rows = [
        (
            file_id,
            f"{file_id}.csv",
            rng.choice(["crm", None]),
            BASE_DATETIME,
            rng.choice([None, 0, 20]),
        )
        for file_id in [*list(files)[1:], 999]
    ]
    return _write(
        output_dir,
        subscriber_records=_generate_records(rng),
        account_changes=_generate_changes(rng),
        csv_lines=[
            (file_id, *line)
            for file_id, lines in files.items()
            for line in lines.items()
        ],
        csv_files=manifest_rows,
        load_batches=periods[:-1],
        risk_rules=[(rule_id, *rule) for rule_id, rule in enumerate(_RULES)],
        band_edges=[(band_id, *band) for band_id, band in enumerate(_BANDS)],
    )


def write_empty_tables(output_dir: Path) -> str:
    """Write each table as an empty Parquet file and return the output directory."""
    return _write(output_dir)


def _write(output_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        random.Random(0).shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _fields(rng: random.Random) -> dict:
    def maybe_inject_edge_case(default: str, edge_cases: tuple) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    non_hot_id = maybe_inject_edge_case(f"C{rng.randrange(260)}", _EDGE_CASE_IDS)
    fields = {
        "customer_id": rng.choice(["HOT", non_hot_id, non_hot_id]),
        "churn_flag": rng.choice(_FLAG_VALUES),
        "senior_citizen": rng.choice(_SENIOR_CITIZEN_VALUES),
    }
    for field in NUMERIC_FIELDS:
        decimals = 2 if field.endswith("charges") else 0
        fields[field] = maybe_inject_edge_case(
            f"{rng.uniform(0, _NUMERIC_UPPER_BOUNDS[field]):.{decimals}f}",
            _EDGE_CASE_NUMBERS,
        )
    for field in CATEGORICAL_FIELDS:
        labels = DECLARED_LABELS.get(field, ("Yes", "No"))
        fields[field] = maybe_inject_edge_case(rng.choice(labels), _EDGE_CASE_LABELS)
    return fields


def _generate_records(rng: random.Random) -> list[dict]:
    records = [
        _fields(rng)
        | {
            "batch_id": rng.choice(BATCHES),
            "updated_at": rng.choice(
                [None, *[BASE_DATETIME + timedelta(rng.randrange(180))] * 5]
            ),
            "agent_note": rng.choice([None, None, 'said "no",\nthen left\r\n', "\\"]),
        }
        for _ in range(900)
    ]
    return numbered(records + rng.sample(records, 60))


def _generate_changes(rng: random.Random) -> list[dict]:
    operations = ["update"] * 6 + ["insert", "delete", "delete", "DELETE"]
    changes = []
    for change_id in rng.sample(range(10_000), 400):
        fields = {
            field: text
            for field, text in _fields(rng).items()
            if field in CATEGORICAL_FIELDS
        }
        fields |= {
            field: rng.choice([None, *range(-2, _NUMERIC_UPPER_BOUNDS[field])])
            for field in NUMERIC_FIELDS
        }
        fields["monthly_charges"] = rng.choice(
            [20.5, 80.25, 99.0, math.nan, math.inf, None]
        )
        fields["churn_flag"] = rng.choice([0, 0, 0, 1, 2, None])
        fields["senior_citizen"] = rng.choice([0, 1] * 5 + [300, None])
        fields = fields if rng.random() < 0.7 else {}
        customer_id = rng.choice(
            ["HOT", f"C{rng.randrange(60)}", rng.choice(_EDGE_CASE_IDS[1:])]
        )
        received_at = BASE_DATETIME + timedelta(days=rng.randrange(100))
        day = rng.randrange(400) / 4
        changes.append(
            make_change(
                change_id,
                customer_id,
                day,
                rng.choice(operations),
                received_at=received_at,
                **fields,
            )
        )
    return changes + rng.sample(changes, 40) + [changes[0]] * 50


def _generate_data_line(rng: random.Random, columns: list[str]) -> str:
    def format_csv_field(text: str) -> str:
        needs_quotes = "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = _fields(rng)
    line = ",".join(format_csv_field(fields.get(name) or "") for name in columns)
    edge_case_lines = [
        "",
        "\r",
        line + "\r",
        line + ",",
        line[:25],
        f'"{line}',
        '"a"b,c',
        ",".join(columns),
    ]
    return rng.choice(edge_case_lines) if rng.random() < 0.2 else line


def _generate_files(rng: random.Random) -> dict[int, dict[int, str]]:
    """Generate CSV lines, keyed by file ID and then by line number."""
    shuffled_fields = rng.sample(FIELDS, len(FIELDS))
    layouts = [
        (HEADER, list(FIELDS), 25),
        (
            "\ufeff" + ",".join(f'"{name}"' for name in shuffled_fields) + "\r",
            shuffled_fields,
            130,
        ),
        (f"note,{HEADER},gender,note,", ["note", *FIELDS, "other", "note", ""], 40),
        (HEADER, list(FIELDS), 20),
        (HEADER.replace("gender", "Gender"), list(FIELDS), 5),
        (HEADER.replace(",", ";"), list(FIELDS), 5),
        (f'"{HEADER}', list(FIELDS), 5),
        ("", list(FIELDS), 5),
        (HEADER, list(FIELDS), 0),
    ]
    file_contents = [
        [header, *(_generate_data_line(rng, columns) for _ in range(num_lines))]
        for header, columns, num_lines in layouts
    ]
    header, *data_lines = redelivered_lines = file_contents[3]
    file_contents += [redelivered_lines, [header, *reversed(data_lines)], [HEADER]]
    files = {
        file_id: dict(enumerate(lines, start=1))
        for file_id, lines in enumerate(file_contents, start=1)
    }
    files[100] = {1 + 2 * index: line for index, line in enumerate(redelivered_lines)}
    files[101] = {2: HEADER}
    return files
