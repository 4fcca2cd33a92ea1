"""Helpers for escaping SQL literals, building expressions and applying them to DataFrames."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None

# Escape anything outside printable ASCII, single quotes, backslashes, and "$", which would
# trigger variable substitution.
_NEEDS_ESCAPE = re.compile(r"[^ -~]|['\\$]")


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal that round-trips exactly. Safe for untrusted strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match[0]):08X}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for an ``IN`` list or an array."""
    return ", ".join(map(literal, values))


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def array_literal(values: Iterable[Scalar], element_type: str) -> str:
    """Build an array literal that has the given element type even when empty."""
    return f"CAST(array({literal_list(values)}) AS ARRAY<{element_type}>)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs. The first match is used."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def map_lookup(key: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up ``key`` in a small constant map, returning null if it is not found."""
    entries = literal_list(chain.from_iterable(mapping.items()))
    return f"try_element_at(map({entries}), {key})" if mapping else "NULL"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, since a long chain would be too deep to parse."""
    if len(terms) <= 2:
        return " + ".join(terms) or "0"
    mid = len(terms) // 2
    return f"({total(terms[:mid])}) + ({total(terms[mid:])})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Comma-join the names whose condition is true, giving an empty string if there are none."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that emits one row per mapping of column names to expressions."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
    )
    return "inline(array(" + ", ".join(f"struct({struct})" for struct in structs) + "))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_sql(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, in a single projection."""
    if not expressions:
        return frame
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def existing_columns(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Filter ``names`` to the columns that exist in ``frame``."""
    columns = set(frame.columns)
    return [name for name in names if name in columns]


def create_constant_df(
    spark: SparkSession, rows: Iterable[Iterable[Scalar]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as fitted coefficients, without Python workers."""
    structs = ", ".join(f"struct({literal_list(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )
