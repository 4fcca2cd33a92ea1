"""Compare every catalog query that has a SQL equivalent against DuckDB on the same tables."""

from functools import partial

import pytest

from holdfast.plans import (
    customers_sql,
    deliveries_sql,
    extracts_sql,
    history_sql,
    models_sql,
    quality_sql,
    reports_sql,
    steps_sql,
)
from holdfast.plans.catalog import QUERIES
from tests.compare import assert_matches_sql, run_checks_concurrently
from tests.limits import tiny_limits

SQL_MODULES = (
    customers_sql,
    deliveries_sql,
    extracts_sql,
    history_sql,
    models_sql,
    quality_sql,
    reports_sql,
    steps_sql,
)

# The reference SQL constant is the uppercased query name, unless the query returns another
# query's result.
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if module.__name__ == f"{QUERIES[name].__module__}_sql"
    and hasattr(module, name.upper())
} | {
    "export_extracts": extracts_sql.EXPORT_MANIFEST,
    "parquet_sink": extracts_sql.PARQUET_MANIFEST,
    "segments_csv_sink": extracts_sql.SEGMENT_EXTRACT,
    "detail_csv_sink": extracts_sql.HIGH_RISK_DETAIL,
    "database_extract_job": extracts_sql.DATABASE_DETAIL,
}

ORDERED_QUERIES = {
    "segment_extract",
    "segment_order",
    "segments_csv_sink",
    "high_risk_detail",
    "top_n_by_risk",
    "detail_csv_sink",
    "database_extract_job",
}

# These queries return rows even when the input tables are empty.
NON_EMPTY_QUERIES = (
    "overview_kpis",
    "run_summary",
    "cleaning_audit",
    "export_extracts",
    "risk_threshold_sweep",
    "feature_correlations",
)


def check(spark, tables, name):
    assert_matches_sql(
        QUERIES[name](spark, tables),
        SQL_BY_QUERY[name],
        tables,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def landed_outcomes(request, spark, small_tables):
    return run_checks_concurrently(request, partial(check, spark, small_tables))


@pytest.fixture(scope="module")
def odd_outcomes(request, spark, odd_tables):
    with tiny_limits():
        return run_checks_concurrently(request, partial(check, spark, odd_tables))


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, empty_tables):
    return run_checks_concurrently(request, partial(check, spark, empty_tables))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_landed_tables(landed_outcomes, name):
    landed_outcomes[name].result()


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables_using_large_data_paths(odd_outcomes, name):
    odd_outcomes[name].result()


@pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
def test_matches_sql_on_empty_tables(empty_outcomes, name):
    empty_outcomes[name].result()
