"""Tests for point-in-time matching of captures against URL lists, using synthetic data."""

import random
from datetime import timedelta

import pytest

from holdfast.llm.url_lists import ACTIONS, evaluate_captures, build_validity_intervals
from tests.builders import BASE_DATETIME, make_df
from tests.compare import assert_same_rows


def day_to_date(day):
    return None if day is None else BASE_DATETIME + timedelta(days=day)


def create_entries_df(spark, entries):
    rows = [(*entry[:3], day_to_date(entry[3])) for entry in entries]
    schema = (
        "list_name STRING, pattern STRING, action STRING, effective_at TIMESTAMP_NTZ"
    )
    return make_df(spark, rows, schema)


def run_judge_captures(spark, captures, entries):
    rows = [
        (page_id, url, day_to_date(fetch_day)) for page_id, url, fetch_day in captures
    ]
    captures_df = make_df(
        spark, rows, "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ"
    )
    name_collision_df = captures_df.selectExpr(
        "*", "'x' AS rule", "'x' AS action", "true AS blocked"
    )
    return evaluate_captures(name_collision_df, create_entries_df(spark, entries))


def test_validity_interval_ends_at_next_entry_in_same_list(spark):
    entries = [
        ("a", "HTTP://Bad.test./", "block", 1),
        ("a", "bad.test", "block", 1),
        ("a", "bad.test", "remove", 1),
        ("a", "bad.test", "remove", 5),
        ("a", "bad.test", "allow", 9),
        (None, "bad.test/x/", "block", 3),
        ("a", None, "block", 1),
        ("a", "bad.test", "block", None),
        ("a", "bad.test", "unheard of", 2),
        ("a", "bad.test", None, 2),
    ]
    assert_same_rows(
        build_validity_intervals(create_entries_df(spark, entries)).collect(),
        [
            ("a", "bad.test", "block", day_to_date(1), day_to_date(5)),
            ("a", "bad.test", "allow", day_to_date(9), None),
            (None, "bad.test/x", "block", day_to_date(3), None),
        ],
    )


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [
        ("a", "bad.test", "block", 10),
        ("a", "bad.test", "remove", 20),
        ("b", "bad.test/fine", "allow", 0),
        ("a", "2.1", "block", 0),
        ("a", "192.0.2.9", "block", 0),
    ]
    expected = [
        (1, "https://user:pw@WWW.Bad.Test:8080/x?y#z", 10, True),
        (1, "https://user:pw@WWW.Bad.Test:8080/x?y#z", 10, True),
        (2, "http://bad.test", 9.99, False),
        (3, "http://bad.test", 20, False),
        (4, "http://notbad.test/", 15, False),
        (5, "http://bad.test@good.test/bad.test", 15, False),
        (6, "http://bad.test/fine/page", 15, False),
        (7, "http://bad.test/finery", 15, True),
        (None, "http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15, True),
        (8, "http://192.0.2.1/", 15, False),
        (9, "192.0.2.9/x", 15, True),
        (10, "http://bad.test", None, False),
        (11, None, 15, False),
        (12, "", 15, False),
    ]
    result_df = run_judge_captures(
        spark, [row[:3] for row in expected], entries
    ).select("page_id", "blocked")
    assert_same_rows(result_df.collect(), [(row[0], row[3]) for row in expected])


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_host_and_frequently_updated_rule_match_brute_force(spark):
    rng = random.Random(0)
    rules = ["hot.test"] * 6 + ["hot.test/a", "x.hot.test", "cold.test"]
    entries = [
        (rng.choice("pq"), rng.choice(rules), rng.choice(ACTIONS), rng.randrange(60))
        for _ in range(200)
    ]
    captures = [
        (n, f"http://{rng.choice(rules)}/{n}", rng.randrange(-3, 65))
        for n in range(400)
    ]

    expected = []
    for page_id, url, fetch_day in captures:
        state = {}
        for name, rule, action, effective_day in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
        ):
            if effective_day <= fetch_day and f"{rule}/" in url:
                state[name, rule] = action
        active = [
            ("/" in r, len(r), a, n, r) for (n, r), a in state.items() if a != "remove"
        ]
        expected.append((page_id, len(active), *max(active, default=[None] * 5)[2:]))
    result_df = run_judge_captures(spark, captures, entries)
    assert_same_rows(
        result_df.select(
            "page_id", "n_active", "action", "list_name", "rule"
        ).collect(),
        expected,
    )


def test_empty_tables_block_nothing(spark):
    assert run_judge_captures(spark, [], [("a", "bad.test", "block", 0)]).isEmpty()
    assert run_judge_captures(spark, [(1, "bad.test", 1)], []).select(
        "blocked"
    ).collect() == [(False,)]
