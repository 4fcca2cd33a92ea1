"""Evaluate captured URLs against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Each capture is exploded into its few
candidate rules, and an as-of join finds each rule's interval at fetch time. The join is a
time-ordered merge over evenly sized slices, so a hot key (a host with a third of all captures, or a
rule that changes daily) causes neither task skew nor join fan-out. Everything runs in Spark SQL.
"""

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.llm.expressions import let
from holdfast.operators.joins import join_null_safe, lookup_join
from holdfast.operators.ordering import PartitionedOrdering, previous_max, next_value
from holdfast.storage.scratch import materialize

# In ascending priority, used to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches the scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#\s]*+)"
)
_ENTRY_KEY_COLUMNS = ("list_name", "rule")

# Most rules have only a few rows, so split hot keys into small slices to keep tasks balanced.
_ROWS_PER_SLICE = 256


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(list_name, rule, action, valid_from, valid_to)`` intervals from list entries.

    Each entry has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``) and ``effective_at``.
    A pattern is a domain with an optional path, and ``rule`` is its canonical form. An interval
    includes ``valid_from`` and ends at the list's next entry for the same rule; a null ``valid_to``
    means it is open-ended. Entries are deduplicated, and those without a host, timestamp or known
    action are dropped. A null ``list_name`` is treated as its own list.
    """
    actions_expr = f"array({', '.join(map(literal, ACTIONS))})"
    labels, segments = _parts("pattern")
    events = (
        entries.selectExpr(
            "list_name",
            f"{labels} AS labels",
            f"{segments} AS segments",
            "effective_at AS valid_from",
            f"INT(array_position({actions_expr}, action)) AS strength",
        )
        .filter("size(labels) > 0 AND valid_from IS NOT NULL AND strength > 0")
        .groupBy(
            "list_name",
            *aliased_columns(rule=_rule_key("labels", "segments")),
            "valid_from",
        )
        .agg(*aliased_columns(action=f"element_at({actions_expr}, max(strength))"))
    )
    events = materialize(events, "list-events")
    intervals = PartitionedOrdering(events, _ENTRY_KEY_COLUMNS, ["valid_from"]).scan(
        events, valid_to=next_value("valid_from")
    )
    return intervals.filter("action != 'remove'").select(
        *_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to"
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (``page_id``, ``url``, ``fetched_at``) to the rules active at fetch time.

    A rule matches its domain and all subdomains, and its path and all subpaths. Scheme, user info,
    port, query, fragment and host case are ignored. Among active rules, the one with the most path
    segments takes precedence, then the one with the most domain labels, then block over allow.
    Remaining ties go to the list name that sorts last.

    Returns the three input columns, ``n_active`` (the number of matching active entries), the
    highest-precedence entry's ``list_name``, ``rule``, ``action`` and ``valid_from``, and
    ``blocked``. Captures with a null timestamp or no host match nothing. Duplicate rows are
    preserved and get the same result.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    intervals = materialize(build_validity_intervals(entries), "intervals")
    path_depth = "size(split(rule, '/')) - 1"
    host_depth = "size(split(split_part(rule, '/', 1), '[.]'))"
    # No rule exceeds these depths, so longer host suffixes and path prefixes need no lookup.
    max_depths = intervals.selectExpr(
        f"coalesce(max({host_depth}), 1)", f"coalesce(max({path_depth}), 0)"
    ).first()
    fetches = captures.filter("fetched_at IS NOT NULL").select(
        "url", "fetched_at", "page_id"
    )
    candidates = lookup_join(
        fetches.selectExpr(
            "*", f"explode({_candidate_rules('url', *max_depths)}) AS rule"
        ),
        intervals.select(*_ENTRY_KEY_COLUMNS).distinct(),
        ["rule"],
        spread_by=fetches.columns,
    )

    active_matches = _as_of_join(
        materialize(candidates.drop("page_id").distinct(), "probes"), intervals
    )
    precedence = (
        f"struct({path_depth}, {host_depth}, action, list_name, rule, valid_from)"
    )
    decisions = active_matches.groupBy("url", "fetched_at").agg(
        *aliased_columns(n_active="count(*)", deciding=f"max({precedence})")
    )
    joined_df = join_null_safe(
        captures, materialize(decisions, "verdicts"), ["url", "fetched_at"], "left"
    )
    return joined_df.selectExpr(
        *captures.columns,
        "coalesce(n_active, 0) AS n_active",
        *(f"deciding.{name}" for name in ("list_name", "rule", "action", "valid_from")),
        "deciding.action <=> 'block' AS blocked",
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's interval at ``fetched_at``, dropping unmatched rows."""
    timeline = intervals.selectExpr(
        *_ENTRY_KEY_COLUMNS,
        "valid_from AS fetched_at",
        "struct(valid_from, valid_to, action) AS interval",
    ).unionByName(candidates, allowMissingColumns=True)
    # Interval rows have a null URL, so they sort before candidates with the same timestamp.
    ordering = PartitionedOrdering(
        timeline, _ENTRY_KEY_COLUMNS, ["fetched_at", "url"], slice_rows=_ROWS_PER_SLICE
    )
    merged_df = ordering.scan(timeline, latest=previous_max("interval"))
    return merged_df.filter(
        "url IS NOT NULL AND latest IS NOT NULL AND (fetched_at >= latest.valid_to) IS NOT TRUE"
    ).select(
        "url", "fetched_at", *_ENTRY_KEY_COLUMNS, "latest.action", "latest.valid_from"
    )


def _parts(url: str) -> tuple[str, str]:
    """Return SQL expressions for a URL's host labels and path segments."""
    host, path = (
        f"regexp_extract({url}, {literal(_URL_PATTERN)}, {group})" for group in (1, 2)
    )
    return (
        f"array_remove(split(lower({host}), '[.]'), '')",
        f"array_remove(split({path}, '/'), '')",
    )


def _rule_key(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"


def _candidate_rules(url: str, max_labels: int, max_segments: int) -> str:
    """Return SQL combining every host suffix with every path prefix. IP addresses are not split."""
    labels, segments = _parts(url)
    is_ip_address = "try_element_at(_labels, -1) RLIKE '^[0-9]+$'"
    suffix_lengths = (
        f"filter(sequence(1, {max_labels}), "
        f"_n -> IF({is_ip_address}, _n = size(_labels), _n <= size(_labels)))"
    )
    prefix_lengths = f"sequence(0, least(size(_segments), {max_segments}))"
    rule = _rule_key("slice(_labels, -_n, _n)", "slice(_segments, 1, _k)")
    return let(
        f"flatten(transform({suffix_lengths}, _n -> transform({prefix_lengths}, _k -> {rule})))",
        _labels=labels,
        _segments=segments,
    )
