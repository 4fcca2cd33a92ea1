"""Licence detection with prioritised signature rules, in a single Spark SQL pass with no shuffle.

A rule's pattern is evaluated only on texts containing one of its keywords, so most texts only
incur the cost of word tokenisation. Overlapping detections are resolved in two steps. First, any
match contained in another is dropped, so "Lesser General Public License" is not also reported as
GPL. Then, for each partially overlapping pair, the lower-priority match is dropped. Ties are
broken in favour of the earlier rule.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_literal, literal
from holdfast.llm.documents import TEXT_EXPR
from holdfast.llm.expressions import (
    WORD_PATTERN,
    extract_all,
    let,
    matches_with_offsets,
    lower_ascii,
    prefix_scan,
)
from holdfast.llm.license_signatures import SIGNATURES, LicenseSignature

# Every occurrence of these phrases is reported, regardless of context or overlapping matches.
BASE_SIGNATURES = (
    LicenseSignature("mit", ("mit",), "mit license", 25),
    LicenseSignature("apache", ("apache",), "apache license", 25),
    LicenseSignature("gpl", ("general",), "general public license", 25),
)

_RULE_SCHEMA = "STRUCT<label: STRING, keywords: ARRAY<STRING>, pattern: STRING, priority: INT, rank: INT>"
_WORD_COUNT_TEMPLATE = "(octet_length({0}) - octet_length(replace({0}, ' ')))"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Detect licences in the full text of each row, including rows with null or duplicate ids.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Returns
    ``doc_id``, ``n_words``, ``base`` (matches of ``BASE_SIGNATURES``), ``detections`` (matches of
    ``signatures`` after overlap resolution), ``labels`` (the sorted, distinct labels from both) and
    ``score`` (the highest priority from both, divided by 100). Each match is a
    ``struct(label, start, end, priority)`` with zero-based word offsets and an exclusive end. Null
    and empty texts have no matches and a score of 0.
    """
    keywords = sorted(
        {word for rule in (*BASE_SIGNATURES, *signatures) for word in rule.keywords}
    )
    all_matches = "concat(_base, _detections)"
    scan_expr = let(
        f"""struct(
            BIGINT(size(_words)) AS n_words,
            _base AS base,
            _detections AS detections,
            sort_array(array_distinct({all_matches}.label)) AS labels,
            coalesce(array_max({all_matches}.priority), 0) / 100 AS score)""",
        # Full lowercasing is faster than ASCII-only, and can only make the prefilter less strict.
        _words=extract_all("lower(text)", WORD_PATTERN),
        _keywords=f"array_intersect(_words, {array_literal(map(str.lower, keywords), 'STRING')})",
        _spaced=f"IF(size(_keywords) = 0, '', {_normalize_spacing('text')})",
        _base=_format_detections(_find_matches(BASE_SIGNATURES)),
        _detections=_format_detections(_resolve_overlaps(_find_matches(signatures))),
    )
    return docs.selectExpr("doc_id", TEXT_EXPR).selectExpr(
        "doc_id", f"inline(array({scan_expr}))"
    )


def _normalize_spacing(text: str) -> str:
    """Build SQL that normalises text to ASCII-lowercased words, each followed by one space."""
    return lower_ascii(
        f"concat(array_join({extract_all(text, WORD_PATTERN)}, ' '), ' ')"
    )


def _find_matches(signatures: Sequence[LicenseSignature]) -> str:
    """Build SQL that finds the matches of the rules passing the keyword prefilter.

    Matches are sorted by start offset, then longest first, then highest priority first.
    """
    rules = [
        {
            "label": rule.label,
            "keywords": [word.lower() for word in rule.keywords],
            "pattern": f"(?<![^ ])(?:{rule.pattern}) ",
            "priority": rule.priority,
            "rank": rank,
        }
        for rank, rule in enumerate(sorted(signatures, key=lambda rule: -rule.priority))
    ]
    rules_expr = f"from_json({literal(json.dumps(rules))}, 'ARRAY<{_RULE_SCHEMA}>')"
    candidate_rules = (
        f"filter({rules_expr}, _rule -> arrays_overlap(_rule.keywords, _keywords))"
    )
    fields = (
        "_m.start AS start, -_m.end AS longest_first, _rule.rank AS rank, "
        "_m.end AS end, _rule.label AS label, _rule.priority AS priority"
    )
    rule_matches = matches_with_offsets(
        "_spaced", "_rule.pattern", _WORD_COUNT_TEMPLATE
    )
    all_matches = f"flatten(transform({candidate_rules}, _rule -> transform({rule_matches}, _m -> struct({fields}))))"
    return f"IF(size(_keywords) = 0, array(), sort_array({all_matches}))"


def _resolve_overlaps(matches: str) -> str:
    """Build SQL that drops nested matches, then those overlapping a better-ranked match.

    ``matches`` must already be sorted.
    """
    # After nested matches are removed, start offsets are unique and so are end offsets. Any match
    # that overlaps an n-word match is therefore fewer than n positions away in the array.
    match_length = "(_d.end - _d.start)"
    neighbors = (
        f"slice(_outer, greatest(_k + 1 - {match_length}, 1), 2 * {match_length})"
    )
    suppression_condition = (
        "_e.rank < _d.rank AND _e.start < _d.end AND _d.start < _e.end"
    )
    return let(
        f"filter(_outer, (_d, _k) -> NOT exists({neighbors}, _e -> {suppression_condition}))",
        _all=matches,
        _reach=prefix_scan("_all.end", "greatest({}, {})"),
        _outer="filter(_all, (_d, _k) -> _d.end > coalesce(get(_reach, _k - 1), 0))",
    )


def _format_detections(matches: str) -> str:
    fields = (
        "_d.label AS label, _d.start AS start, _d.end AS end, _d.priority AS priority"
    )
    return f"transform(filter({matches}, _d -> _d.label IS NOT NULL), _d -> struct({fields}))"
