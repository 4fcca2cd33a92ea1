"""SQL expression builders for text and array operations that run in near-linear time per text."""

import string

from holdfast.functions.sql import literal

# Matches digits, ASCII letters and all non-ASCII characters. The JVM tests the parts of a character
# class sequentially, so listing the separators instead would test each letter against every range.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def let(body: str, /, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with named bindings, which may reference earlier ones.

    Each binding is evaluated once. A column alias cannot guarantee this, because the optimizer may
    inline its expression into a lambda, where it is re-evaluated for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def extract_all(text: str, pattern: str) -> str:
    """Return SQL that extracts the leftmost non-overlapping matches of a literal regex pattern."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Return SQL for an array's inclusive scan, given an associative template like ``"{} + {}"``.

    The scan takes log2(n) passes, whereas appending to an array n times would take quadratic time.
    """
    previous_expr = "_so_far[_at - shiftleft(1, _pass)]"
    step_expr = f"IF(_at >= shiftleft(1, _pass), {combine_template.format(previous_expr, '_each')}, _each)"
    passes_expr = "sequence(0, INT(log2(greatest(size(_numbers), 1))))"
    merge_lambda = (
        f"(_so_far, _pass) -> transform(_so_far, (_each, _at) -> {step_expr})"
    )
    return let(
        f"aggregate({passes_expr}, _numbers, {merge_lambda})", _numbers=array_expr
    )


def matches_with_offsets(
    text: str, pattern: str, length_template: str = "length({})"
) -> str:
    """Return SQL that lists each regex match as ``struct(start, end, value, before)``.

    ``pattern`` is a SQL expression and must not match the empty string. ``before`` is the text since
    the previous match. Offsets use the unit of ``length_template`` (code points by default), and
    ``end`` is exclusive.
    """
    gap_length = length_template.format("_gaps[_i]")
    match_length = length_template.format("_value")
    fields = f"_ends[_i] - {match_length} AS start, _ends[_i] AS end, _value AS value, _gaps[_i] AS before"
    return let(
        f"transform(_values, (_value, _i) -> struct({fields}))",
        _values=f"regexp_extract_all({text}, {pattern}, 0)",
        _gaps=f"IF(size(_values) > 0, split({text}, {pattern}), NULL)",
        _ends=prefix_scan(
            f"transform(_values, (_value, _i) -> {gap_length} + {match_length})",
            "{} + {}",
        ),
    )
