"""SQL expressions for parsing CSV lines and tracking multiline quoted fields.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all files. Here,
each input file has its own header, and malformed lines must be reported.
"""

from holdfast.functions.sql import case_when, literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
# Like _FIELD, but allows text after the closing quote, as in: "VIP" caller
_LENIENT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_UNCLOSED_LAST_FIELD = rf'(?:{_LENIENT_FIELD},)*+"{_QUOTED_CONTENT}\z'

CARRIAGE_RETURN = literal("\r")
_BYTE_ORDER_MARK = literal("﻿")


def has_content(line: str) -> str:
    """Check that the line is neither empty nor a lone carriage return."""
    return f"{line} NOT IN ('', {CARRIAGE_RETURN})"


def has_quote(line: str) -> str:
    """Check whether the line contains a double quote."""
    return f"""contains({line}, '"')"""


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return, if present."""
    return f"IF(endswith({line}, {CARRIAGE_RETURN}), left({line}, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    """Remove the byte-order mark (BOM) from a file's first line, if present."""
    return f"IF(startswith({line}, {_BYTE_ORDER_MARK}), substr({line}, 2), {line})"


def csv_fields(line: str, loose: bool = False) -> str:
    """Parse the line into an array of unquoted fields, or null if its quoting is malformed.

    A quoted field escapes inner quotes by doubling them and must close right before a comma or the
    end of the line. Other quotes, and backslashes, are ordinary characters. With ``loose``, text
    may follow the closing quote, in which case the field is kept verbatim.
    """
    field_regex = _LENIENT_FIELD if loose else _FIELD
    token_regex = literal(rf"\G({field_regex}),")
    line_regex = rf"{field_regex}(?:,{field_regex})*+\z"
    is_quoted = """startswith(token, '"')"""
    if loose:
        is_quoted += " AND " + _starts_with("token", rf'"{_QUOTED_CONTENT}"\z')
    tokens = f"regexp_extract_all(concat({line}, ','), {token_regex}, 1)"
    unescaped_token = """replace(substr(token, 2, length(token) - 2), '""', '"')"""
    unquoted_fields = (
        f"transform({tokens}, token -> IF({is_quoted}, {unescaped_token}, token))"
    )
    return case_when(
        [
            (f"NOT {has_quote(line)}", f"split({line}, ',')"),
            (_starts_with(line, line_regex), unquoted_fields),
        ]
    )


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"({has_quote(line)} AND {_starts_with(line, _UNCLOSED_LAST_FIELD)})"


def quoted_field_continues(line: str) -> str:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return _starts_with(
        line, rf'{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_UNCLOSED_LAST_FIELD})'
    )


def has_malformed_closing_quote(line: str) -> str:
    """Check whether a line starting inside a quoted field has stray text after the closing quote."""
    return _starts_with(line, rf'{_QUOTED_CONTENT}"(?!,|\r?\z)')


def _starts_with(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal('^' + pattern)})"
