"""SQL expressions for parsing raw strings: missing-value tokens, whitespace, numbers and flags.

Most labels and flags are already clean, so they take a fast path of cheap comparisons. Regular
expressions and Unicode trimming cost several times as much and run only on the remaining values.
"""

import string
from itertools import chain

from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import case_when, literal, literal_list
from holdfast.schema import DECLARED_LABELS

# Strings that export tools write for missing values. They are matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Case-insensitive values that mean the customer has churned.
TRUTHY_VALUES = ("yes", "1", "true")

# Stricter than a cast, which would also accept "12d", "0x1p3" and "NaN".
NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Already-clean labels that skip normalization. This list affects performance only.
_COMMON_LABELS = ("Yes", "No", "Female", "Male", *chain(*DECLARED_LABELS.values()))


def present(text: str) -> str:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return f"IF({_is_missing(text)}, NULL, {text})"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def label(text: str) -> str:
    """Normalize a label for comparison: null if missing, otherwise trimmed with case preserved."""
    return f"IF({_is_common_label(text)}, {text}, {strip(present(text))})"


def fill_label(text: str, fill_value: str) -> str:
    """Replace null with the constant ``fill_value`` and trim the label."""
    filled = f"coalesce({text}, {literal(fill_value)})"
    return f"IF({_is_common_label(text)}, {text}, {strip(filled)})"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def matches_any_word(text: str, *words: str) -> str:
    """Check whether the trimmed text is in ``words``, ignoring ASCII case. Null input gives null."""
    padding = f"[{WHITE_SPACE}]*+"
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    pattern = rf"^{padding}(?i:{alternatives}){padding}\z"
    return f"({text} RLIKE {literal(pattern)})"


def yes_flag(text: str) -> str:
    """Return 1 for a truthy value and 0 for anything else, including null."""
    return f"IF({text} NOT IN ('No', '0') AND {matches_any_word(text, *TRUTHY_VALUES)}, 1Y, 0Y)"


def number(text: str) -> str:
    """Parse the text as a finite double, returning null for missing or invalid values."""
    return finite_or_null(
        f"try_cast(IF({text} RLIKE {literal(NUMBER_PATTERN)}, {text}, NULL) AS DOUBLE)"
    )


def small_integer(text: str) -> str:
    """Parse a number as a truncated tinyint, or true/false as 1/0. Anything else gives null."""
    return case_when(
        [
            (f"{text} = '0'", "0Y"),
            (f"{text} = '1' OR {matches_any_word(text, 'true')}", "1Y"),
            (matches_any_word(text, "false"), "0Y"),
        ],
        otherwise=f"try_cast({number(text)} AS TINYINT)",
    )


def unreadable_reason(text: str) -> str:
    """Return the reason code for a value that :func:`small_integer` failed to parse."""
    return case_when(
        [
            (f"{present(text)} IS NULL", "'missing'"),
            (f"{number(text)} IS NOT NULL", "'out_of_range'"),
        ],
        otherwise="'junk'",
    )


def _is_missing(text: str) -> str:
    return f"{text} IN ({literal_list(MISSING_TOKENS)})"


def _is_common_label(text: str) -> str:
    return f"{text} IN ({literal_list(_COMMON_LABELS)})"
