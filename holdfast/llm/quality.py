"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules drop documents that are too short or too repetitive. Each remaining document is
mapped to a feature vector and rejected if its Mahalanobis distance from its cohort's robust
estimate (:mod:`holdfast.llm.robust`) exceeds a threshold. Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.llm.documents import TEXT_EXPR, to_keyed_rows
from holdfast.llm.expressions import extract_all, let
from holdfast.llm.robust import RobustEstimates, chi_squared_quantile
from holdfast.operators.joins import broadcast_if_small, join_null_safe
from holdfast.storage.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_nonletters",
)

# Maps each feature expression to the minimum spread assumed for any cohort. The arcsine square
# root transform stabilizes the variance of a proportion.
_OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_nonletters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
# Quantizing to a power-of-two grid makes sums exact, so estimates do not depend on partitioning.
_GRID = 256

# A document is scored against the first of these cohorts that meets the minimum size.
_COHORT_KEYS = (
    "xxhash64(2, lang IS NULL, lang, source IS NULL, source)",
    "xxhash64(1, lang IS NULL, lang)",
    "xxhash64(0)",
)
_QUALITY_JOIN_KEYS = ("doc_id", "text_hash", "lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for outlier detection.

    ``support`` is the fraction of a cohort assumed to be inliers. ``coverage`` is the fraction of
    a normally distributed population that passes the outlier test.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    coverage: float = 0.9999
    min_cohort: int = 100


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source`` and ``COUNT_COLUMNS`` for every row.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols
    are ``#*$%&|<>``, capitals are A-Z, and non-letters are ASCII digits and punctuation. Only lines
    that contain a word are counted, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    counts_expr = let(
        """struct(
            size(_words) AS n_words,
            length(array_join(_words, '')) AS word_chars,
            regexp_count(_marks, '[#*$%&|<>]') AS n_symbols,
            size(_lines) - size(array_distinct(_lines)) AS n_dup_lines,
            _repeats AS n_repeat_words,
            size(_lines) AS n_lines,
            _capitals AS n_capitals,
            length(_marks) - _capitals AS n_nonletters)""",
        _words=extract_all("text", r"\S+"),
        _repeats=_count_repeated_words("_words"),
        _lines=r"filter(split(text, '\n'), _line -> _line RLIKE r'\S')",
        _marks=f"array_join({extract_all('text', '[!-`{-~]+')}, '')",
        _capitals="regexp_count(_marks, '[A-Z]')",
    )
    return (
        docs.selectExpr("doc_id", "lang", "source", TEXT_EXPR)
        .selectExpr("*", "xxhash64(text) AS text_hash", f"inline(array({counts_expr}))")
        .select(
            *_QUALITY_JOIN_KEYS,
            *aliased_columns(**{name: f"BIGINT({name})" for name in COUNT_COLUMNS}),
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``base_failed``, ``distance`` and ``kept``.

    Rows that fail the fixed rules, including null and empty texts, have a null distance and are
    excluded from the estimates. A null ``lang`` or ``source`` is treated as its own group. A cohort
    with fewer than ``min_cohort`` documents falls back to its language, then to the whole corpus;
    if that is also too small, only the fixed rules apply. Duplicate rows each count toward the
    estimates and get the same result.
    """
    failed_expr = (
        f"n_words < {max(rules.min_words, 1)} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    features_expr = ", ".join(
        f"rint({_GRID} * {feature}) / {_GRID}" for feature in _OUTLIER_FEATURES
    )
    rows = with_sql(
        compute_text_statistics(docs),
        base_failed=failed_expr,
        vector=f"IF({failed_expr}, NULL, array({features_expr}))",
    )
    rows = materialize(rows, "statistics")
    cohort_vectors = rows.filter("NOT base_failed").selectExpr(
        f"explode(array({', '.join(_COHORT_KEYS)})) AS cohort", "vector"
    )
    estimates = RobustEstimates(
        cohort_vectors,
        list(_OUTLIER_FEATURES.values()),
        rules.support,
        rules.min_cohort,
    )

    rows = with_sql(rows, distance="DOUBLE(NULL)")
    for cohort_key in _COHORT_KEYS:
        with_cohort = with_sql(rows, cohort=f"IF(distance IS NULL, {cohort_key}, NULL)")
        scored = estimates.with_distance(with_cohort)
        rows = with_sql(scored, distance="coalesce(distance, sqrt(squared_distance))")
        rows = rows.drop("cohort", "squared_distance")
    threshold = literal(
        chi_squared_quantile(rules.coverage, len(_OUTLIER_FEATURES)) ** 0.5
    )
    passed_expr = f"NOT base_failed AND coalesce(distance <= {threshold}, true)"
    return with_sql(rows, kept=passed_expr).drop("vector")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unchanged."""
    rejected_keys = (
        evaluate_quality(docs, rules).filter("NOT kept").select(*_QUALITY_JOIN_KEYS)
    )
    rows = to_keyed_rows(docs).selectExpr("*", "row.lang", "row.source")
    return join_null_safe(
        rows, broadcast_if_small(rejected_keys), _QUALITY_JOIN_KEYS, "anti"
    ).select("row.*")


def _count_repeated_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by a repeated trigram.

    Trigrams are first sorted as integers, with a 32-bit hash in the high bits and the position in
    the low bits. The few that share a hash with a neighbor are then sorted and compared by their
    words, so hash collisions do not affect the count.
    """
    trigram_expr = f"{words}[_i], {words}[_i + 1], {words}[_i + 2]"

    def select_duplicates(sorted_array: str, key_template: str) -> str:
        prev_key, next_key = (
            key_template.format(f"get({sorted_array}, _j {sign} 1)") for sign in "-+"
        )
        return f"filter({sorted_array}, (_x, _j) -> {key_template.format('_x')} IN ({prev_key}, {next_key}))"

    positions_expr = f"sequence(0, size({words}) - 3)"
    packed_expr = f"hash({trigram_expr}) * {2**32} + _i"
    count_expr = let(
        "size(array_distinct(flatten(transform(_repeated, _x -> sequence(_x.i, _x.i + 2)))))",
        _hashed=f"sort_array(transform({positions_expr}, _i -> {packed_expr}))",
        _alike=select_duplicates("_hashed", "shiftright({}, 32)"),
        _suspects=f"transform(_alike, _x -> INT(pmod(_x, {2**32})))",
        _spelled=f"sort_array(transform(_suspects, _i -> struct(array({trigram_expr}) AS w, _i AS i)))",
        _repeated=select_duplicates("_spelled", "{}.w"),
    )
    return f"IF(size({words}) < 3, 0, {count_expr})"
