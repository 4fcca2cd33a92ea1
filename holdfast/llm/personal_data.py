"""Detect and redact personal data (PII), learning context patterns to find other identifiers.

Validated email addresses, IP addresses, card numbers and phone numbers are always reported. Along
with quoted strings that look like secret keys, they are also the *seeds* for pattern bootstrapping
(Agichtein and Gravano 2000). An *instance* is an identifier-like string, and a *pattern* is the one
or two words preceding it. They form a bipartite graph whose sides are scored alternately:

- a pattern's confidence is the total trust score of its distinct instances, relative to everything
  that follows those words anywhere in the corpus;
- an instance's trust score is the confidence of its best accepted pattern, times a decay factor.

An instance is reported wherever it follows an accepted pattern. Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array_literal, literal, aliased_columns, with_sql
from holdfast.llm.documents import (
    ROW_KEY_COLUMNS,
    TEXT_EXPR,
    TEXT_HASH_EXPR,
    to_keyed_rows,
)
from holdfast.llm.expressions import (
    WORD_PATTERN,
    extract_all,
    let,
    matches_with_offsets,
    prefix_scan,
)
from holdfast.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    estimate_fixed_width_bytes,
    join_null_safe,
)
from holdfast.storage.scratch import materialize

LEARNED_KIND = "identifier"

_DIGITS = "regexp_replace(_m.value, '[^0-9]+', '')"
_LUHN_TERM = "(_d, _i) -> IF(_i % 2 = 0, INT(_d), INT(_d) * 2 % 10 + INT(_d) DIV 5)"
_LUHN_SUM = f"aggregate(transform(split(reverse({_DIGITS}), ''), {_LUHN_TERM}), 0L, (_a, _b) -> _a + _b)"

# Regex and validation predicate for each kind. The possessive quantifiers and lookbehinds do not
# change what matches; they prevent quadratic backtracking and deep recursion on long runs.
_VALIDATED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(_m.value, '[.]'), _part -> try_cast(_part AS INT) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) BETWEEN 14 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"),
}
BASE_KINDS = tuple(_VALIDATED_PATTERNS)
_KINDS_ARRAY = array_literal([*BASE_KINDS, LEARNED_KIND], "STRING")

# Matches alphanumeric runs joined by single separators, with at least one digit overall. A token
# is an instance if it meets the minimum length and contains at least two digits.
_TOKEN_PATTERN = (
    r"(?<![A-Za-z0-9])(?=(?:[A-Za-z]++[._@/+-]?+)*+[0-9])(?<![A-Za-z0-9][._@/+-])"
    r"[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+"
)
_IS_INSTANCE = "length(_m.value) >= 6 AND _m.value RLIKE '[0-9][^0-9]*+[0-9]'"
_IS_QUOTED_KEY = (
    "right(_m.before, 1) IN ('\"', \"'\") AND _m.value RLIKE '^[A-Za-z0-9]{32,}+$'"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and trust propagation settings.

    A pattern needs at least ``min_support`` distinct trusted instances and a score of at least
    ``min_confidence``. Each hop from a pattern to an instance multiplies the trust score by
    ``decay``, which limits semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.4
    decay: float = 0.9
    iterations: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``(doc_id, text_hash, spans)`` for every row, including null and duplicate IDs.

    A span is ``struct(kind, start, end)``, in code points with an exclusive end. Spans are sorted
    by start, then in ``BASE_KINDS`` order. Spans of different base kinds may overlap, but a learned
    ``identifier`` never overlaps another span. Null and empty texts have no spans. Duplicate
    documents do not increase a pattern's support.
    """
    texts = docs.selectExpr("doc_id", TEXT_HASH_EXPR, TEXT_EXPR)
    scanned = materialize(_scan(texts), "mentions")
    mentions = scanned.selectExpr(*ROW_KEY_COLUMNS, "inline(mentions)").selectExpr(
        "* EXCEPT (patterns)", "explode(patterns) AS pattern"
    )
    patterns = learn_patterns(mentions, texts, config).select("pattern")
    learned_spans = (
        mentions.filter(f"kind = {len(BASE_KINDS)}")
        .join(broadcast_if_small(patterns), "pattern", "semi")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(*aliased_columns(learned="collect_set(struct(start, kind, end))"))
    )
    validated_expr = f"filter(mentions, m -> m.kind < {len(BASE_KINDS)})"
    base_spans_expr = f"transform({validated_expr}, m -> struct(m.start AS start, m.kind AS kind, m.end AS end))"
    span_expr = (
        f"struct({_KINDS_ARRAY}[m.kind] AS kind, m.start AS start, m.end AS end)"
    )
    spans_expr = f"transform(sort_array(concat({base_spans_expr}, coalesce(learned, array()))), m -> {span_expr})"
    return join_null_safe(scanned, learned_spans, ROW_KEY_COLUMNS, "left").select(
        *ROW_KEY_COLUMNS, *aliased_columns(spans=spans_expr)
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all rows with each span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. ``n_chars``, if present, is
    recomputed for redacted texts. All other values, including null texts, are unchanged.
    """
    doc_spans = (
        find_personal_data(docs, config)
        .filter("size(spans) > 0")
        .dropDuplicates(ROW_KEY_COLUMNS)
    )
    # Unlike substring, indexing a character array stays linear on long texts with many spans.
    slice_text = (
        "IF({1} > {0}, array_join(transform(sequence({0}, {1} - 1), _c -> _chars[_c]), ''), '')"
    ).format
    prev_end_expr = "coalesce(get(_reach, _i - 1), 0)"
    segment_expr = (
        f"concat({slice_text(prev_end_expr, '_s.start')}, '[', upper(_s.kind), ']')"
    )
    redacted_expr = let(
        f"concat(array_join(_pieces, ''), {slice_text('element_at(_reach, -1)', 'size(_chars)')})",
        _chars="split(row.text, '')",
        _reach=prefix_scan("spans.end", "greatest({}, {})"),
        _pieces=f"transform(spans, (_s, _i) -> IF(_s.start < {prev_end_expr}, '', {segment_expr}))",
    )
    rows = join_null_safe(
        to_keyed_rows(docs), broadcast_if_small(doc_spans), ROW_KEY_COLUMNS, "left"
    )
    rows = with_sql(rows, redacted=f"IF(spans IS NULL, NULL, {redacted_expr})")
    row = F.col("row").withField("text", F.expr("coalesce(redacted, row.text)"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("coalesce(length(redacted), row.n_chars)")
        )
    return rows.select(row.alias("row")).select("row.*")


def learn_patterns(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Learn accepted ``(pattern, confidence)`` rows from ``(pattern, instance, is_seed)`` rows."""
    edges = mentions.groupBy("pattern", "instance").agg(
        *aliased_columns(mentions="count(*)", is_seed="bool_or(is_seed)")
    )
    edges = materialize(edges, "edges")
    match_counts = materialize(
        _count_pattern_matches(edges, texts, config.min_support), "fillers"
    )
    seeds = edges.filter("is_seed").selectExpr("instance", "1D AS trust")

    accepted = match_counts.selectExpr("pattern", "0D AS confidence").limit(0)
    accepted_count = 0
    for _ in range(config.iterations):
        inferred = edges.join(accepted, "pattern").selectExpr(
            "instance", f"{literal(float(config.decay))} * confidence AS trust"
        )
        instance_scores = (
            seeds.union(inferred)
            .groupBy("instance")
            .agg(*aliased_columns(trust="max(trust)"))
        )
        pattern_scores = (
            edges.join(materialize(instance_scores, "trusted"), "instance")
            .groupBy("pattern")
            .agg(*aliased_columns(support="count(*)", trust="sum(trust)"))
            .filter(f"support >= {config.min_support}")
            .join(match_counts, "pattern")
            .selectExpr("pattern", "round(trust / (fillers + 1), 9) AS confidence")
        )
        accepted = pattern_scores.filter(
            f"confidence >= {literal(float(config.min_confidence))}"
        )
        accepted = materialize(accepted, "patterns")
        previous_count = accepted_count
        accepted_count = accepted.count()
        if accepted_count == previous_count:
            break
    return accepted


def _count_pattern_matches(
    edges: DataFrame, texts: DataFrame, min_support: int
) -> DataFrame:
    """Count each candidate pattern's matches in the corpus, counting each instance only once."""
    candidates = (
        edges.groupBy("pattern")
        .agg(*aliased_columns(instances="count(*)", mentions="sum(mentions)"))
        .filter(f"instances >= {min_support}")
        .selectExpr("*", "xxhash64(split(pattern, ' ')) AS context")
    )
    candidates = materialize(candidates, "induced")
    contexts = (
        texts.selectExpr(f"{extract_all('lower(text)', WORD_PATTERN)} AS last")
        .selectExpr(
            "inline(arrays_zip(array_prepend(last, ''), last)) AS (earlier, last)"
        )
        .filter("last IS NOT NULL")
        .selectExpr("stack(2, xxhash64(last), xxhash64(earlier, last)) AS context")
    )
    if fits_broadcast(estimate_fixed_width_bytes(candidates.count(), 1)):
        contexts = contexts.join(
            F.broadcast(candidates.select("context")), "context", "semi"
        )
    return candidates.join(
        contexts.groupBy("context").count(), "context", "left"
    ).selectExpr("pattern", "instances + greatest(count - mentions, 0) AS fillers")


def _scan(texts: DataFrame) -> DataFrame:
    """Extract each row's ``mentions``.

    ``kind`` is an index into ``BASE_KINDS``, or ``len(BASE_KINDS)`` for a candidate identifier.
    """
    patterns_expr = let(
        "slice(array(get(_w, size(_w) - 1), concat(get(_w, size(_w) - 2), ' ', "
        "get(_w, size(_w) - 1))), 1, size(_w))",
        _w=extract_all("lower(right(_m.before, 200))", WORD_PATTERN),
    )

    def build_mentions_expr(kind: int, regex: str, predicate: str, is_seed: str) -> str:
        fields = (
            f"_m.start AS start, {kind} AS kind, _m.end AS end, "
            f"xxhash64(lower(_m.value)) AS instance, {is_seed} AS is_seed, {patterns_expr} AS patterns"
        )
        matches_expr = (
            f"filter({matches_with_offsets('text', literal(regex))}, _m -> {predicate})"
        )
        return f"transform({matches_expr}, _m -> struct({fields}))"

    mention_exprs = [
        build_mentions_expr(kind, *rule, "true")
        for kind, rule in enumerate(_VALIDATED_PATTERNS.values())
    ]
    mention_exprs.append(
        build_mentions_expr(
            len(BASE_KINDS), _TOKEN_PATTERN, _IS_INSTANCE, _IS_QUOTED_KEY
        )
    )
    # Instances never overlap each other, so any overlap must be with a validated span.
    overlaps_expr = "get(_reach, _i - 1) > _m.start OR get(_all, _i + 1).start < _m.end"
    resolved_expr = let(
        f"filter(_all, (_m, _i) -> _m.kind < {len(BASE_KINDS)} OR ({overlaps_expr}) IS NOT TRUE)",
        _all=f"sort_array(concat({', '.join(mention_exprs)}))",
        _reach=prefix_scan("_all.end", "greatest({}, {})"),
    )
    return texts.selectExpr(
        *ROW_KEY_COLUMNS,
        f"IF(text RLIKE '[0-9@]', {resolved_expr}, array()) AS mentions",
    )
