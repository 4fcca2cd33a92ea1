"""DuckDB reference query for the only result of :mod:`holdfast.plans.models` expressible in SQL."""

from holdfast.plans.inputs_sql import FEATURE_CTES

# Isotonic regression via the max-min formula: take the mean outcome of every range containing a
# score, minimize over range ends, then maximize over range starts.
CALIBRATE_RISK_SCORE = f"""WITH {FEATURE_CTES},
scores AS (
    SELECT churn_risk_score AS score, count(*) AS n, sum(churn_flag) AS k FROM features GROUP BY 1
),
ranges AS (
    SELECT a.score AS low, b.score AS high, sum(s.k) / sum(s.n) AS rate
    FROM scores a, scores b, scores s WHERE s.score BETWEEN a.score AND b.score GROUP BY 1, 2
)
SELECT score AS churn_risk_score, n AS customers, k / n AS observed_rate,
    max(lowest) AS churn_probability
FROM (
    SELECT score, n, k, low, min(rate) AS lowest
    FROM scores JOIN ranges ON score BETWEEN low AND high GROUP BY ALL
)
GROUP BY ALL"""
