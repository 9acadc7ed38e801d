"""DuckDB SQL reference queries for the jobs that use saved linear models."""

from rarelens.plans.evaluation_sql import CONFUSION_COUNTS, average_precision_sql
from rarelens.plans.inputs_sql import (
    IS_COMPLETE,
    DISTINCT_INCOMING,
    MODELLING_ROWS,
    DISTINCT_TRANSACTIONS,
    unpivot_features_sql,
)
from rarelens.schema import FEATURES

_MARGIN = "intercept + " + " + ".join(
    f"w_{feature} * {feature}" for feature in FEATURES
)

_FINITE_MODELS = (
    "(SELECT * FROM saved_models WHERE isfinite(COLUMNS(* EXCLUDE (model))))"
)

SCORE_SAVED_MODELS = f"""
SELECT model, id, CASE WHEN usable THEN 1 / (1 + exp(-margin)) END AS score,
       CASE WHEN usable THEN margin >= 0 END AS flagged
FROM (SELECT *, {_MARGIN} AS margin, {IS_COMPLETE} AND isfinite(margin) AS usable FROM {DISTINCT_INCOMING}, saved_models)
"""

EVALUATE_SAVED_MODELS = f"""
WITH margins AS (
    SELECT model, class, amount, {_MARGIN} AS score, score >= 0 AS flagged FROM {MODELLING_ROWS}, {_FINITE_MODELS}
),
counts AS (
    SELECT model, {CONFUSION_COUNTS}, 3 * fp + coalesce(sum(amount) FILTER (NOT flagged AND class = 1), 0) AS cost
    FROM {_FINITE_MODELS} LEFT JOIN margins USING (model) GROUP BY model
)
SELECT counts.*, pr_auc
FROM counts LEFT JOIN ({average_precision_sql("(SELECT * REPLACE (0 AS amount) FROM margins)", "model")}) USING (model)
"""

_CONTRIBUTIONS = f"""(
    SELECT model, id, feature, place, x, weight * (x - coalesce(background, 0)) + 0 AS contribution,
           row_number() OVER (PARTITION BY model, id ORDER BY abs(contribution) DESC, place)::INT AS reason_rank
    FROM {unpivot_features_sql(f"(SELECT * FROM {DISTINCT_INCOMING} WHERE {IS_COMPLETE})")}
    JOIN (SELECT model, feature, x AS weight FROM {unpivot_features_sql(_FINITE_MODELS, "w_")}) USING (feature)
    LEFT JOIN (SELECT feature, avg(x) AS background FROM {unpivot_features_sql(DISTINCT_TRANSACTIONS)} GROUP BY 1) USING (feature)
)"""

EXPLAIN_ROWS = f"""
SELECT model, id, reason_rank, feature, x AS value, contribution FROM {_CONTRIBUTIONS} WHERE reason_rank <= 3
"""

EXPLAIN_GLOBAL = f"""
SELECT model, feature, count(*) AS n_rows, avg(contribution) AS mean_contribution,
       avg(abs(contribution)) AS mean_abs_contribution, count(*) FILTER (reason_rank = 1) AS n_leading,
       row_number() OVER (PARTITION BY model ORDER BY avg(abs(contribution)) DESC, place)::INT AS feature_rank
FROM {_CONTRIBUTIONS} GROUP BY model, feature, place
"""
