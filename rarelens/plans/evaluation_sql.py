"""DuckDB reference queries for the exact evaluation jobs."""

from rarelens.plans.inputs_sql import DISTINCT_TRANSACTIONS, unpivot_features_sql

_SCORES = """(
    SELECT DISTINCT *, date_trunc('month', scored_at)::DATE AS month_start, score >= 0.5 AS flagged
    FROM model_scores WHERE class IN (0, 1) AND score BETWEEN 0 AND 1
)"""

_SCORES_WITH_SOURCE = f"(SELECT * FROM {_SCORES} JOIN (SELECT DISTINCT id, source_id FROM transactions) USING (id))"

CONFUSION_COUNTS = """
count(*) FILTER (flagged AND class = 1) AS tp, count(*) FILTER (flagged AND class = 0) AS fp,
count(*) FILTER (NOT flagged AND class = 1) AS fn, count(*) FILTER (NOT flagged AND class = 0) AS tn
"""

_METRIC_COLUMNS = """
tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
"""


def _cost_sql(flag_expr: str = "flagged", amount_expr: str = "amount") -> str:
    row_cost = f"CASE WHEN {flag_expr} THEN 3 * (1 - class) ELSE class * coalesce({amount_expr}, 0) END"
    return f"sum({row_cost})::DECIMAL(18, 2)"


def threshold_curve_sql(scores: str, keys: str) -> str:
    """Build SQL for the confusion counts, missed amount and cost at each distinct score per group."""
    return f"""(
        SELECT DISTINCT {keys}, score AS threshold,
               count(*) FILTER (class = 1) OVER (PARTITION BY {keys}, score) AS frauds,
               count(*) FILTER (class = 1) OVER above AS tp, count(*) FILTER (class = 0) OVER above AS fp,
               count(*) FILTER (class = 1) OVER whole - tp AS fn, count(*) FILTER (class = 0) OVER whole - fp AS tn,
               sum(class * coalesce(amount, 0)) OVER whole - sum(class * coalesce(amount, 0)) OVER above AS missed,
               missed + 3 * fp AS cost
        FROM {scores}
        WINDOW whole AS (PARTITION BY {keys}), above AS (PARTITION BY {keys} ORDER BY score DESC)
    )"""


def average_precision_sql(scores: str, keys: str) -> str:
    """Build SQL for the row count, fraud count and average precision per group."""
    return f"""
        SELECT {keys}, max(tp + fp) AS n_rows, max(tp) AS n_frauds,
               sum(frauds / nullif(tp + fn, 0) * tp / (tp + fp)) AS pr_auc
        FROM {threshold_curve_sql(scores, keys)} GROUP BY {keys}
    """


def _optimal_threshold_sql(scores: str, keys: str) -> str:
    return f"""
        WITH defaults AS (SELECT {keys}, count(*) AS n_rows, {_cost_sql()} AS usual FROM {scores} GROUP BY {keys}),
        choices AS (
            SELECT {keys}, threshold, tp + fp AS n_flagged, cost FROM {threshold_curve_sql(scores, keys)}
            UNION ALL SELECT {keys}, NULL, 0, {_cost_sql("false")} FROM {scores} GROUP BY {keys}
        )
        SELECT {keys}, n_rows, threshold AS best_threshold, n_flagged, cost::DECIMAL(18, 2) AS best_cost,
               (usual - cost)::DECIMAL(18, 2) AS saving
        FROM choices JOIN defaults USING ({keys})
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY cost, n_flagged) = 1
    """


CONFUSION_METRICS = (
    f"SELECT model, {CONFUSION_COUNTS}, {_METRIC_COLUMNS} FROM {_SCORES} GROUP BY model"
)

CONFUSION_BY_SOURCE = f"""
SELECT model, source_id, {CONFUSION_COUNTS}, {_METRIC_COLUMNS} FROM {_SCORES_WITH_SOURCE} GROUP BY model, source_id
"""

_COST_COLUMNS = f"""
count(*) FILTER (flagged AND class = 0) AS fp, count(*) FILTER (NOT flagged AND class = 1) AS fn,
(3 * fp)::DECIMAL(18, 2) AS alarm_cost,
coalesce(sum(amount) FILTER (NOT flagged AND class = 1), 0)::DECIMAL(18, 2) AS missed_amount, {_cost_sql()} AS cost
"""

BUSINESS_COST = f"SELECT model, {_COST_COLUMNS} FROM {_SCORES} GROUP BY model"

BUSINESS_COST_BY_DAY = f"""
SELECT *, sum(cost) OVER (PARTITION BY model ORDER BY scored_on)::DECIMAL(18, 2) AS running_cost
FROM (SELECT model, scored_at::DATE AS scored_on, {_COST_COLUMNS} FROM {_SCORES} GROUP BY model, scored_on)
"""

CALIBRATION = f"""
WITH bins AS (
    SELECT model, least(floor(score * 10), 9)::INT AS bin, count(*) AS n_rows, avg(score) AS mean_score,
           avg(class) AS fraud_rate
    FROM {_SCORES} GROUP BY model, bin
)
SELECT * FROM bins
JOIN (SELECT model, sum(n_rows * abs(mean_score - fraud_rate)) / sum(n_rows) AS calibration_error FROM bins GROUP BY 1)
    USING (model)
JOIN (SELECT model, avg(pow(score - class, 2)) AS brier FROM {_SCORES} GROUP BY model) USING (model)
"""

THRESHOLD_CURVE = f"""
SELECT model, threshold, tp, fp, fn, tn, tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       missed::DECIMAL(18, 2) AS missed_amount, cost::DECIMAL(18, 2) AS cost
FROM {threshold_curve_sql(_SCORES, "model")}
"""

THRESHOLD_AT_RECALL = f"""
SELECT model, threshold, tp, fp, fn, "precision", recall FROM ({THRESHOLD_CURVE}) WHERE tp > 0 AND tp >= 9 * fn
QUALIFY row_number() OVER (PARTITION BY model ORDER BY threshold DESC) = 1
"""

PR_AUC = average_precision_sql(_SCORES, "model")

PR_AUC_BY_MONTH = f"""
SELECT *, pr_auc / (nullif(n_frauds, 0) / n_rows) AS lift FROM ({average_precision_sql(_SCORES, "model, month_start")})
"""

OPTIMAL_THRESHOLD = _optimal_threshold_sql(_SCORES, "model")

OPTIMAL_THRESHOLD_BY_SOURCE = _optimal_threshold_sql(
    _SCORES_WITH_SOURCE, "model, source_id"
)

EVALUATION_REPORT = f"""
SELECT * FROM ({CONFUSION_METRICS})
JOIN (SELECT model, cost FROM ({BUSINESS_COST})) USING (model)
JOIN (SELECT model, pr_auc FROM ({PR_AUC})) USING (model)
JOIN (SELECT model, best_threshold, best_cost FROM ({OPTIMAL_THRESHOLD})) USING (model)
"""

THRESHOLD_BACKTEST = f"""
WITH chosen AS (
    SELECT model, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, best_threshold AS threshold
    FROM ({_optimal_threshold_sql(_SCORES, "model, month_start")})
),
applied AS (
    SELECT *, coalesce(score >= threshold, false) AS tuned FROM {_SCORES} JOIN chosen USING (model, month_start)
)
SELECT model, month_start, threshold, count(*) FILTER (tuned AND class = 1) AS tp,
       count(*) FILTER (tuned AND class = 0) AS fp, count(*) FILTER (NOT tuned AND class = 1) AS fn,
       {_cost_sql("tuned")} AS tuned_cost, {_cost_sql()} AS default_cost
FROM applied GROUP BY model, month_start, threshold
"""

COSTLIEST_MISSES = f"""
SELECT model, (row_number() OVER ranked)::INT AS miss_rank, id, score, amount::DECIMAL(18, 2) AS amount,
       (sum(amount) OVER ranked)::DOUBLE / (sum(amount) OVER (PARTITION BY model))::DOUBLE AS running_share
FROM {_SCORES} WHERE class = 1 AND NOT flagged AND amount > 0
WINDOW ranked AS (PARTITION BY model ORDER BY amount DESC, id) QUALIFY miss_rank <= 100
"""

COMPARE_MODEL_PAIRS = f"""
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.flagged <> b.flagged) AS n_disagree,
       count(*) FILTER (class = 1 AND a.flagged AND NOT b.flagged) AS frauds_only_a,
       count(*) FILTER (class = 1 AND b.flagged AND NOT a.flagged) AS frauds_only_b,
       {_cost_sql("a.flagged", "a.amount")} AS cost_a, {_cost_sql("b.flagged", "b.amount")} AS cost_b
FROM {_SCORES} a JOIN {_SCORES} b USING (id, class) WHERE a.model < b.model GROUP BY a.model, b.model
"""

ERROR_PROFILE = f"""
SELECT model, if(flagged = (scores.class = 1), 't', 'f') || if(flagged, 'p', 'n') AS outcome, feature,
       count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev
FROM {_SCORES} scores JOIN {unpivot_features_sql(DISTINCT_TRANSACTIONS)} USING (id) WHERE x IS NOT NULL GROUP BY ALL
"""
