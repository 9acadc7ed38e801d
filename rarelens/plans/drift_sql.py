"""DuckDB reference queries for the exact drift jobs."""

from rarelens.plans.inputs_sql import (
    FEATURE_NAMES,
    DISTINCT_INCOMING,
    DISTINCT_TRANSACTIONS,
    ks_distances_sql,
    unpivot_features_sql,
)

_HISTORY = unpivot_features_sql(DISTINCT_TRANSACTIONS)
_INCOMING = unpivot_features_sql(DISTINCT_INCOMING)

_COMBINED_SAMPLES = f"""
SELECT source_id, feature, x, 0 AS side FROM {_HISTORY} UNION ALL SELECT source_id, feature, x, 1 FROM {_INCOMING}
"""

_WEEKLY_SAMPLES = f"""
WITH dated AS (SELECT date_trunc('week', occurred_at)::DATE AS week_start, feature, x FROM {_INCOMING})
SELECT week_start, feature, x, 0 AS side FROM {_HISTORY}, (SELECT DISTINCT week_start FROM dated)
UNION ALL SELECT *, 1 FROM dated
"""


def _critical_value_sql(alpha: str) -> str:
    return f"sqrt(-ln({alpha} / 2) / 2 * (n + m) / nullif(n::DOUBLE * m, 0))"


_DRIFT_RESULT_COLUMNS = f"distance, {_critical_value_sql('0.05')} AS critical, distance > critical AS drifted"

KS_DRIFT = f"""
SELECT feature, coalesce(n, 0) AS n_history, coalesce(m, 0) AS n_incoming, {_DRIFT_RESULT_COLUMNS},
       distance > {_critical_value_sql("0.05 / 29")} AS drifted_corrected
FROM {FEATURE_NAMES} LEFT JOIN {ks_distances_sql(_COMBINED_SAMPLES, "feature")} USING (feature)
"""

KS_DRIFT_BY_SOURCE = f"""
SELECT source_id, feature, n AS n_history, m AS n_incoming, {_DRIFT_RESULT_COLUMNS}
FROM {ks_distances_sql(_COMBINED_SAMPLES, "source_id, feature")} WHERE n > 0 AND m > 0
"""

KS_DRIFT_BY_WEEK = f"""
SELECT week_start, feature, n AS n_history, m AS n_week, {_DRIFT_RESULT_COLUMNS}
FROM {ks_distances_sql(_WEEKLY_SAMPLES, "week_start, feature")} WHERE n > 0 AND m > 0 AND week_start IS NOT NULL
"""
