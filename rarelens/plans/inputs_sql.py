"""DuckDB SQL fragments shared by the reference queries."""

from rarelens.schema import FEATURES

IS_COMPLETE = (
    "coalesce("
    + " AND ".join(f"isfinite({feature})" for feature in FEATURES)
    + ", false)"
)

FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place)"
DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM transactions)"
DISTINCT_INCOMING = "(SELECT DISTINCT * FROM incoming)"
LABELLED = "(SELECT * FROM transactions WHERE class IN (0, 1))"
DISTINCT_LABELLED = f"(SELECT DISTINCT * FROM {LABELLED})"
MODELLING_ROWS = f"(SELECT * FROM {DISTINCT_LABELLED} WHERE {IS_COMPLETE})"


def unpivot_features_sql(table: str, prefix: str = "") -> str:
    """Build SQL that unpivots features into name ``feature``, index ``place`` and value ``x`` (null unless finite)."""
    values = ", ".join(
        f"CASE WHEN isfinite({prefix}{feature}) THEN {prefix}{feature} END"
        for feature in FEATURES
    )
    return f"""(
        SELECT *, unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place, unnest([{values}]) AS x
        FROM {table}
    )"""


FENCES = f"""(
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {unpivot_features_sql("transactions")} GROUP BY feature
)"""

IS_OUTLIER = "(x < lower_fence - 1e-9 OR x > upper_fence + 1e-9)"


def ks_distances_sql(samples: str, keys: str) -> str:
    """Build SQL for sample sizes ``n``, ``m`` and the KS ``distance`` of ``x`` between ``side`` 0 and 1, per group."""
    return f"""(
        SELECT {keys}, n, m, max(abs(n_so_far / nullif(n, 0) - m_so_far / nullif(m, 0))) AS distance
        FROM (
            SELECT {keys},
                   count(x) FILTER (side = 0) OVER whole AS n, count(x) FILTER (side = 0) OVER so_far AS n_so_far,
                   count(x) FILTER (side = 1) OVER whole AS m, count(x) FILTER (side = 1) OVER so_far AS m_so_far
            FROM ({samples})
            WINDOW whole AS (PARTITION BY {keys}), so_far AS (PARTITION BY {keys} ORDER BY x)
        )
        GROUP BY ALL
    )"""
