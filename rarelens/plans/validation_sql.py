"""DuckDB SQL reference queries for the validation jobs that do not use a random split."""

from rarelens.plans.inputs_sql import (
    IS_COMPLETE,
    DISTINCT_LABELLED,
    DISTINCT_TRANSACTIONS,
    unpivot_features_sql,
)

_IS_INVALID_LABEL = "(class IS NULL OR class NOT IN (0, 1))"

CHECK_MIN_ROWS = """
SELECT 'min_rows' AS check_name, 'table' AS subject, count(DISTINCT id) AS observed, 1000::BIGINT AS expected,
       observed >= expected AS passed
FROM transactions
"""

CHECK_LABEL_DOMAIN = f"""
SELECT 'label_domain' AS check_name, 'class' AS subject, count(DISTINCT id) AS observed, 0::BIGINT AS expected,
       observed = expected AS passed
FROM transactions WHERE {_IS_INVALID_LABEL}
"""

CHECK_SOURCES = f"""
SELECT source_id, source_name, count(id) AS n_rows, count(id) FILTER {_IS_INVALID_LABEL} AS n_bad_labels,
       count(id) FILTER (NOT {IS_COMPLETE}) AS n_incomplete,
       greatest(count(id) FILTER (class = 0), count(id) FILTER (class = 1))
           / nullif(least(count(id) FILTER (class = 0), count(id) FILTER (class = 1)), 0) AS imbalance_ratio,
       n_rows >= 1000 AS enough_rows, enough_rows AND n_bad_labels = 0 AND n_incomplete = 0 AS passed
FROM sources FULL JOIN {DISTINCT_TRANSACTIONS} USING (source_id) GROUP BY source_id, source_name
"""

QUARANTINE_INVALID_ROWS = f"""
SELECT id, source_id, count(*)::INT AS n_bad, string_agg(feature, ',' ORDER BY place NULLS LAST) AS bad_columns
FROM (
    SELECT id, source_id, feature, place FROM {unpivot_features_sql(DISTINCT_TRANSACTIONS)} WHERE x IS NULL
    UNION ALL SELECT id, source_id, 'class', NULL FROM {DISTINCT_TRANSACTIONS} WHERE {_IS_INVALID_LABEL}
)
GROUP BY id, source_id
"""

CHECK_SPLIT_BALANCE = f"""
WITH placed AS (
    SELECT class, rank() OVER (ORDER BY landed_at) - 1 AS earlier, count(*) OVER () AS n FROM {DISTINCT_LABELLED}
),
assigned AS (
    SELECT class, CASE WHEN 100 * earlier < 70 * n THEN 'train' WHEN 100 * earlier < 85 * n THEN 'val' ELSE 'test' END
        AS split
    FROM placed
),
counts AS (
    SELECT split, pct, count(class) AS n_rows, count(*) FILTER (class = 1) AS n_frauds,
           (SELECT count(*) FROM placed) AS n, (SELECT count(*) FROM placed WHERE class = 1) AS frauds
    FROM (VALUES ('train', 70), ('val', 15), ('test', 15)) targets(split, pct) LEFT JOIN assigned USING (split)
    GROUP BY split, pct
)
SELECT split, n_rows, n_frauds, n_rows / nullif(n, 0) AS row_share, pct / 100 AS target_share,
       n_frauds / nullif(n_rows, 0) AS fraud_rate, frauds / nullif(n, 0) AS overall_rate,
       n > 0 AND abs(100 * n_rows - pct * n) <= 2 * n AS share_ok,
       n_rows > 0 AND 50 * abs(n_frauds * n - frauds * n_rows) <= n_rows * n AS rate_ok
FROM counts
"""
