"""DuckDB reference queries for the exploration jobs."""

from rarelens.plans.inputs_sql import (
    IS_COMPLETE,
    FEATURE_NAMES,
    FENCES,
    IS_OUTLIER,
    LABELLED,
    ks_distances_sql,
    unpivot_features_sql,
)

_FEATURE_VALUES = unpivot_features_sql("transactions")
_LABELLED_FEATURE_VALUES = unpivot_features_sql(LABELLED)

CLASS_BALANCE = """
WITH periods AS (
    SELECT id, coalesce(class::VARCHAR, 'unlabelled') AS class_label,
           unnest([strftime(landed_at, '%Y-%m'), 'all']) AS period
    FROM transactions
)
SELECT period, class_label, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY period) AS share,
       max(count(*)) OVER (PARTITION BY period) / count(*) AS imbalance_ratio
FROM periods GROUP BY period, class_label
"""

CLASS_AMOUNT_SUMMARY = f"""
SELECT class, count(*) AS n_rows, coalesce(sum(x), 0) AS total_amount,
       count(*) FILTER {IS_OUTLIER} AS n_outliers, coalesce(sum(x) FILTER {IS_OUTLIER}, 0) AS outlier_amount
FROM {_LABELLED_FEATURE_VALUES} JOIN {FENCES} USING (feature) WHERE feature = 'amount' GROUP BY class
"""

_PROFILE_AGGREGATES = """
count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
"""

COLUMN_PROFILE = (
    f"SELECT feature, {_PROFILE_AGGREGATES} FROM {_FEATURE_VALUES} GROUP BY feature"
)

COLUMN_PROFILE_BY_CLASS = f"SELECT feature, class, {_PROFILE_AGGREGATES} FROM {_LABELLED_FEATURE_VALUES} GROUP BY feature, class"

FEATURE_HISTOGRAMS = f"""
WITH spans AS (
    SELECT feature, class, x, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM {_LABELLED_FEATURE_VALUES} WHERE x IS NOT NULL
)
SELECT feature, class, CASE WHEN lo = hi THEN 0 ELSE least(floor(20 * ((x - lo) / (hi - lo))), 19) END::INT AS bin,
       lo, hi, count(*) AS n_values, count(*) / sum(count(*)) OVER (PARTITION BY feature, class) AS share
FROM spans GROUP BY feature, class, bin, lo, hi
"""

CORRELATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM transactions WHERE {IS_COMPLETE}),
cells AS (SELECT row_no, place, x FROM {unpivot_features_sql("numbered")}),
found AS (
    SELECT a.place AS place_a, b.place AS place_b, nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS pearson
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.place < b.place GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, (SELECT count(*) FROM numbered) AS n_rows, pearson,
       coalesce(abs(pearson) > 0.75, false) AS strong
FROM {FEATURE_NAMES} a JOIN {FEATURE_NAMES} b ON a.place < b.place
LEFT JOIN found ON place_a = a.place AND place_b = b.place
"""

CORRELATED_PAIRS = f"SELECT * EXCLUDE (strong) FROM ({CORRELATION_MATRIX}) WHERE strong"

TARGET_CORRELATION = f"""
WITH found AS (
    SELECT feature, count(x) AS n_values, nullif(corr(x, class), 'nan'::DOUBLE) AS pearson
    FROM {_LABELLED_FEATURE_VALUES} GROUP BY feature
)
SELECT feature, coalesce(n_values, 0) AS n_values, pearson,
       row_number() OVER (ORDER BY abs(pearson) DESC NULLS LAST, place)::INT AS feature_rank
FROM {FEATURE_NAMES} LEFT JOIN found USING (feature)
"""

CLASS_SEPARATION = f"""
SELECT feature, coalesce(n, 0) AS n_genuine, coalesce(m, 0) AS n_frauds, distance
FROM {FEATURE_NAMES}
LEFT JOIN {ks_distances_sql(f"SELECT feature, x, class AS side FROM {_LABELLED_FEATURE_VALUES}", "feature")} USING (feature)
"""

_OUTLIER_COUNTS = f"""
q1, q3, lower_fence, upper_fence, count(x) AS n_values, count(*) FILTER {IS_OUTLIER} AS n_outliers,
count(*) FILTER {IS_OUTLIER} / nullif(count(x), 0) AS outlier_share
"""

IQR_OUTLIERS = f"SELECT feature, {_OUTLIER_COUNTS} FROM {_FEATURE_VALUES} JOIN {FENCES} USING (feature) GROUP BY ALL"

IQR_OUTLIERS_BY_CLASS = f"""
SELECT feature, class, {_OUTLIER_COUNTS} FROM {_LABELLED_FEATURE_VALUES} JOIN {FENCES} USING (feature) GROUP BY ALL
"""

OUTLIER_ROWS = f"""
SELECT id, class, count(*)::INT AS n_outliers, string_agg(feature, ',' ORDER BY place) AS features
FROM (SELECT DISTINCT id, class, feature, place FROM {_FEATURE_VALUES} JOIN {FENCES} USING (feature) WHERE {IS_OUTLIER})
GROUP BY id, class
"""

EDA_REPORT = f"""
WITH balance AS (
    SELECT label, count(class) AS n FROM (VALUES (0), (1)) classes(label) LEFT JOIN transactions ON class = label
    GROUP BY label
)
SELECT 'balance' AS section, label::VARCHAR AS subject, unnest(['count', 'share']) AS metric,
       unnest([n, n / nullif((SELECT sum(n) FROM balance), 0)])::DOUBLE AS value
FROM balance
UNION ALL
SELECT 'profile', feature, unnest(['count', 'missing', 'mean', 'stddev', 'min', 'q1', 'median', 'q3', 'max']),
       unnest([coalesce(n_values, 0), coalesce(n_missing, 0), mean, stddev, min_value, q1, median, q3, max_value])
FROM {FEATURE_NAMES} LEFT JOIN ({COLUMN_PROFILE}) USING (feature)
UNION ALL
SELECT 'outliers', feature, 'count', coalesce(n_outliers, 0)
FROM {FEATURE_NAMES} LEFT JOIN ({IQR_OUTLIERS}) USING (feature)
UNION ALL
SELECT 'target', feature, 'pearson', pearson FROM ({TARGET_CORRELATION})
UNION ALL
SELECT 'pairs', feature_a || ':' || feature_b, 'pearson', pearson FROM ({CORRELATED_PAIRS})
"""
