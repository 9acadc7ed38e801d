"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from rarelens.plans.inputs_sql import (
    DISTINCT_INCOMING,
    DISTINCT_LABELLED,
    MODELLING_ROWS,
    unpivot_features_sql,
)
from rarelens.schema import FEATURES

CLASS_WEIGHTS = f"""
SELECT id, class, count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class)) AS weight
FROM {DISTINCT_LABELLED}
"""

SCALE_FEATURES = f"""
WITH learned AS (SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd FROM {unpivot_features_sql(DISTINCT_LABELLED)} GROUP BY feature),
scaled AS (
    SELECT id, feature, CASE WHEN sd > 0 THEN (x - mean) / sd WHEN x IS NOT NULL THEN 0 END AS z
    FROM {unpivot_features_sql(DISTINCT_INCOMING)} LEFT JOIN learned USING (feature)
)
SELECT id, {", ".join(f"max(z) FILTER (feature = '{feature}') AS {feature}" for feature in FEATURES)}
FROM scaled GROUP BY id
"""

_SQUARED_DISTANCE = " + ".join(
    f"coalesce(pow((a.{f} - b.{f}) / nullif(sd.{f}, 0), 2), 0)" for f in FEATURES
)

FRAUD_NEIGHBOURS = f"""
WITH sd AS (SELECT {", ".join(f"stddev_samp({feature}) AS {feature}" for feature in FEATURES)} FROM {MODELLING_ROWS}),
frauds AS (SELECT * FROM {MODELLING_ROWS} WHERE class = 1),
measured AS (
    SELECT a.id, b.id AS neighbour_id, sqrt({_SQUARED_DISTANCE}) AS distance FROM frauds a, frauds b, sd
    WHERE a.id <> b.id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance
FROM measured QUALIFY neighbour_rank <= 5
"""
