"""Interquartile range (IQR) outlier detection: find values outside the fences q1 - k * IQR and q3 + k * IQR."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.functions.values import (
    double_sql,
    double_array_sql,
    feature_name,
    is_finite_sql,
    finite_or_null,
)
from rarelens.operators.joins import join_lookup
from rarelens.operators.profiling import Quartiles, quartiles, sketch_quantiles
from rarelens.operators.rows import (
    unpivot_features,
    filter_labelled,
    unpivot_non_missing_features,
)
from rarelens.schema import FEATURES

IQR_FACTOR = 1.5

# A value must be outside a fence by more than this, so that rounding error in the fence cannot cause false outliers.
FENCE_TOLERANCE = 1e-9


def _fences_sql(q1: str, q3: str, k: float) -> tuple[str, str]:
    scaled_iqr = f"{double_sql(k)} * ({q3} - {q1})"
    return f"({q1} - {scaled_iqr})", f"({q3} + {scaled_iqr})"


def _is_outlier(q1: str, q3: str, k: float) -> Column:
    lower, upper = _fences_sql(q1, q3, k)
    outside_fences = (
        f"value < {lower} - {FENCE_TOLERANCE} or value > {upper} + {FENCE_TOLERANCE}"
    )
    return F.expr(f"coalesce({outside_fences}, false) and {is_finite_sql('value')}")


def _fence_columns(k: float) -> list[Column]:
    lower, upper = _fences_sql("q1", "q3", k)
    return [
        F.col("q1"),
        F.col("q3"),
        F.expr(f"{lower} as lower_fence"),
        F.expr(f"{upper} as upper_fence"),
    ]


@dataclass(frozen=True)
class Fences:
    """Exact per-feature quartiles for detecting outliers in the same or new data. None marks an all-missing feature."""

    quartiles: dict[str, Quartiles | None]
    k: float = IQR_FACTOR

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, k: float = IQR_FACTOR
    ) -> Fences:
        """Fit the fences on all non-missing values."""
        quartiles_by_key = quartiles(df, features)
        return cls(
            {
                feature: quartiles_by_key.get((position,))
                for position, feature in enumerate(features)
            },
            k,
        )

    @property
    def features(self) -> list[str]:
        """The features that the fences cover, in order."""
        return list(self.quartiles)

    def quartile_sql(self, name: str) -> str:
        """Return a SQL expression for ``q1``, ``median`` or ``q3`` of the feature at ``position``."""
        return f"{double_array_sql(getattr(stats, name, None) for stats in self.quartiles.values())}[position]"

    def is_outlying_value(self) -> Column:
        """Return a column that is true if ``value`` is an outlier for the feature at ``position``, else false."""
        return _is_outlier(self.quartile_sql("q1"), self.quartile_sql("q3"), self.k)


def count_outliers(df: DataFrame, fences: Fences, by: Sequence[str] = ()) -> DataFrame:
    """Count non-missing, missing and outlier values per group and feature, with outlier rates. Supports streaming."""
    values_df = unpivot_features(df, fences.features, by).withColumn(
        "value", finite_or_null("value")
    )
    counts_df = values_df.groupBy(*by, "position").agg(
        F.expr("count(value) as n_values"),
        F.expr("count(*) - count(value) as n_missing"),
        F.count_if(fences.is_outlying_value()).alias("n_outliers"),
    )
    return counts_df.withColumns(
        {
            "feature": feature_name(fences.features),
            "outlier_share": F.try_divide("n_outliers", "n_values"),
        }
    )


def count_iqr_outliers(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    k: float = IQR_FACTOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each feature's outliers per group, using exact fences fitted on the whole table."""
    fences = Fences.fit(df, features, k)
    counts_df = count_outliers(df, fences, by)
    return counts_df.withColumns(
        {name: F.expr(fences.quartile_sql(name)) for name in ("q1", "q3")}
    ).select(
        "feature", *by, *_fence_columns(k), "n_values", "n_outliers", "outlier_share"
    )


def count_iqr_outliers_within_groups(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    k: float = IQR_FACTOR,
) -> DataFrame:
    """Count outliers using per-group fences. Supports any number of groups; group keys must be non-null.

    The quartiles are approximated with a sketch. The counts are exact with respect to the returned fences.
    """
    keys = [*by, "position"]
    quantiles_df = sketch_quantiles(df, features, by, [0.25, 0.75])
    quartiles_df = quantiles_df.selectExpr(
        *keys, "quantiles[0] as q1", "quantiles[1] as q3"
    )
    counts_df = (
        join_lookup(unpivot_non_missing_features(df, features, by), quartiles_df, keys)
        .groupBy(*keys, "q1", "q3")
        .agg(
            F.expr("count(*) as n_values"),
            F.count_if(_is_outlier("q1", "q3", k)).alias("n_outliers"),
        )
    )
    return counts_df.select(
        *by,
        feature_name(features).alias("feature"),
        "n_values",
        *_fence_columns(k),
        "n_outliers",
    )


def find_outlier_rows(
    df: DataFrame, fences: Fences, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per key that has an outlier, with ``n_outliers`` and the comma-separated outlier ``features``."""
    outliers_df = unpivot_features(df, fences.features, keys).filter(
        fences.is_outlying_value()
    )
    sorted_features = F.sort_array(
        F.collect_set(F.struct("position", feature_name(fences.features).alias("name")))
    )
    grouped_df = outliers_df.groupBy(*keys).agg(sorted_features["name"].alias("names"))
    return grouped_df.selectExpr(
        *keys, "size(names) as n_outliers", "array_join(names, ',') as features"
    )


def summarize_amounts_by_class(df: DataFrame, k: float = IQR_FACTOR) -> DataFrame:
    """Return the row count and total amount per class, for all rows and for amount outliers under table-wide fences."""
    fences = Fences.fit(df, ["amount"], k)
    values_df = unpivot_features(filter_labelled(df), fences.features, ["class"])
    amounts_df = values_df.withColumn("outlying", fences.is_outlying_value())
    return amounts_df.groupBy("class").agg(
        F.expr("count(*) as n_rows"),
        F.expr(f"sum(if({is_finite_sql('value')}, value, 0)) as total_amount"),
        F.expr("count_if(outlying) as n_outliers"),
        F.expr("sum(if(outlying, value, 0)) as outlier_amount"),
    )
