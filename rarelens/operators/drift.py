"""Per-feature two-sample Kolmogorov-Smirnov (KS) tests.

The KS distance is the maximum gap between the two samples' empirical CDFs. Tied values are counted together and
missing values are ignored. Results have one row per group and feature ``position``, with the sample sizes
``n_left`` and ``n_right`` and the ``distance``, which is null when either sample is empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import materialize
from rarelens.operators.binning import quantile_cuts, with_bin_index
from rarelens.operators.largest_gap import compute_max_cdf_gaps
from rarelens.operators.rows import reindex_by_feature, unpivot_non_missing_features
from rarelens.schema import FEATURES
from rarelens.settings import DEFAULTS

_CDF_GAP_SQL = "abs(try_divide(running_n_left, total_n_left) - try_divide(running_n_right, total_n_right))"


def critical_distance(alpha: float) -> Column:
    """Return the KS critical value for sample sizes ``n_left`` and ``n_right`` at significance level ``alpha``."""
    factor = -math.log(alpha / 2) / 2
    return F.sqrt(
        factor * F.expr("try_divide(n_left + n_right, double(n_left) * n_right)")
    )


def union_samples(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union two DataFrames, adding an ``on_right`` flag that identifies each row's source."""
    tagged_left_df = left_df.select(*columns, F.lit(False).alias("on_right"))
    return tagged_left_df.union(
        right_df.select(*columns, F.lit(True).alias("on_right"))
    )


def ks_distances(
    samples_df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact KS distances per group between the two samples identified by ``on_right``.

    The input is scanned several times, so pass a materialized DataFrame.
    """
    tagged_df = samples_df.filter("on_right is not null").withColumn(
        "sample", F.when(F.col("on_right"), True)
    )
    grouped_gaps = compute_max_cdf_gaps(tagged_df, features, by).groupBy(
        *by, "position"
    )
    return grouped_gaps.agg(
        *(F.max(name).alias(name) for name in ("n_left", "n_right", "distance"))
    )


def ks_distances_approx(
    samples_df: DataFrame, features: Sequence[str] = FEATURES, tolerance: float = 0.002
) -> DataFrame:
    """Approximate KS distances without shuffling raw values.

    Results never exceed the exact distances and are at most ``tolerance`` below them. A quantile sketch of the right
    sample gives cut points with less than ``tolerance`` of its values between adjacent cuts. The CDF gap is computed
    exactly just below and at every cut, and between two cuts it cannot grow by more than that fraction.
    """
    n_steps = math.ceil(2 / tolerance)
    values_df = unpivot_non_missing_features(samples_df, features, ["on_right"])
    cuts_df = (
        values_df.filter("on_right")
        .groupBy("position")
        .agg(quantile_cuts("value", n_steps))
    )
    with_cuts_df = values_df.join(F.broadcast(cuts_df), "position", "left")
    binned_df = with_bin_index(with_cuts_df, "value", n_steps + 1)
    grouped_bins = binned_df.groupBy(
        "position", "passed", F.expr("value > get(cuts, passed - 1) as beyond")
    )

    feature_window = Window.partitionBy("position")
    windows = {
        "total": feature_window,
        "running": feature_window.orderBy("passed", "beyond"),
    }
    sums = {
        f"{kind}_{n}": F.sum(n).over(window)
        for kind, window in windows.items()
        for n in ("n_left", "n_right")
    }
    return _aggregate_max_gap(
        grouped_bins.agg(*_side_count_aggregates()).withColumns(sums), ["position"]
    )


def compute_baseline_ks_distances(
    baseline_df: DataFrame,
    df: DataFrame,
    period_col: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute exact KS distances between the full baseline (left) and each period of ``df`` (right).

    Rows with a null period are excluded. The baseline is aggregated once, regardless of the number of periods.
    """
    periods_df = df.filter(F.col(period_col).isNotNull()).select(
        F.col(period_col).alias("sample"), *features
    )
    union_df = materialize(
        periods_df.unionByName(baseline_df.select(*features), allowMissingColumns=True)
    )
    return (
        compute_max_cdf_gaps(union_df, features)
        .filter("sample is not null")
        .withColumnRenamed("sample", period_col)
    )


def ks_drift(
    left_df: DataFrame,
    right_df: DataFrame,
    features: Sequence[str] = FEATURES,
    drift_alpha: float = DEFAULTS.drift_alpha,
    exact: bool = True,
) -> DataFrame:
    """Test every feature for drift between two DataFrames."""
    union_df = union_samples(left_df, right_df, features)
    distances_df = (
        ks_distances(materialize(union_df), features)
        if exact
        else ks_distances_approx(union_df, features)
    )
    return evaluate_feature_drift(distances_df, features, drift_alpha)


def evaluate_feature_drift(
    distances_df: DataFrame, features: Sequence[str], drift_alpha: float
) -> DataFrame:
    """Test each feature's KS distance without (``drifted``) and with (``drifted_corrected``) Bonferroni correction.

    The correction divides alpha by the feature count. Without it, most runs on 29 stable features raise a false alarm.
    """
    drift_df = with_drift_flag(
        reindex_by_feature(distances_df, features, ["n_left", "n_right"]), drift_alpha
    )
    corrected = critical_distance(drift_alpha / len(features))
    return drift_df.withColumns(
        {
            "critical_corrected": corrected,
            "drifted_corrected": F.col("distance") > corrected,
        }
    )


def with_drift_flag(
    distances_df: DataFrame, drift_alpha: float = DEFAULTS.drift_alpha
) -> DataFrame:
    """Add the ``critical`` value and a ``drifted`` flag that is true when the distance strictly exceeds it."""
    critical = critical_distance(drift_alpha)
    return distances_df.withColumns(
        {"critical": critical, "drifted": F.col("distance") > critical}
    )


def _side_count_aggregates() -> list[Column]:
    return [
        F.expr("count_if(not on_right) as n_left"),
        F.expr("count_if(on_right) as n_right"),
    ]


def _aggregate_max_gap(
    totals_df: DataFrame, keys: Sequence[str], gap_sql: str = _CDF_GAP_SQL
) -> DataFrame:
    return totals_df.groupBy(*keys).agg(
        F.expr("max(total_n_left) as n_left"),
        F.expr("max(total_n_right) as n_right"),
        F.expr(f"max({gap_sql}) as distance"),
    )
