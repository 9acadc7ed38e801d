"""Evaluate scores at a fixed decision threshold: confusion counts, cost, calibration and model comparison.

Input rows have ``score``, ``class`` (0 or 1) and, for cost metrics, ``amount``. Decimal amounts give exact costs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.outcomes import (
    alarm_cost,
    confusion_counts,
    confusion_rates,
    missed_amount,
    row_cost,
)
from rarelens.settings import DEFAULTS


def confusion_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``precision``, ``recall`` and ``f1`` for each group."""
    return (
        scored_df.groupBy(*by)
        .agg(*confusion_counts(decision_threshold))
        .withColumns(confusion_rates())
    )


def business_cost(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Compute confusion counts, ``alarm_cost``, ``missed_amount`` and total ``cost`` per group. Supports streaming."""
    totals_df = scored_df.groupBy(*by).agg(
        *confusion_counts(decision_threshold),
        F.sum(missed_amount(decision_threshold)).alias("missed_amount"),
    )
    total_fp_cost = alarm_cost(F.col("fp"), fp_cost_eur)
    return totals_df.withColumns(
        {"alarm_cost": total_fp_cost, "cost": total_fp_cost + F.col("missed_amount")}
    )


def calibration(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    calibration_bins: int = DEFAULTS.calibration_bins,
) -> DataFrame:
    """Compare the mean score with the fraud rate in equal-width score bins; a score of 1 falls in the last bin.

    Two group-level metrics are repeated on every row of a group: ``calibration_error``, the mean absolute per-bin
    difference weighted by row count, and ``brier``, the mean squared error of the scores.
    """
    bin_index = F.expr(
        f"int(least(floor(score * {calibration_bins}), {calibration_bins - 1})) as bin"
    )
    bins_df = scored_df.groupBy(*by, bin_index).agg(
        F.expr("count(*) as n_rows"),
        F.expr("avg(score) as mean_score"),
        F.expr("avg(class) as fraud_rate"),
        F.expr("sum((score - class) * (score - class)) as squared_error"),
    )
    group_window = Window.partitionBy(*by)
    n_rows = F.sum("n_rows").over(group_window)
    group_metrics = {
        "calibration_error": F.expr("sum(n_rows * abs(mean_score - fraud_rate))").over(
            group_window
        )
        / n_rows,
        "brier": F.sum("squared_error").over(group_window) / n_rows,
    }
    return bins_df.withColumns(group_metrics).drop("squared_error")


def top_false_negatives(
    scored_df: DataFrame,
    by: Sequence[str],
    top: int = 100,
    decision_threshold: float = DEFAULTS.decision_threshold,
) -> DataFrame:
    """Return each group's largest false negatives by amount.

    ``running_share`` is their cumulative share of the group's total missed amount. Spark applies the per-group limit
    before the shuffle, so no task has to process an entire group.
    """
    fn_df = scored_df.filter(
        (F.col("class") == 1)
        & (F.col("score") < decision_threshold)
        & (F.col("amount") > 0)
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("amount"), "id")
    top_df = fn_df.withColumn("miss_rank", F.row_number().over(rank_window)).filter(
        F.col("miss_rank") <= top
    )
    running_df = top_df.withColumn("so_far", F.sum("amount").over(rank_window))
    totals_df = fn_df.groupBy(*by).agg(F.sum("amount").alias("all_missed"))
    share_df = running_df.join(totals_df, list(by)).withColumn(
        "running_share", F.expr("double(so_far) / all_missed")
    )
    return share_df.drop("so_far", "all_missed")


def compare_models(
    scored_df: DataFrame,
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Compare each pair of models on the transactions that both scored with the same class label.

    The input has one row per ``id`` and ``model``, so a transaction has at most one decision per model. Transactions
    are pre-aggregated by decision pattern, so model pairs are generated only per distinct pattern.
    """
    cost = row_cost(decision_threshold, fp_cost_eur).alias("cost")
    decision = F.struct(
        "model", (F.col("score") >= decision_threshold).alias("flagged"), cost
    )
    decisions_df = scored_df.groupBy("id", "class").agg(
        F.sort_array(F.collect_list(decision)).alias("decisions")
    )
    shared_df = decisions_df.filter("size(decisions) > 1").selectExpr(
        "class",
        "decisions.model as models",
        "decisions.flagged as flags",
        "inline(decisions)",
    )
    patterns_df = shared_df.groupBy("class", "models", "flags", "model", "flagged").agg(
        F.expr("count(*) as n"), F.expr("sum(cost) as cost")
    )
    pairs_df = patterns_df.selectExpr(
        "*", "inline(arrays_zip(models, flags)) as (other, other_flagged)"
    )
    exclusive_tp_sql = "class = 1 and flagged and not other_flagged"
    pair_keys = F.expr("least(model, other) as model_a"), F.expr(
        "greatest(model, other) as model_b"
    )
    return (
        pairs_df.filter("model != other")
        .groupBy(*pair_keys)
        .agg(
            F.expr("sum(if(model < other, n, 0)) as n_shared"),
            F.expr(
                "sum(if(model < other and flagged != other_flagged, n, 0)) as n_disagree"
            ),
            F.expr(
                f"sum(if(model < other and {exclusive_tp_sql}, n, 0)) as frauds_only_a"
            ),
            F.expr(
                f"sum(if(model > other and {exclusive_tp_sql}, n, 0)) as frauds_only_b"
            ),
            F.expr("sum(if(model < other, cost, 0)) as cost_a"),
            F.expr("sum(if(model > other, cost, 0)) as cost_b"),
        )
    )
