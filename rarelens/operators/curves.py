"""Evaluate scores at every possible threshold: PR-AUC, recall targets and cost-optimal thresholds.

Scored rows have ``score``, ``class`` (0 or 1) and, for cost metrics, ``amount``. The score can be any number that
increases with the probability of fraud. Tied scores share one threshold, and curves are not rounded or downsampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.functions.draws import as_fraction
from rarelens.functions.outcomes import (
    alarm_cost,
    confusion_counts,
    confusion_rates,
    row_cost,
)
from rarelens.functions.values import double_sql
from rarelens.operators.binning import quantile_cuts, with_bin_index
from rarelens.operators.joins import unpack_group_key, pack_group_key, join_lookup
from rarelens.operators.running_totals import running_totals
from rarelens.operators.score_pools import pool_genuine_scores
from rarelens.settings import DEFAULTS

# Enough cut points to keep the bounds of the approximate PR-AUC less than 0.01 apart for any score distribution.
PR_AUC_CUTS = 2000

# Caps the broadcast size, as each group's cut points take 16 kB.
MAX_BROADCAST_GROUPS = 2000


def threshold_curve(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Return one row of metrics per group and distinct score, using that score as the ``threshold``.

    Each row has the confusion counts, their rates, ``missed_amount`` and ``cost`` from flagging scores at or above the
    threshold. ``frauds``, ``genuine`` and ``fraud_amount`` cover only the rows with exactly that score.
    """
    return _weighted_threshold_curve(scored_df, by, fp_cost_eur, F.lit(1))


def _weighted_threshold_curve(
    scored_df: DataFrame, by: Sequence[str], fp_cost_eur: float, genuine_weight: Column
) -> DataFrame:
    """Compute the `threshold_curve` with each genuine row weighted by ``genuine_weight``."""
    amount_sql = "coalesce(amount, 0)" if "amount" in scored_df.columns else "0"
    per_score_df = scored_df.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.expr("count_if(class = 1) as frauds"),
        F.sum(F.when(F.col("class") == 0, genuine_weight).otherwise(0)).alias(
            "genuine"
        ),
        F.expr(f"sum(if(class = 1, {amount_sql}, 0)) as fraud_amount"),
    )
    totals_df = running_totals(
        per_score_df,
        by,
        "threshold",
        ["frauds", "genuine", "fraud_amount"],
        descending=True,
    )
    curve_df = totals_df.selectExpr(
        *per_score_df.columns,
        "running_frauds as tp",
        "running_genuine as fp",
        "total_frauds - running_frauds as fn",
        "total_genuine - running_genuine as tn",
        "total_fraud_amount - running_fraud_amount as missed_amount",
    )
    cost = F.col("missed_amount") + alarm_cost(F.col("fp"), fp_cost_eur)
    return curve_df.withColumns(confusion_rates() | {"cost": cost})


def summarise_curve(
    curve_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Aggregate each group's `threshold_curve` into one row of metrics.

    These are ``n_rows`` and ``n_frauds``; the confusion counts, their rates and the ``cost`` at the decision
    threshold; ``pr_auc``, the average precision; and ``best_threshold`` with its ``n_flagged`` and ``best_cost``.
    The best threshold is null when flagging nothing has the lowest cost. Ties are broken by the fewest flagged rows.
    """
    is_flagged = f"threshold >= {double_sql(decision_threshold)}"
    totals_df = curve_df.groupBy(*by).agg(
        F.expr("sum(frauds + genuine) as n_rows"),
        F.expr("sum(frauds) as n_frauds"),
        F.expr(f"sum(if({is_flagged}, frauds, 0)) as tp"),
        F.expr(f"sum(if({is_flagged}, genuine, 0)) as fp"),
        F.expr(f"sum(if({is_flagged}, 0, frauds)) as fn"),
        F.expr(f"sum(if({is_flagged}, 0, genuine)) as tn"),
        F.expr(f"sum(if({is_flagged}, 0, fraud_amount)) as missed_amount"),
        F.expr("try_divide(sum(frauds * precision), sum(frauds)) as pr_auc"),
        F.expr("sum(fraud_amount) as idle_cost"),
        F.expr("min(struct(cost, tp + fp as n_flagged, threshold)) as best"),
    )
    metrics = {
        "cost": F.col("missed_amount") + alarm_cost(F.col("fp"), fp_cost_eur),
        "best_threshold": F.expr("if(best.cost < idle_cost, best.threshold, null)"),
        "n_flagged": F.expr("if(best.cost < idle_cost, best.n_flagged, 0)"),
        "best_cost": F.expr("least(best.cost, idle_cost)"),
    }
    return totals_df.withColumns(confusion_rates() | metrics).drop("best", "idle_cost")


def score_summary(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Compute the `summarise_curve` metrics directly from scored rows."""
    curve_df = _weighted_threshold_curve(
        pool_genuine_scores(scored_df, by, decision_threshold),
        by,
        fp_cost_eur,
        F.col("n_pooled"),
    )
    return summarise_curve(curve_df, by, decision_threshold, fp_cost_eur)


def pr_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact average precision: recall increment times precision, summed over distinct scores.

    The result is null for groups with no frauds.
    """
    return score_summary(scored_df.select(*by, "score", "class"), by).select(
        *by, "n_rows", "n_frauds", "pr_auc"
    )


def pr_auc_approx(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate average precision with guaranteed bounds, in two scans and without sorting the scores.

    Cut points are quantiles of each group's fraud scores, so they adapt to skewed distributions. Precision is exact
    for frauds at a cut point. Between two cut points, the upper bound assumes all the bin's frauds rank above its
    genuine rows, and the lower bound uses the precision of the first fraud ranked below all its genuine rows.
    """
    cuts_df = (
        scored_df.filter("class = 1")
        .groupBy(*by)
        .agg(quantile_cuts("score", PR_AUC_CUTS))
    )
    with_cuts_df = join_lookup(scored_df, cuts_df, by, "left", MAX_BROADCAST_GROUPS)
    binned_df = with_bin_index(with_cuts_df, "score", PR_AUC_CUTS + 1)
    bin_counts_df = binned_df.groupBy(
        *by, "passed", F.expr("score <=> get(cuts, passed - 1) as at_cut")
    ).agg(
        F.expr("count_if(class = 1) as frauds"),
        F.expr("count_if(class = 0) as genuine"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("passed"), "at_cut")
    cumulative_df = bin_counts_df.withColumns(
        {"tp": F.sum("frauds").over(window), "fp": F.sum("genuine").over(window)}
    )
    min_precision = (
        "if(at_cut, tp / (tp + fp), (tp - frauds + 1) / (tp - frauds + 1 + fp))"
    )
    max_precision = "try_divide(tp, tp + fp - if(at_cut, 0, genuine))"
    bounds_df = cumulative_df.groupBy(*by).agg(
        F.expr("sum(frauds + genuine) as n_rows"),
        F.expr("sum(frauds) as n_frauds"),
        F.expr(f"try_divide(sum(frauds * {min_precision}), sum(frauds)) as pr_auc_low"),
        F.expr(
            f"try_divide(sum(frauds * {max_precision}), sum(frauds)) as pr_auc_high"
        ),
    )
    estimate = F.expr("(pr_auc_low + pr_auc_high) / 2 as pr_auc")
    return bounds_df.select(
        *by, "n_rows", "n_frauds", estimate, "pr_auc_low", "pr_auc_high"
    )


def threshold_at_recall(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    target_recall: float = DEFAULTS.target_recall,
) -> DataFrame:
    """Find the highest threshold that reaches the target recall, for each group that has frauds.

    The threshold depends only on fraud scores, so only those are sorted. A second scan counts the false positives.
    """
    target = as_fraction(target_recall)
    required = f"(tp + fn) * {target.numerator}"
    crosses_target = f"tp * {target.denominator} >= {required} and (tp - frauds) * {target.denominator} < {required}"
    keyed_df = scored_df.select(pack_group_key(by), "score", "class").filter(
        "score is not null"
    )
    thresholds_df = (
        threshold_curve(keyed_df.filter("class = 1"), ["key"])
        .filter(crosses_target)
        .select("key", "threshold")
    )
    counts_df = (
        join_lookup(keyed_df, thresholds_df, ["key"])
        .groupBy("key", "threshold")
        .agg(*confusion_counts("threshold"))
    )
    metrics_df = counts_df.withColumns(confusion_rates())
    return metrics_df.select(
        *unpack_group_key(by), "threshold", "tp", "fp", "fn", "precision", "recall"
    )


def optimal_threshold(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Find each group's minimum-cost threshold and its ``saving`` relative to the decision threshold."""
    summary_df = score_summary(scored_df, by, decision_threshold, fp_cost_eur)
    saving = F.expr("cost - best_cost as saving")
    return summary_df.select(
        *by, "n_rows", "best_threshold", "n_flagged", "best_cost", saving
    )


def min_cost_threshold(curve_df: DataFrame) -> float:
    """Return the minimum-cost threshold on a single `threshold_curve`, for models that require a threshold.

    Ties go to the highest threshold. Costs are rounded to six decimal places, so that floating-point summation order
    cannot break a tie.
    """
    return curve_df.orderBy(F.round("cost", 6), F.desc("threshold")).first().threshold


def monthly_backtest(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decision_threshold: float = DEFAULTS.decision_threshold,
    fp_cost_eur: float = DEFAULTS.fp_cost_eur,
) -> DataFrame:
    """Evaluate each month's minimum-cost threshold on the following month. Requires a ``month_start`` date column."""
    keys = [*by, "month_start"]
    thresholds_df = score_summary(
        scored_df, keys, decision_threshold, fp_cost_eur
    ).selectExpr(
        *by, "add_months(month_start, 1) as month_start", "best_threshold as threshold"
    )
    return (
        join_lookup(scored_df, thresholds_df, keys)
        .groupBy(*keys, "threshold")
        .agg(
            *confusion_counts("threshold"),
            F.sum(row_cost("threshold", fp_cost_eur)).alias("tuned_cost"),
            F.sum(row_cost(decision_threshold, fp_cost_eur)).alias("default_cost"),
        )
    )
