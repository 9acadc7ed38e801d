"""Jobs that evaluate the score log, using deduplicated rows with a known class and a score in [0, 1]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.execution import (
    materialize,
    resolve_output_folder,
    releases_scratch,
    scratch_scope,
)
from rarelens.functions.outcomes import CONFUSION_CELLS, money, outcome
from rarelens.operators import curves, decisions
from rarelens.operators.profiling import compute_moments
from rarelens.operators.rows import select_valid_scores
from rarelens.settings import DEFAULTS
from rarelens.sources.tables import read_table
from rarelens.stages.evaluation import evaluate_scores

_COST_COLUMNS = ("alarm_cost", "missed_amount", "cost")


@scratch_scope()
def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each model's precision, recall, F1, PR-AUC, business cost and minimum-cost decision threshold."""
    return evaluate_scores(
        _read_scores(spark, data_dir, "amount"),
        resolve_output_folder(spark, output, "evaluation_report"),
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per model."""
    return decisions.confusion_metrics(_read_scores(spark, data_dir), ["model"])


def confusion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per model and source."""
    return decisions.confusion_metrics(
        _read_scores_with_source(spark, data_dir), ["model", "source_id"]
    )


def business_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost of false positives and false negatives per model."""
    costs_df = decisions.business_cost(
        _read_scores(spark, data_dir, "amount"), ["model"]
    )
    return costs_df.select("model", "fp", "fn", *map(money, _COST_COLUMNS))


def business_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative cost of false positives and false negatives per model."""
    scores_df = _read_scores(spark, data_dir, "amount", "scored_at").withColumn(
        "scored_on", F.to_date("scored_at")
    )
    daily_costs_df = decisions.business_cost(scores_df, ["model", "scored_on"])
    running_costs_df = daily_costs_df.withColumn(
        "running_cost",
        F.sum("cost").over(Window.partitionBy("model").orderBy("scored_on")),
    )
    return running_costs_df.select(
        "model",
        "scored_on",
        "fp",
        "fn",
        *map(money, _COST_COLUMNS),
        money("running_cost"),
    )


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration: fraud rate per bin, calibration error and Brier score."""
    return decisions.calibration(_read_scores(spark, data_dir), ["model"])


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and cost at every decision threshold."""
    curve_df = curves.threshold_curve(
        _read_scores(spark, data_dir, "amount"), ["model"]
    )
    return curve_df.select(
        "model",
        "threshold",
        *CONFUSION_CELLS,
        "precision",
        "recall",
        money("missed_amount"),
        money("cost"),
    )


@releases_scratch
def threshold_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest threshold with at least 90% recall, and its false positive count."""
    return curves.threshold_at_recall(_read_scores(spark, data_dir), ["model"])


@releases_scratch
def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's PR-AUC as exact average precision."""
    return curves.pr_auc(_read_scores(spark, data_dir), ["model"])


@releases_scratch
def pr_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision with guaranteed bounds, without sorting the scores."""
    return curves.pr_auc_approx(_read_scores(spark, data_dir), ["model"])


@releases_scratch
def pr_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly average precision and its ``lift`` over that month's fraud rate."""
    monthly_df = curves.pr_auc(
        _read_scores_with_month(spark, data_dir), ["model", "month_start"]
    )
    return monthly_df.withColumn(
        "lift", F.expr("try_divide(pr_auc * n_rows, n_frauds)")
    )


@releases_scratch
def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost decision threshold per model, and its saving over the 0.5 default."""
    return _tune_threshold(_read_scores(spark, data_dir, "amount"), ["model"])


@releases_scratch
def optimal_threshold_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost decision threshold per model and source, and its saving over the 0.5 default."""
    return _tune_threshold(
        _read_scores_with_source(spark, data_dir, "amount"), ["model", "source_id"]
    )


@releases_scratch
def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest threshold tuning out of sample by applying each month's minimum-cost threshold to the next month."""
    backtest_df = curves.monthly_backtest(
        materialize(_read_scores_with_month(spark, data_dir, "amount").drop("id")),
        ["model"],
    )
    cost_columns = money("tuned_cost"), money("default_cost")
    return backtest_df.select(
        "model", "month_start", "threshold", "tp", "fp", "fn", *cost_columns
    )


def costliest_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 100 false negatives by amount."""
    false_negatives_df = decisions.top_false_negatives(
        _read_scores(spark, data_dir, "amount"), ["model"]
    )
    return false_negatives_df.select(
        "model", "miss_rank", "id", "score", money("amount"), "running_share"
    )


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model pairs on the transactions both scored: disagreements, frauds detected by only one, and cost."""
    pairs_df = decisions.compare_models(_read_scores(spark, data_dir, "amount"))
    return pairs_df.withColumns({name: money(name) for name in ("cost_a", "cost_b")})


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics per model and prediction outcome (TP, FP, FN, TN) for error analysis."""
    outcomes_df = _read_scores(spark, data_dir).select(
        "id", "model", outcome(DEFAULTS.decision_threshold).alias("outcome")
    )
    stats_df = compute_moments(
        outcomes_df.join(_read_distinct_transactions(spark, data_dir), "id"),
        by=["model", "outcome"],
    )
    return stats_df.filter("n_values > 0").select(
        "model", "outcome", "feature", "n_values", "mean", "stddev"
    )


def _read_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return select_valid_scores(read_table(spark, data_dir, "model_scores"), *columns)


def _read_scores_with_source(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return _read_scores(spark, data_dir, *columns).join(
        _read_distinct_transactions(spark, data_dir).select("id", "source_id"), "id"
    )


def _read_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct transactions. Deduplicating on ``id`` alone leaves the rows partitioned by the join key."""
    return read_table(spark, data_dir, "transactions").dropDuplicates(["id"])


def _read_scores_with_month(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    month_start = F.trunc(F.to_date("scored_at"), "month")
    return (
        _read_scores(spark, data_dir, "scored_at", *columns)
        .withColumn("month_start", month_start)
        .drop("scored_at")
    )


def _tune_threshold(scores_df: DataFrame, by: list[str]) -> DataFrame:
    return curves.optimal_threshold(scores_df, by).withColumns(
        {name: money(name) for name in ("best_cost", "saving")}
    )
