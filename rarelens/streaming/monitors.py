"""Daily monitoring metrics over streaming transactions and scores. Read them with `read_published`.

Late rows are never dropped, and duplicates are counted once across all batches. This rules out a watermark, so
deduplication state retains every id, distributed across the state partitions, but no other row data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelens.functions.outcomes import (
    CONFUSION_CELLS,
    confusion_rates,
    is_valid_score,
    money,
)
from rarelens.operators.checks import quality_counts
from rarelens.operators.decisions import business_cost
from rarelens.operators.outliers import Fences, count_outliers
from rarelens.operators.rows import deduplicate_by_key
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.settings import DEFAULTS, Settings
from rarelens.streaming.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    publish_streaming_aggregate,
)


def monitor_quality(
    transactions_df: DataFrame,
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track row count, fraud rate, and rows with invalid labels or missing features per ingestion date."""

    def add_quality_metrics(daily_df: DataFrame) -> DataFrame:
        return daily_df.selectExpr(
            *daily_df.drop("n_genuine").columns,
            "try_divide(n_frauds, n_frauds + n_genuine) as fraud_rate",
            "n_bad_labels = 0 and n_incomplete = 0 as passed",
        )

    dated_df = transactions_df.withColumn("landed_on", F.to_date("landed_at"))
    return publish_streaming_aggregate(
        quality_counts(dated_df, ["landed_on"], contract),
        add_quality_metrics,
        target,
        pace,
    )


def monitor_cost(
    scores_df: DataFrame,
    target: str,
    window_days: int = 7,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track confusion counts, precision, recall and business cost per model over sliding windows of whole days.

    The stream pre-aggregates by day, so only daily totals are exploded into the windows that contain them.
    """

    def aggregate_sliding_windows(daily_df: DataFrame) -> DataFrame:
        window_starts = F.sequence(
            F.date_sub("scored_on", window_days - 1), "scored_on"
        )
        agg_exprs = [F.sum(name).alias(name) for name in (*CONFUSION_CELLS, "cost")]
        windows_df = (
            daily_df.withColumn("window_start", F.explode(window_starts))
            .groupBy("model", "window_start")
            .agg(*agg_exprs)
        )
        metrics_df = windows_df.withColumns(confusion_rates())
        return metrics_df.select(
            "model",
            "window_start",
            *CONFUSION_CELLS,
            "precision",
            "recall",
            money("cost"),
        )

    dated_df = (
        scores_df.filter(is_valid_score())
        .withColumn("scored_on", F.to_date("scored_at"))
        .drop("scored_at")
    )
    deduplicated_df = deduplicate_by_key(dated_df, ["model", "id"])
    daily_cost_df = business_cost(
        deduplicated_df,
        ["model", "scored_on"],
        settings.decision_threshold,
        settings.fp_cost_eur,
    )
    return publish_streaming_aggregate(
        daily_cost_df, aggregate_sliding_windows, target, pace
    )


def monitor_outliers(
    transactions_df: DataFrame,
    fences: Fences,
    target: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count present, missing and outlier values per transaction date and feature. Rows with no date are excluded."""
    dated_df = transactions_df.select(
        "id", *fences.features, F.to_date("occurred_at").alias("occurred_on")
    )
    counts_df = count_outliers(
        deduplicate_by_key(dated_df.filter("occurred_on is not null"), ["id"]),
        fences,
        ["occurred_on"],
    )
    output_cols = [
        "occurred_on",
        "feature",
        "n_values",
        "n_missing",
        "n_outliers",
        "outlier_share",
    ]
    return publish_streaming_aggregate(
        counts_df, lambda daily_df: daily_df.select(output_cols), target, pace
    )
