"""Score streaming transactions and emit each fraud alert exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarelens.operators.linear_models import score_rows
from rarelens.operators.rows import deduplicate_by_key
from rarelens.schema import FEATURES
from rarelens.streaming.streams import AVAILABLE_NOW, TriggerConfig, start

_ALERT_SCHEMA = "model string, id bigint, source_id bigint, amount double, score double"


def raise_alerts(
    transactions_df: DataFrame,
    models_df: DataFrame,
    target: str,
    features: Sequence[str] = FEATURES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append an alert for each streaming transaction flagged by a stored linear model.

    Alerts are deduplicated by model and id, however late a duplicate arrives. Deduplication runs after filtering, so
    the state store tracks only flagged transactions.
    """
    flagged_df = score_rows(transactions_df, models_df, features).filter("flagged")
    alerts_df = deduplicate_by_key(
        flagged_df.select("model", "id", "source_id", "amount", "score"),
        ["model", "id"],
    )
    writer = alerts_df.writeStream.format("parquet").option("path", f"{target}/alerts")
    return start(transactions_df.sparkSession, writer, target, pace)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the alerts from all committed batches."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{target}/alerts")
