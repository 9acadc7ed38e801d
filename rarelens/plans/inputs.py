"""Input readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import materialize
from rarelens.operators.rows import select_modelling_rows
from rarelens.schema import FEATURES
from rarelens.sources.tables import read_table


def read_distinct_features(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read the id, features and any extra columns from a table, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, table)
        .select("id", *FEATURES, *extra_columns)
        .distinct()
    )


def materialize_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `select_modelling_rows` to the history and materialize the result to avoid deduplicating on every pass."""
    return materialize(
        select_modelling_rows(read_table(spark, data_dir, "transactions"))
    )
