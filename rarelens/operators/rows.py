"""Filtering, deduplication and reshaping helpers that prepare data for analysis."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe, materialize
from rarelens.functions.outcomes import is_valid_score
from rarelens.functions.values import feature_array, is_complete, is_finite
from rarelens.schema import CLASSES, FEATURES

ClassCounts = dict[int, int]

# Up to this row count, a full shuffle is faster than finding the duplicate ids first.
MAX_SHUFFLED_ROWS = 500_000

# A broadcast id takes about 60 bytes.
MAX_REPEATED_IDS = 2_000_000


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows labelled as genuine or fraud."""
    return df.where(F.col("class").isin(*CLASSES))


def select_labelled_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``id`` and ``class`` pairs of labelled transactions."""
    return filter_labelled(df).select("id", "class").distinct()


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates like ``distinct``, optimised for a wide, materialized DataFrame with few duplicate ids.

    Only the ids and the rows with a duplicate ``id`` are shuffled. Falls back to a full shuffle if there are too many
    duplicate ids to broadcast.
    """
    if df.count() <= MAX_SHUFFLED_ROWS:
        return df.distinct()
    # Use the hash as the join key because, unlike the id, it is never null.
    id_hashes_df = (
        df.groupBy("id")
        .count()
        .where("count > 1")
        .select(F.xxhash64("id").alias("_repeated"))
    )
    duplicate_ids_df = materialize(id_hashes_df)
    join_condition = F.xxhash64("id") == F.col("_repeated")
    if duplicate_ids_df.count() > MAX_REPEATED_IDS:
        return df.distinct()
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_ids_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    # Adding zero normalises -0.0 to 0.0, as grouping does.
    columns = (
        f"`{name}` + 0 as `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    )
    return unique_df.selectExpr(*columns).union(duplicates_df.distinct())


def select_complete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the ``id`` and features of transactions with no missing features, deduplicated."""
    return df.where(is_complete(features)).select("id", *features).distinct()


def select_modelling_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the transactions usable for training: labelled, deduplicated and with no missing features."""
    return filter_labelled(deduplicate_rows(df.select("id", *features, "class"))).where(
        is_complete(features)
    )


def deduplicate_by_content(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop duplicate records and key the result by a content hash.

    Newly ingested records can share an id and still differ, as corrected redeliveries do. The original id moves to
    ``delivered_id``, and ``id`` becomes a non-negative hash of all values.
    """
    value_columns = [*features, "class"]
    content_hash = F.shiftrightunsigned(F.xxhash64("id", *value_columns), 1)
    distinct_df = df.select("id", *value_columns).distinct()
    return distinct_df.select(
        content_hash.alias("id"), F.col("id").alias("delivered_id"), *value_columns
    )


def select_valid_scores(scores_df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct score log entries that are valid for evaluation, including any extra ``columns``."""
    return (
        scores_df.where(is_valid_score())
        .select("id", "model", "score", "class", *columns)
        .distinct()
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame, assuming rows with the same key are duplicates.

    Unlike batch, streaming deduplication shuffles every duplicate to the task that holds the state for its key.
    Duplicates within each Arrow batch are therefore dropped first, so a hot key cannot overload that task. Only the
    key columns are sent to Python for this step.
    """

    def is_first_in_batch(key: pa.Array) -> pa.Array:
        return pa.array(
            ~pa.RecordBatch.from_struct_array(key).to_pandas().duplicated().to_numpy()
        )

    if df.isStreaming:
        df = df.where(
            F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(
                F.struct(*keys)
            )
        )
    return df.dropDuplicates(list(keys))


def count_classes(df: DataFrame) -> ClassCounts:
    """Count the genuine and fraudulent rows, returning 0 for an absent class."""
    return dict.fromkeys(CLASSES, 0) | dict(
        filter_labelled(df).groupBy("class").count().collect()
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: ``id_columns``, the feature's zero-based ``position``, and its ``value``."""
    return df.select(
        *id_columns, F.posexplode(feature_array(features)).alias("position", "value")
    )


def unpivot_non_missing_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply `unpivot_features` and drop the missing values."""
    return unpivot_features(df, features, id_columns).where(is_finite("value"))


def reindex_by_feature(
    stats_df: DataFrame, features: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add ``feature`` names to statistics keyed by ``position``, including absent features with ``counts`` set to 0."""
    feature_names_df = create_local_dataframe(
        stats_df.sparkSession, enumerate(features), "position int, feature string"
    )
    return feature_names_df.join(F.broadcast(stats_df), "position", "left").fillna(
        0, list(counts)
    )
