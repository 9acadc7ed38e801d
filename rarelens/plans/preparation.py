"""Jobs that split, scale and rebalance the labelled transactions. Transactions are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    union_all,
)
from rarelens.operators import rebalancing, sampling
from rarelens.operators.neighbours import APPROXIMATE, EXACT, find_nearest_neighbours
from rarelens.operators.rows import filter_labelled, select_labelled_ids
from rarelens.operators.scaling import Scaling
from rarelens.plans.inputs import read_distinct_features, materialize_modelling_rows
from rarelens.schema import FEATURES, FRAUD
from rarelens.settings import DEFAULTS
from rarelens.sources.models import save_scaling
from rarelens.sources.tables import read_table
from rarelens.stages.transformation import oversample, transform


@scratch_scope()
def transform_training_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split, scale and rebalance the transactions, write the processed datasets, and return the train and test rows."""
    split = sampling.holdout_split(materialize_modelling_rows(spark, data_dir))
    datasets = transform(
        split, resolve_output_folder(spark, output, "transform_training_data")
    )
    combined_df = union_all([datasets.train, datasets.held_out]).fillna(
        {"downsampled": False}
    )
    return combined_df.select(
        "id", "class", "split", "weight", "downsampled", *FEATURES
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic, class-stratified 80/20 train/test split."""
    return sampling.holdout_split(_materialize_labelled_ids(spark, data_dir)).rows


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic, class-stratified 70/15/15 train/validation/test split."""
    return sampling.three_way_split(_materialize_labelled_ids(spark, data_dir)).rows


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled transaction to one of five class-stratified folds, in three independent repeats."""
    return sampling.assign_folds(_materialize_labelled_ids(spark, data_dir)).select(
        "id", "repeat_no", "class", "fold"
    )


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw class-stratified samples capped at the row limits configured for compute-intensive studies."""
    return sampling.draw_capped_samples(
        _materialize_labelled_ids(spark, data_dir), DEFAULTS.study_caps
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled transaction a balanced class weight, so both classes have equal total weight."""
    return rebalancing.class_weights(_materialize_labelled_ids(spark, data_dir))


def _materialize_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(select_labelled_ids(read_table(spark, data_dir, "transactions")))


def scale_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scaler on the labelled history only, save it, and standardise the incoming transactions."""
    scaler = Scaling.fit(
        filter_labelled(
            read_distinct_features(spark, data_dir, "transactions", "class")
        )
    )
    save_scaling(spark, scaler, resolve_output_folder(spark, output, "scale_features"))
    return scaler.apply(read_distinct_features(spark, data_dir, "incoming"))


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all minority class rows and randomly downsample the majority class to the same size."""
    return rebalancing.downsample(materialize_modelling_rows(spark, data_dir))


@scratch_scope()
def smote_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE using exact nearest neighbours, and return the synthetic rows."""
    return oversample(
        materialize_modelling_rows(spark, data_dir),
        resolve_output_folder(spark, output, "smote_oversample"),
        EXACT,
    )


@scratch_scope()
def smote_oversample_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run SMOTE with approximate nearest neighbours, for a minority class too large for an exact search."""
    output_dir = resolve_output_folder(spark, output, "smote_oversample_approx")
    return oversample(
        materialize_modelling_rows(spark, data_dir), output_dir, APPROXIMATE
    )


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five exact nearest neighbours within the fraud class."""
    modelling_df = materialize_modelling_rows(spark, data_dir)
    return find_nearest_neighbours(
        materialize(modelling_df.filter(f"class = {FRAUD}")), Scaling.fit(modelling_df)
    )
