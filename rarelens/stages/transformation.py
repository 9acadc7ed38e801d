"""Transformation stage: scale features, rebalance the training split, and write the processed datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rarelens.execution import run_concurrently, union_all, materialize_parquet
from rarelens.operators.neighbours import SEARCH_CONFIGS, SearchConfig
from rarelens.operators.rebalancing import (
    class_weights,
    validate_treatment,
    smote,
    downsampling_filter,
    with_synthetic_rows,
)
from rarelens.operators.sampling import Split
from rarelens.operators.scaling import Scaling
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.models import write_scaling
from rarelens.sources.versions import overwrite_table, new_version


@dataclass(frozen=True)
class ProcessedSets:
    """The published, scaled datasets. ``train`` includes a class ``weight`` column and a ``downsampled`` flag."""

    scaling: Scaling
    train: DataFrame
    train_downsampled: DataFrame
    train_smote: DataFrame
    held_out: DataFrame

    def treated(self, treatment: str) -> DataFrame:
        """Return the training set for the given imbalance treatment."""
        validate_treatment(treatment)
        return {"downsample": self.train_downsampled, "smote": self.train_smote}.get(
            treatment, self.train
        )


def transform(
    split: Split, target: str, settings: Settings = DEFAULTS
) -> ProcessedSets:
    """Publish the scaling statistics, the three training sets, and each holdout split under its own name.

    Expects labelled rows with no missing features. Holdout rows are excluded from all statistics and never resampled.
    """
    spark = split.rows.sparkSession
    features = settings.features
    seed = settings.seed
    train_df = split.only("train")
    counts = split.counts["train"]
    scaling = Scaling.fit(train_df, features)

    with new_version(spark, target) as version_dir:

        def scale_and_write(df: DataFrame, name: str) -> DataFrame:
            return materialize_parquet(
                scaling.apply(df, complete=True), f"{version_dir.path}/{name}"
            )

        def write_weighted_and_downsampled_sets() -> tuple[DataFrame, DataFrame]:
            is_sampled = downsampling_filter(train_df, counts=counts, seed=seed)
            weighted_df = class_weights(train_df, counts).withColumn(
                "downsampled", is_sampled
            )
            return scale_and_write(weighted_df, "train"), scale_and_write(
                train_df.filter(is_sampled), "train_downsampled"
            )

        def write_smote_set() -> DataFrame:
            synthetic_df = smote(
                train_df,
                scaling,
                search=SEARCH_CONFIGS[settings.smote_search],
                counts=counts,
                seed=seed,
            )
            return scale_and_write(
                with_synthetic_rows(train_df, synthetic_df, features), "train_smote"
            )

        def write_holdout_sets() -> DataFrame:
            return union_all(
                scale_and_write(split.only(name), name)
                for name in split.counts
                if name != "train"
            )

        train_dfs, smote_df, holdout_df = run_concurrently(
            spark,
            write_weighted_and_downsampled_sets,
            write_smote_set,
            write_holdout_sets,
        )
        write_scaling(spark, scaling, version_dir.path)
    return ProcessedSets(scaling, *train_dfs, smote_df, holdout_df)


def oversample(
    df: DataFrame, target: str, search: SearchConfig, settings: Settings = DEFAULTS
) -> DataFrame:
    """Balance a materialized table with SMOTE, publish it in its original units, and return the synthetic rows."""
    synthetic_df = smote(
        df, Scaling.fit(df, settings.features), search=search, seed=settings.seed
    )
    balanced_df = overwrite_table(
        with_synthetic_rows(df, synthetic_df, settings.features), target
    )
    return (
        balanced_df.filter("synthetic")
        .withColumnRenamed("id", "new_id")
        .select(synthetic_df.columns)
    )
