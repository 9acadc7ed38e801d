"""Run pipeline stages in order. A stage failure is logged and re-raised, so downstream stages do not run."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import create_local_dataframe, materialize, scratch_scope
from rarelens.functions.values import is_complete
from rarelens.operators.rebalancing import validate_treatment
from rarelens.operators.rows import deduplicate_by_content, filter_labelled
from rarelens.operators.sampling import Split, three_way_split
from rarelens.operators.training import get_model_family
from rarelens.settings import RunConfig
from rarelens.stages.evaluation import SPLIT_METRICS_SCHEMA, tune_and_evaluate
from rarelens.stages.experiments import TRIAL_METRICS_SCHEMA, run_trials
from rarelens.stages.exploration import explore
from rarelens.stages.ingestion import ingest
from rarelens.stages.model_validation import validate_model
from rarelens.stages.training import train_on_processed
from rarelens.stages.transformation import ProcessedSets, transform
from rarelens.stages.validation import validate

logger = logging.getLogger(__name__)


@scratch_scope()
def ingest_and_validate(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Ingest the configured source, validate the written data, and return the check results."""
    checks_df, _ = _validate(_ingest(spark, config), config)
    return checks_df


@scratch_scope()
def ingest_and_explore(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Ingest the configured source, and return its exploration report metrics."""
    ingested_df = _ingest(spark, config)
    with _stage_context("exploration", config) as target:
        return explore(ingested_df, target, config.settings)


@scratch_scope()
def ingest_and_validate_model(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Ingest the configured source, and run the full validation suite on the deduplicated records."""
    ingested_df = _ingest(spark, config)
    with _stage_context("model_validation", config) as target:
        return validate_model(
            materialize(deduplicate_by_content(ingested_df, config.settings.features)),
            target,
            config.settings,
        )


@scratch_scope()
def run_all_stages(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Run the pipeline end to end, save a model with a cost-tuned threshold, and return its metrics per split.

    Training uses only deduplicated, labelled records with no missing features, so failed data checks are reported but
    do not stop the run. If any split lacks a class, training is skipped and the result is empty.
    """
    settings = config.settings
    get_model_family(settings.family)
    validate_treatment(settings.treatment)

    training_data = _prepare_training_data(spark, config)
    if training_data is None:
        return create_local_dataframe(spark, [], SPLIT_METRICS_SCHEMA)
    split, datasets = training_data
    with _stage_context("training", config):
        model = train_on_processed(datasets, settings)
    with _stage_context("evaluation", config) as target:
        return tune_and_evaluate(model, split, target, settings)


@scratch_scope()
def run_experiment(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Like `run_all_stages`, but try all configured ``families`` and ``treatments``, and return a row per trial.

    Trials are appended to the trial history in ``training``, and the selected model is saved in ``evaluation``.
    """
    settings = config.settings
    for family, treatment in product(settings.families, settings.treatments):
        get_model_family(family)
        validate_treatment(treatment)

    training_data = _prepare_training_data(spark, config)
    if training_data is None:
        return create_local_dataframe(spark, [], TRIAL_METRICS_SCHEMA)
    split, datasets = training_data
    with _stage_context("training", config) as target:
        trials_df, model = run_trials(datasets, split, target, settings)
    with _stage_context("evaluation", config) as target:
        tune_and_evaluate(model, split, target, settings)
    return trials_df


def _prepare_training_data(
    spark: SparkSession, config: RunConfig
) -> tuple[Split, ProcessedSets] | None:
    """Run ingestion, exploration, validation and transformation. Return None if any split lacks a class."""
    settings = config.settings
    ingested_df = _ingest(spark, config)
    with _stage_context("exploration", config) as target:
        explore(ingested_df, target, settings)
    _, records_df = _validate(ingested_df, config)
    with _stage_context("transformation", config) as target:
        complete_df = records_df.filter("complete").drop("complete")
        split = three_way_split(
            complete_df, settings.train_size, settings.val_size, settings.seed
        )
        datasets = transform(split, target, settings)
    if not split.has_both_classes(*split.counts):
        logger.warning(
            "No model is trained, because a split lacks a class: %s", split.counts
        )
        return None
    return split, datasets


def _ingest(spark: SparkSession, config: RunConfig) -> DataFrame:
    if not (config.kind and config.source and config.output):
        raise ValueError(
            "A run that ingests needs a kind, a source and an output in its configuration"
        )
    with _stage_context("ingestion", config) as target:
        return ingest(
            spark, config.kind, config.source, target, config.settings.contract
        ).rows


def _validate(ingested_df: DataFrame, config: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Return the check results and the deduplicated, labelled records reused by downstream stages.

    The ``complete`` flag is materialized so that the many id-only scans can skip the feature columns.
    """
    features = config.settings.features
    with _stage_context("validation", config) as target:
        deduplicated_df = deduplicate_by_content(filter_labelled(ingested_df), features)
        records_df = materialize(
            deduplicated_df.withColumn("complete", is_complete(features))
        )
        return validate(ingested_df, target, config.settings, records_df), records_df


@contextmanager
def _stage_context(name: str, config: RunConfig) -> Iterator[str]:
    """Log a stage's start and outcome, and yield its output directory."""
    logger.info("Stage %s started", name)
    start_time = time.monotonic()
    try:
        yield f"{config.output}/{name}"
    except Exception:
        logger.exception("Stage %s failed", name)
        raise
    logger.info("Stage %s finished in %.1f s", name, time.monotonic() - start_time)
