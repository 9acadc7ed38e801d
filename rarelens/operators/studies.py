"""Studies that fit many models: cross-validation, learning curves, feature importance and imbalance treatments.

The input is a materialized DataFrame with one labelled row per ``id`` and no missing features. Scaling, weights and
resampling are always derived from each model's own training set.
"""

from __future__ import annotations

from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import (
    collect_summary,
    create_local_dataframe,
    materialize,
    union_all,
)
from rarelens.functions.draws import fraction_to_count
from rarelens.operators.curves import pr_auc, score_summary
from rarelens.operators.many_fits import FitSpec, fit_and_score
from rarelens.operators.neighbours import SEARCH_CONFIGS
from rarelens.operators.rebalancing import smote, downsampling_filter
from rarelens.operators.rows import count_classes
from rarelens.operators.sampling import (
    Split,
    compute_stratified_boundaries,
    compute_fold_boundaries,
    sum_class_counts,
)
from rarelens.operators.scaling import Scaling
from rarelens.operators.training import fit_classifier
from rarelens.schema import FRAUD
from rarelens.settings import DEFAULTS, Settings

FOLD_METRICS = ("precision", "recall", "f1", "pr_auc")

# Minimum rows per class for a meaningful holdout comparison of the imbalance treatments.
MIN_CLASS_ROWS = 5

_TREATMENT_SCHEMA = "treatment string, n_train long, n_train_frauds long"


def score_out_of_fold(
    df: DataFrame, n_repeats: int = 1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every row once per ``repeat_no``, using a model fitted with that row's ``fold`` held out.

    The result is empty if a class is too small to appear in every fold.
    """
    n_splits = settings.n_splits
    fold_boundaries = compute_fold_boundaries(df, n_splits, n_repeats, settings.seed)
    counts = fold_boundaries[0].counts()
    folds_df = df.withColumns(
        {
            f"fold{repeat}": boundaries.part()
            for repeat, boundaries in enumerate(fold_boundaries)
        }
    )

    def build_fit_spec(repeat: int, fold: int) -> FitSpec:
        is_held_out = F.expr(f"fold{repeat} = {fold}")
        return FitSpec(
            ~is_held_out,
            sum_class_counts(counts[:fold] + counts[fold + 1 :]),
            is_held_out,
        )

    fit_specs = (
        list(starmap(build_fit_spec, product(range(n_repeats), range(n_splits))))
        if all(counts[-1].values())
        else []
    )
    return fit_and_score(folds_df, fit_specs, settings).selectExpr(
        "id",
        "class",
        f"int(fit div {n_splits}) as repeat_no",
        f"fit % {n_splits} as fold",
        "score",
    )


def compute_fold_metrics(
    scores_df: DataFrame, decision_threshold: float = DEFAULTS.decision_threshold
) -> DataFrame:
    """Compute metrics per repeat and fold from the output of `score_out_of_fold`."""
    summary_df = score_summary(scores_df, ["repeat_no", "fold"], decision_threshold)
    return summary_df.select(
        "repeat_no", "fold", "n_rows", "n_frauds", "tp", "fp", *FOLD_METRICS
    )


def summarize_metric_stability(metrics_df: DataFrame) -> DataFrame:
    """Summarise the `compute_fold_metrics` output across fits. A fold with no predicted positives has precision 0."""
    unpivoted_df = metrics_df.fillna(0, ["precision"]).unpivot(
        ["repeat_no", "n_rows"], list(FOLD_METRICS), "metric", "value"
    )
    return unpivoted_df.groupBy("metric").agg(
        F.expr("sum(if(repeat_no = 0, n_rows, 0)) as n_rows"),
        F.expr("int(count(*)) as n_fits"),
        F.expr("avg(value) as mean"),
        F.expr("stddev_samp(value) as stddev"),
        F.expr("min(value) as min_value"),
        F.expr("max(value) as max_value"),
    )


def learning_curve(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the holdout PR-AUC of models fitted on nested training samples of increasing size.

    The holdout and then the samples are taken from a single random ordering per class. ``pr_auc`` is null when the
    sample or the holdout is missing a class.
    """
    spark = df.sparkSession
    fractions = sorted(settings.subsample_fractions)

    def compute_boundary_ranks(size: Column) -> list[Column]:
        n_test = fraction_to_count(size, settings.test_size)
        return [
            n_test,
            *(
                n_test + fraction_to_count(size - n_test, fraction)
                for fraction in fractions
            ),
        ]

    (boundaries,) = compute_stratified_boundaries(
        df, ["split"], compute_boundary_ranks, settings.seed
    )
    test_counts, *incremental_counts = boundaries.counts()
    counts_by_step = {
        step: sum_class_counts(incremental_counts[:step])
        for step in range(1, len(fractions) + 1)
    }
    valid_steps = [
        step
        for step, counts in counts_by_step.items()
        if all(counts.values()) and all(test_counts.values())
    ]
    fit_specs = [
        FitSpec(
            F.expr(f"step between 1 and {step}"),
            counts_by_step[step],
            F.expr("step = 0"),
        )
        for step in valid_steps
    ]
    pr_auc_df = pr_auc(
        fit_and_score(df.withColumn("step", boundaries.part()), fit_specs, settings),
        ["fit"],
    )
    pr_auc_by_step = {
        valid_steps[row.fit]: row.pr_auc for row in collect_summary(pr_auc_df)
    }
    points = [
        (
            round(100 * fraction),
            sum(counts.values()),
            counts[FRAUD],
            sum(test_counts.values()),
            pr_auc_by_step.get(step),
        )
        for fraction, (step, counts) in zip(
            fractions, counts_by_step.items(), strict=True
        )
    ]
    return create_local_dataframe(
        spark,
        points,
        "train_pct int, n_train long, n_train_frauds long, n_test long, pr_auc double",
    )


def compute_feature_importance(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by impurity-based importance in a class-weighted random forest, breaking ties by feature order."""
    spark = df.sparkSession
    features = settings.features
    schema = "feature string, n_rows bigint, importance double, feature_rank int"
    counts = count_classes(df)
    if not all(counts.values()):
        return create_local_dataframe(spark, [], schema)
    n_trees = settings.importance_estimators
    forest = fit_classifier(
        df, "forest", features, counts, seed=settings.seed, numTrees=n_trees
    )
    ranked = sorted(
        zip(features, forest.featureImportances.toArray(), strict=True),
        key=lambda pair: -pair[1],
    )
    n_rows = sum(counts.values())
    return create_local_dataframe(
        spark,
        [
            (name, n_rows, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ],
        schema,
    )


def score_treatments(split: Split, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit one model per imbalance ``treatment`` of the training set, and score the unmodified test set with each.

    ``n_train`` and ``n_train_frauds`` count the training rows after the treatment. The result is empty if a class has
    fewer than `MIN_CLASS_ROWS` rows.
    """
    if min(split.overall_counts().values()) < MIN_CLASS_ROWS:
        schema = f"{_TREATMENT_SCHEMA}, id long, class int, amount double, score double"
        return create_local_dataframe(split.rows.sparkSession, [], schema)
    train_df = split.only("train")
    counts = split.counts["train"]
    seed = settings.seed
    search = SEARCH_CONFIGS[settings.smote_search]
    smote_df = smote(
        train_df,
        Scaling.fit(train_df, settings.features),
        search=search,
        counts=counts,
        seed=seed,
    )
    synthetic_df = materialize(
        smote_df.selectExpr(
            "new_id as id", *settings.features, "class", "'synthetic' as split"
        )
    )
    in_train = F.expr("split = 'train'")
    in_test = F.expr("split = 'test'")
    in_downsample = in_train & downsampling_filter(train_df, counts=counts, seed=seed)
    fit_specs = {
        "none": FitSpec(in_train, counts, in_test, weighted=False),
        "class_weights": FitSpec(in_train, counts, in_test),
        "downsample": FitSpec(
            in_downsample,
            dict.fromkeys(counts, min(counts.values())),
            in_test,
            weighted=False,
        ),
        "smote": FitSpec(
            ~in_test,
            dict.fromkeys(counts, max(counts.values())),
            in_test,
            weighted=False,
        ),
    }
    train_sizes = [
        (index, name, sum(spec.counts.values()), spec.counts[FRAUD])
        for index, (name, spec) in enumerate(fit_specs.items())
    ]
    treatments_df = create_local_dataframe(
        train_df.sparkSession, train_sizes, f"fit int, {_TREATMENT_SCHEMA}"
    )
    scores_df = fit_and_score(
        union_all([split.rows, synthetic_df]), list(fit_specs.values()), settings
    )
    return (
        F.broadcast(treatments_df)
        .join(scores_df.select("fit", "id", "class", "amount", "score"), "fit")
        .drop("fit")
    )


def compare_treatments(
    scores_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute true and false positives, business cost and PR-AUC per treatment from the `score_treatments` output."""
    keys = ["treatment", "n_train", "n_train_frauds"]
    summary_df = score_summary(
        scores_df, keys, settings.decision_threshold, settings.fp_cost_eur
    )
    return summary_df.selectExpr(
        *keys, "n_rows as n_test", "tp", "fp", "cost", "pr_auc"
    )
