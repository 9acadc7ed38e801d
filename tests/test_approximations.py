"""Tests that approximate jobs stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from rarelens.operators import curves
from rarelens.operators.drift import ks_drift
from rarelens.plans import drift, drift_sql, evaluation, evaluation_sql, exploration
from rarelens.schema import FEATURES
from rarelens.sources.tables import table_path
from tests.helpers import run_sql, to_spark


def finite_values_by_group(input_dir, group_col):
    pdf = pd.read_parquet(table_path(input_dir, "transactions")).melt(
        group_col, list(FEATURES)
    )
    return {
        keys: group.to_numpy()
        for keys, group in pdf[np.isfinite(pdf.value)]
        .groupby([group_col, "variable"])
        .value
    }


def assert_near_quantile(value, quantile, values):
    assert value in values
    assert (values < value).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= value).sum() >= (quantile - 0.001) * len(values) - 1


def test_percentiles_are_within_rank_error(spark, any_dir):
    groups = {
        keys: values
        for keys, values in finite_values_by_group(any_dir, "class").items()
        if keys[0] in (0, 1)
    }
    rows = exploration.column_quantiles_approx(spark, any_dir).collect()
    assert len(rows) == 7 * len(groups)
    for row in rows:
        assert row.n_values == len(groups[row["class"], row.feature])
        assert_near_quantile(
            row.value, row.pct / 100, groups[row["class"], row.feature]
        )


def test_outlier_counts_are_exact_for_approximate_fences(spark, any_dir):
    groups = finite_values_by_group(any_dir, "source_id")
    rows = exploration.iqr_outliers_approx(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.source_id, row.feature]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_near_quantile(row.q1, 0.25, values)
        assert_near_quantile(row.q3, 0.75, values)
        assert (row.n_values, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.n_outliers
            == (
                (values < row.lower_fence - 1e-9) | (values > row.upper_fence + 1e-9)
            ).sum()
        )


def test_approximate_ks_distance_is_tight_lower_bound(spark, any_dir):
    exact = {row[0]: row[1:5] for row in run_sql(drift_sql.KS_DRIFT, any_dir)[1]}
    rows = drift.ks_drift_approx(spark, any_dir).collect()
    assert len(rows) == len(FEATURES)
    for row in rows:
        n_history, n_incoming, distance, critical_value = exact[row.feature]
        assert (row.n_history, row.n_incoming, row.critical) == (
            n_history,
            n_incoming,
            pytest.approx(critical_value),
        )
        if distance is None:
            assert row.distance is row.drifted is None
        else:
            assert distance - 0.002 <= row.distance <= distance + 1e-12
            assert row.drifted == (row.distance > row.critical)


def test_approximate_ks_distance_handles_narrow_spike_and_heavy_ties(spark):
    rng, n = np.random.default_rng(4), 60_000
    baseline_pdf = pd.DataFrame(
        rng.normal(size=(n, 3)), columns=["spike", "tie", "same"]
    )
    drifted_pdf = pd.DataFrame(rng.normal(size=(n, 3)), columns=baseline_pdf.columns)
    drifted_pdf.loc[: n // 10, "spike"] *= 1e-9
    drifted_pdf.loc[: n // 3, "tie"] = 0.25
    left_df = to_spark(spark, baseline_pdf)
    right_df = to_spark(spark, drifted_pdf)
    exact = dict(
        ks_drift(left_df, right_df, left_df.columns)
        .select("feature", "distance")
        .collect()
    )
    for samples in ((left_df, right_df), (right_df, left_df)):
        for row in ks_drift(*samples, left_df.columns, exact=False).collect():
            assert (
                exact[row.feature] - 0.002 <= row.distance <= exact[row.feature] + 1e-12
            )


def assert_bounds_contain_exact(approx_df, exact_rows):
    exact = {model: metrics for model, *metrics in exact_rows}
    rows = approx_df.collect()
    assert len(rows) == len(exact)
    for row in rows:
        n_rows, n_frauds, pr_auc = exact[row.model]
        assert (row.n_rows, row.n_frauds) == (n_rows, n_frauds)
        if n_frauds:
            assert row.pr_auc_low - 1e-12 <= pr_auc <= row.pr_auc_high + 1e-12
            assert (
                0
                <= row.pr_auc_low
                <= row.pr_auc
                <= row.pr_auc_high
                <= min(row.pr_auc_low + 0.01, 1)
            )
        else:
            assert row.pr_auc is row.pr_auc_low is row.pr_auc_high is None


def test_pr_auc_bounds_contain_exact_value(spark, any_dir):
    assert_bounds_contain_exact(
        evaluation.pr_auc_approx(spark, any_dir),
        run_sql(evaluation_sql.PR_AUC, any_dir)[1],
    )


def test_pr_auc_bounds_stay_tight_with_many_frauds_and_clustered_scores(spark):
    rng = np.random.default_rng(5)
    base_scores = rng.random(80_000)
    labels = (rng.random(80_000) < base_scores**3).astype(np.int32)
    scores = {
        "even": base_scores,
        "crowded": 1 - 1e-10 * (1 - base_scores),
        "tied": np.minimum(base_scores, 0.8),
        "wrong": 1 - base_scores,
    }
    model_pdfs = (
        pd.DataFrame({"model": model, "score": score, "class": labels})
        for model, score in scores.items()
    )
    scored_df = to_spark(spark, pd.concat(model_pdfs))
    assert_bounds_contain_exact(
        curves.pr_auc_approx(scored_df, ["model"]),
        curves.pr_auc(scored_df, ["model"]).collect(),
    )
