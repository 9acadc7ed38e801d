"""Operator tests on small inputs with hand-computed expected results."""

import numpy as np
import pandas as pd
import pytest

from rarelens.execution import create_local_dataframe
from rarelens.operators import checks, curves, decisions
from rarelens.operators.correlation import correlated_pairs, correlation_matrix
from rarelens.operators.drift import ks_drift
from rarelens.operators.outliers import count_iqr_outliers
from rarelens.operators.profiling import class_balance, profile_columns
from rarelens.operators.rebalancing import class_weights
from rarelens.operators.scaling import Scaling
from tests.helpers import assert_same_rows, to_spark


@pytest.fixture
def scored(spark):
    amounts = [100.0, 10.0, 50.0, 20.0, 8.0, 5.0, 7.0, 2.0, 30.0, 1.0]
    labels = [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]
    scores = [1.0, 0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0]
    return create_local_dataframe(
        spark,
        zip(amounts, labels, scores, strict=True),
        "amount double, class int, score double",
    )


def make_single_column_df(spark, *values):
    return create_local_dataframe(spark, zip(values), "x double")


def test_score_summary(scored):
    summary = curves.score_summary(scored).select(
        "precision", "recall", "f1", "pr_auc", "best_threshold", "best_cost"
    )
    assert_same_rows(summary.collect(), [(0.6, 0.75, 2 / 3, 0.65, 0.5, 8.0)])


def test_threshold_curve_groups_tied_scores(scored):
    expected_costs = {
        1.0: 60,
        0.9: 63,
        0.8: 16,
        0.5: 8,
        0.4: 11,
        0.3: 14,
        0.2: 12,
        0.1: 15,
        0.0: 18,
    }
    assert (
        dict(curves.threshold_curve(scored).select("threshold", "cost").collect())
        == expected_costs
    )


@pytest.mark.parametrize(
    ("recall", "threshold"), [(0.9, 0.2), (0.75, 0.5), (0.25, 1.0)]
)
def test_target_recall_is_inclusive(scored, recall, threshold):
    assert [
        row.threshold
        for row in curves.threshold_at_recall(scored, target_recall=recall).collect()
    ] == [threshold]


def test_cost_tie_prefers_flagging_nothing_unless_threshold_is_required(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, 0, 0.9), (3.0, 1, 0.8), (0.0, 1, 0.7)],
        "amount double, class int, score double",
    )
    assert curves.optimal_threshold(df).select(
        "best_threshold", "n_flagged", "best_cost"
    ).first() == (None, 0, 3)
    assert curves.min_cost_threshold(curves.threshold_curve(df)) == 0.8


def test_calibration_error_and_brier_score(scored):
    assert decisions.calibration(scored).select(
        "calibration_error", "brier"
    ).first() == pytest.approx((0.36, 0.264))


def test_class_balance_and_weights(scored):
    assert_same_rows(
        class_balance(scored).collect(), [(0, 6, 0.6, 1.0), (1, 4, 0.4, 1.5)]
    )
    assert dict(class_weights(scored).select("class", "weight").collect()) == {
        0: 10 / 12,
        1: 10 / 8,
    }
    assert {
        row.weight for row in class_weights(scored.where("class = 1")).collect()
    } == {1}


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    result = count_iqr_outliers(
        make_single_column_df(spark, 1, 2, 3, 4, 5, 6, 7, 13, 100, None, np.inf), ["x"]
    )
    assert result.collect() == [("x", 3, 7, -3, 13, 9, 1, 1 / 9)]


@pytest.mark.parametrize(
    ("values", "profile"),
    [
        ((None, np.nan), (0, 2, *[None] * 7)),
        ((None, 4), (1, 1, 4, None, 4, 4, 4, 4, 4)),
    ],
)
def test_profiles_column_with_at_most_one_value(spark, values, profile):
    assert profile_columns(make_single_column_df(spark, *values), ["x"]).collect() == [
        ("x", *profile)
    ]


def test_drift_with_ties(spark):
    result = ks_drift(
        make_single_column_df(spark, 1, 2, 2, 3),
        make_single_column_df(spark, 2, 3, 4, 5),
        ["x"],
    ).first()
    assert (result.distance, result.critical, result.drifted) == (
        0.5,
        pytest.approx(0.960323),
        False,
    )


def test_drift_is_null_when_one_sample_has_no_valid_values(spark):
    result = ks_drift(
        make_single_column_df(spark, 1, 2), make_single_column_df(spark, np.nan), ["x"]
    ).first()
    assert (
        result.n_left,
        result.n_right,
        result.distance,
        result.critical,
        result.drifted,
    ) == (2, 0, None, None, None)


def test_correlated_pairs_excludes_constant_column(spark):
    df = create_local_dataframe(
        spark, [(x, -2 * x, 0.1) for x in (1, 2, 3)], "x double, y double, c double"
    )
    assert_same_rows(correlated_pairs(df, df.columns).collect(), [("x", "y", 3, -1.0)])


def test_correlation_is_stable_with_large_offset_and_small_scale(spark):
    x, noise = np.random.default_rng(6).integers(0, 100, (2, 5000)).astype(float)
    df = to_spark(
        spark, pd.DataFrame({"x": x + 1e9, "y": (x + noise) * 1e-15})
    ).repartition(6)
    assert correlation_matrix(df, df.columns).first().pearson == pytest.approx(
        np.corrcoef(x, x + noise)[0, 1]
    )


def test_constant_column_scales_to_zero_regardless_of_partitioning(spark):
    scaling = Scaling.fit(spark.range(0, 1003, 1, 7).selectExpr("0.1d as x"), ["x"])
    assert scaling.apply(make_single_column_df(spark, 0.1, 5, np.nan)).collect() == [
        (0,),
        (0,),
        (None,),
    ]


@pytest.mark.parametrize(("n_rows", "passed"), [(999, False), (1000, True)])
def test_min_row_count_is_inclusive(spark, n_rows, passed):
    assert checks.check_min_rows(spark.range(n_rows)).first().passed is passed
