"""Tests that range pruning gives the exact Kolmogorov-Smirnov distance on unrounded synthetic data while sorting few values."""

import numpy as np
import pandas as pd
import pytest

from rarelens.execution import materialize
from rarelens.operators import largest_gap
from rarelens.operators.drift import ks_distances, compute_baseline_ks_distances
from rarelens.operators.running_totals import running_totals
from tests.helpers import shuffled_rows, to_spark


def distance(left, right):
    ecdfs = [
        np.sort(sample).searchsorted(np.concatenate([left, right]), "right")
        / len(sample)
        for sample in (left, right)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def make_drift_samples(n_rows):
    rng = np.random.default_rng(0)
    on_right = rng.random(n_rows) < 0.3
    features = {
        "alike": rng.normal(size=n_rows),
        "shifted": rng.normal(size=n_rows) + 0.1 * on_right,
        "heavy_tails": rng.standard_cauchy(n_rows) ** 3,
        "half_tied": np.maximum(rng.normal(size=n_rows), 0),
        "extreme": rng.uniform(-1, 1, n_rows) * 1.7e308,
    }
    return pd.DataFrame(features).assign(
        on_right=on_right, group=rng.integers(0, 3, n_rows)
    ), list(features)


def test_ks_distances_sorts_only_small_fraction_of_values(spark, monkeypatch):
    (pdf, features), sorted_row_counts = make_drift_samples(200_000), []

    def spy_running_totals(input_df, *args):
        sorted_row_counts.append(input_df.count())
        return running_totals(input_df, *args)

    monkeypatch.setattr(largest_gap, "running_totals", spy_running_totals)
    rows = (
        ks_distances(materialize(to_spark(spark, pdf)), features)
        .orderBy("position")
        .collect()
    )
    expected = [
        distance(pdf[name][~pdf.on_right], pdf[name][pdf.on_right]) for name in features
    ]
    assert [row.distance for row in rows] == pytest.approx(expected, abs=1e-12)
    assert 0 < sum(sorted_row_counts) < 0.05 * len(pdf) * len(features)


def test_ks_distances_are_exact_per_group_and_period(spark):
    pdf, features = make_drift_samples(6000)
    df = materialize(to_spark(spark, pdf).replace(0, None, "group"))
    left = pdf[~pdf.on_right]
    right = pdf[pdf.on_right]
    by_group = ks_distances(df, features, ["group"]).collect()
    samples = df.where("not on_right"), df.where("on_right")
    by_period = compute_baseline_ks_distances(*samples, "group", features).collect()
    assert (len(by_group), len(by_period)) == (15, 10)
    for rows, use_full_baseline in ((by_group, False), (by_period, True)):
        for row in rows:
            name = features[row.position]
            group = row.group or 0
            expected = distance(
                left[name][(left.group == group) | use_full_baseline],
                right[name][right.group == group],
            )
            assert row.distance == pytest.approx(expected, abs=1e-12)


def test_skewed_groups_do_not_shuffle_one_row_per_value(spark):
    rng = np.random.default_rng(1)
    features = list("abcdefghij")
    n_rows = 100_000
    pdf = pd.DataFrame(rng.normal(size=(n_rows, len(features))), columns=features)
    pdf = pdf.assign(
        on_right=rng.random(n_rows) < 0.15,
        group=np.maximum(rng.integers(-10, 11, n_rows), 0),
    )
    df = materialize(to_spark(spark, pdf).repartition(8))
    with shuffled_rows(spark) as shuffle_write_counts:
        rows = (
            ks_distances(df, features, ["group"]).orderBy("group", "position").collect()
        )
    groups = [group for _, group in pdf.groupby("group")]
    expected = [
        distance(group[name][~group.on_right], group[name][group.on_right])
        for group in groups
        for name in features
    ]
    assert [row.distance for row in rows] == pytest.approx(expected, abs=1e-12)
    assert 0 < max(shuffle_write_counts) < 0.15 * n_rows * len(features)
