"""Splits, folds and samples have exact per-class sizes and are independent of input partitioning."""

from datetime import datetime

import numpy as np
import pytest

from rarelens.execution import create_local_dataframe
from rarelens.operators import checks, sampling
from rarelens.plans import preparation
from tests.helpers import assert_same_rows, percent_of_half_up, read_labelled_frame


def ids(spark, n_genuine, n_frauds):
    return spark.range(n_genuine + n_frauds).selectExpr(
        "id", f"int(id < {n_frauds}) as class"
    )


@pytest.mark.parametrize(
    ("job", "borders"),
    [
        (preparation.holdout_split, {"test": (0, 20), "train": (20, 100)}),
        (
            preparation.three_way_split,
            {"train": (0, 70), "val": (70, 85), "test": (85, 100)},
        ),
    ],
)
def test_split_assigns_each_id_once_in_exact_proportions(spark, any_dir, job, borders):
    split = job(spark, any_dir).toPandas()
    expected = read_labelled_frame(any_dir)["class"]
    assert sorted(zip(split.id, split["class"], strict=True)) == list(expected.items())
    for label, size in expected.value_counts().items():
        for name, (start, end) in borders.items():
            n_rows = ((split["class"] == label) & (split.split == name)).sum()
            assert n_rows == percent_of_half_up(size, end) - percent_of_half_up(
                size, start
            )


@pytest.mark.parametrize(
    ("n_frauds", "expected"),
    [(0, [0, 0, 0]), (1, [1, 0, 0]), (5, [4, 0, 1]), (45, [32, 6, 7])],
)
def test_split_boundaries_round_half_up_exactly(spark, n_frauds, expected):
    split = sampling.three_way_split(ids(spark, 10, n_frauds))
    assert [counts[1] for counts in split.counts.values()] == expected
    assert [
        split.only(name).where("class = 1").count() for name in split.counts
    ] == expected


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = ids(spark, 3000, 100)
    split = sampling.holdout_split(df).rows.collect()
    assert_same_rows(sampling.holdout_split(df.repartition(5)).rows.collect(), split)
    assert set(sampling.holdout_split(df, seed=1).rows.collect()) != set(split)


def test_split_is_uncorrelated_with_id_source_and_features(spark, data_dir):
    pdf = (
        read_labelled_frame(data_dir)
        .reset_index()
        .merge(preparation.holdout_split(spark, data_dir).toPandas())
    )
    correlations = pdf[["id", "source_id", "v1"]].corrwith(pdf.split == "test")
    assert correlations.abs().max() < 4 / np.sqrt(len(pdf))


def test_folds_are_balanced_with_remainder_in_first_folds(spark, any_dir):
    folds = preparation.assign_folds(spark, any_dir).toPandas()
    expected = read_labelled_frame(any_dir)
    assert sorted(zip(folds.id, folds.repeat_no, strict=True)) == [
        (id_, n) for id_ in expected.index for n in range(3)
    ]
    for _, group in folds.groupby(["repeat_no", "class"]):
        assert sorted(group.fold) == sorted(np.arange(len(group)) % 5)


def test_fold_assignments_are_independent_across_repeats(spark, data_dir):
    folds = (
        preparation.assign_folds(spark, data_dir)
        .toPandas()
        .pivot(index="id", columns="repeat_no", values="fold")
    )
    for pair in ([0, 1], [0, 2], [1, 2]):
        assert folds.value_counts(pair, normalize=True).between(0.033, 0.047).all()


def test_capped_sample_has_exact_size_and_fraud_count(spark):
    samples = sampling.draw_capped_samples(
        ids(spark, 950, 50), {"half up": 110, "tiny": 9, "all": 5000}
    ).toPandas()
    assert not samples.duplicated().any()
    assert samples.groupby("study")["class"].agg(["size", "sum"]).T.to_dict("list") == {
        "half up": [110, 6],
        "tiny": [9, 0],
        "all": [1000, 50],
    }


def test_each_study_keeps_all_rows_when_table_is_below_cap(spark, any_dir):
    labels = read_labelled_frame(any_dir)["class"]
    expected = [
        (study, *row)
        for study in ("cv", "stability", "importance")
        for row in labels.items()
    ]
    assert_same_rows(preparation.cap_rows(spark, any_dir).collect(), expected)


def test_split_balance_tolerance_is_inclusive(spark):
    hours = [0] * 72 + [1] * 16 + [2] * 12
    df = create_local_dataframe(
        spark,
        [(0, datetime(2025, 1, 1, hour)) for hour in hours],
        "class int, at timestamp_ntz",
    )
    fractions = sampling.three_way_split_fractions()
    balance = checks.split_balance(
        sampling.time_split_counts(df, "at", fractions), fractions
    )
    assert dict(balance.select("split", "share_ok").collect()) == {
        "train": True,
        "val": True,
        "test": False,
    }
