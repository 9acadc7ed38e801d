"""Tests for nearest-neighbour search (compared with brute force) and class rebalancing."""

import numpy as np
import pandas as pd
import pytest

from rarelens.execution import session_setting
from rarelens.operators import neighbours as neighbour_search
from rarelens.operators import rebalancing
from rarelens.operators.neighbours import SearchConfig, find_nearest_neighbours
from rarelens.operators.rebalancing import downsample, smote
from rarelens.operators.scaling import Scaling
from rarelens.plans import preparation
from rarelens.schema import FEATURES
from rarelens.sources.models import load_scaling
from tests.helpers import (
    assert_same_rows,
    pairwise_distances,
    write_transactions_folder,
    percent_of_half_up,
    make_synthetic_transactions,
    read_modelling_frame,
    get_published_folder,
    shuffled_rows,
    to_spark,
)

COLUMNS = list(FEATURES)
FEATURES_2D = ("v1", "amount")


def make_points(kind):
    rng = np.random.default_rng(3)
    if kind == "many dimensions":
        values = rng.standard_t(4, size=(600, 29))
    elif kind == "clusters and a stray":
        values = np.vstack(
            [
                rng.normal(size=(599, 3)) + 40 * rng.integers(0, 3, (599, 3)),
                [[1e5, 0, 0]],
            ]
        )
    else:
        values = np.vstack([np.zeros((200, 2)), rng.integers(-8, 9, (400, 2))])
    pdf = pd.DataFrame(values).add_prefix("x").assign(constant=0.1)
    return pdf.set_index(pd.Index(rng.permutation(600) - 50, name="id")).sort_index()


@pytest.mark.parametrize(
    "kind", ["many dimensions", "clusters and a stray", "ties and a third of copies"]
)
def test_exact_search_across_blocks_matches_brute_force(spark, kind):
    points = make_points(kind)
    df = to_spark(spark, points.reset_index())
    scaling = Scaling.fit(df, list(points))
    expected = [
        (id_, rank, neighbour_id, distance)
        for id_, row in pairwise_distances(
            points, pd.Series(scaling.stddevs)
        ).iterrows()
        for rank, (neighbour_id, distance) in enumerate(
            row.sort_values(kind="stable").head(5).items(), 1
        )
    ]
    result = find_nearest_neighbours(
        df, scaling, search=SearchConfig(probes=None, block_rows=25)
    )
    assert_same_rows(result.collect(), expected)


def test_exact_search_in_large_blocks_preserves_double_precision(spark):
    rng = np.random.default_rng(5)
    dense_cluster = 50 + 1e-6 * rng.normal(size=(1500, 2))
    grid = rng.integers(-20, 20, (1500, 2))
    values = rng.permutation(
        np.vstack(
            [dense_cluster, grid, rng.standard_cauchy((998, 2)), [[1e25, 0], [2e25, 0]]]
        )
    )
    df = to_spark(
        spark, pd.DataFrame(values, columns=FEATURES_2D).reset_index(names="id")
    )
    expected = []
    for id_, point in enumerate(values):
        sorted_ids = np.argsort(
            np.sqrt(np.square(values - point).sum(axis=1)), kind="stable"
        )
        expected += [
            (id_, rank, neighbour_id)
            for rank, neighbour_id in enumerate(sorted_ids[sorted_ids != id_][:5], 1)
        ]
    result = find_nearest_neighbours(df, Scaling.identity(FEATURES_2D)).drop("distance")
    assert sorted(map(tuple, result.collect())) == expected


def test_exact_search_shuffle_scales_linearly_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    shuffle_ratios = []
    for n_rows in (15_000, 45_000):
        df = spark.range(n_rows).selectExpr(
            "id", "sin(id) as v1", "sin(id * id) as amount"
        )
        with shuffled_rows(spark) as shuffle_writes:
            assert (
                find_nearest_neighbours(df, Scaling.identity(FEATURES_2D)).count()
                == 5 * n_rows
            )
        shuffle_ratios.append(sum(shuffle_writes) / n_rows)
    assert 0 < shuffle_ratios[1] < 1.2 * shuffle_ratios[0]


@pytest.mark.parametrize("branches", [256, 7], ids=["one level", "two levels"])
def test_approximate_search_across_cells_is_within_distance_tolerance(spark, branches):
    points = make_synthetic_transactions(0, 3000).set_index("id")[COLUMNS]
    df = to_spark(spark, points.reset_index())
    result = find_nearest_neighbours(
        df, Scaling.fit(df), search=SearchConfig(4, 64, branches)
    ).toPandas()
    kth_distances = pairwise_distances(points, points.std()).apply(
        lambda row: np.partition(row, 4)[4], axis=1
    )
    assert result.groupby("id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        points.index, 5
    )
    assert (result.distance <= 1.15 * kth_distances[result.id].to_numpy()).mean() >= 0.9


@pytest.mark.parametrize("kind", ["clusters and a stray", "ties and a third of copies"])
def test_approximate_search_returns_five_neighbours_per_row(spark, kind):
    points = make_points(kind)
    df = to_spark(spark, points.reset_index())
    result = find_nearest_neighbours(
        df, Scaling.fit(df, list(points)), search=SearchConfig(1, 16, 7, 100)
    ).toPandas()
    assert result.groupby("id").neighbour_id.nunique().to_dict() == dict.fromkeys(
        points.index, 5
    )


def test_broadcasting_centroids_gives_same_neighbours_with_less_shuffle(
    spark, monkeypatch
):
    df = to_spark(spark, make_synthetic_transactions(0, 1500))
    results = []
    n_shuffled = []
    for max_centroids in (neighbour_search.MAX_BROADCAST_CENTRES, 0):
        monkeypatch.setattr(neighbour_search, "MAX_BROADCAST_CENTRES", max_centroids)
        with shuffled_rows(spark) as shuffle_writes:
            results.append(
                sorted(
                    find_nearest_neighbours(
                        df, Scaling.identity(), search=SearchConfig(2, 64, 7)
                    ).collect()
                )
            )
        n_shuffled.append(sum(shuffle_writes))
    assert results[0] == results[1]
    assert n_shuffled[0] < 0.6 * n_shuffled[1]


def test_approximate_smote_is_within_distance_tolerance_for_large_minority_class(
    spark, tmp_path
):
    pdf = make_synthetic_transactions(20_500, 20_000)
    synthetic = preparation.smote_oversample_approx(
        spark, write_transactions_folder(tmp_path, pdf)
    ).toPandas()
    frauds = pdf[pdf["class"] == 1].set_index("id")[COLUMNS] / pdf[COLUMNS].std()
    bases = frauds.loc[synthetic.base_id].values
    neighbours = frauds.loc[synthetic.neighbour_id].values
    fraud_points = frauds.values
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(fraud_points - base, axis=1), 5)[5]
            for base in bases
        ]
    )
    distance_ratios = np.linalg.norm(bases - neighbours, axis=1) / kth_distances
    assert (
        len(synthetic) == 500
        and (distance_ratios <= 1.15).mean() >= 0.9
        and (distance_ratios > 1.001).any()
    )


@pytest.mark.parametrize(
    "job", [preparation.smote_oversample, preparation.smote_oversample_approx]
)
def test_smote_balances_classes_and_interpolates_between_neighbours(
    spark, any_dir, target, job
):
    pdf = read_modelling_frame(any_dir)
    synthetic = job(spark, any_dir, target).toPandas()
    frauds = pdf.loc[pdf["class"] == 1, COLUMNS]
    assert sorted(-synthetic.new_id) == list(range(1, len(pdf) - 2 * len(frauds) + 1))
    balanced = pd.read_parquet(get_published_folder(spark, target) / "rows")
    assert sorted(balanced.id) == sorted([*pdf.index, *synthetic.new_id])
    assert 2 * balanced["class"].sum() == len(balanced)
    if pdf.empty:
        return

    samples_per_base = synthetic.base_id.value_counts().reindex(
        frauds.index, fill_value=0
    )
    assert samples_per_base.max() - samples_per_base.min() <= 1
    nearest_ids = pairwise_distances(frauds, pdf[COLUMNS].std()).apply(
        lambda row: set(row.nsmallest(5).index), axis=1
    )
    assert all(
        neighbour in nearest_ids[base]
        for base, neighbour in zip(
            synthetic.base_id, synthetic.neighbour_id, strict=True
        )
    )
    base = frauds.loc[synthetic.base_id].to_numpy()
    neighbour = frauds.loc[synthetic.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        synthetic[COLUMNS], base + synthetic[["gap"]].to_numpy() * (neighbour - base)
    )
    assert np.abs(
        np.sort(synthetic.gap) - np.linspace(0, 1, len(synthetic))
    ).max() < 2 / np.sqrt(len(synthetic))


@pytest.mark.parametrize(
    ("n_genuine", "n_frauds", "classes"),
    [(6, 2, [1] * 4), (3, 5, [0] * 2), (6, 1, []), (6, 0, []), (4, 4, [])],
)
def test_smote_oversamples_minority_class_with_at_least_two_rows(
    spark, n_genuine, n_frauds, classes
):
    df = to_spark(spark, make_synthetic_transactions(n_genuine, n_frauds, FEATURES_2D))
    assert [
        row["class"] for row in smote(df, Scaling.fit(df, FEATURES_2D)).collect()
    ] == classes


def test_smote_is_independent_of_partitioning(spark):
    df = to_spark(spark, make_synthetic_transactions(300, 40, FEATURES_2D))
    scaling = Scaling.fit(df, FEATURES_2D)
    assert_same_rows(
        smote(df.repartition(7), scaling).collect(), smote(df, scaling).collect()
    )


@pytest.mark.parametrize("n_genuine", [50, 20_000])
def test_smote_without_broadcast_generates_same_rows_without_shuffling_them(
    spark, monkeypatch, n_genuine
):
    df = to_spark(spark, make_synthetic_transactions(n_genuine, 40, FEATURES_2D))
    expected = sorted(smote(df, Scaling.identity(FEATURES_2D)).collect())
    monkeypatch.setattr(rebalancing, "MAX_BROADCAST_PAIRS", 10)
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), shuffled_rows(spark) as shuffle_writes:
        assert sorted(smote(df, Scaling.identity(FEATURES_2D)).collect()) == expected
    assert 0 < sum(shuffle_writes) < 5000


def test_downsampling_keeps_all_frauds_balances_classes_and_preserves_values(
    spark, any_dir
):
    pdf = read_modelling_frame(any_dir)
    downsampled = (
        preparation.downsample_majority(spark, any_dir).toPandas().set_index("id")
    )
    assert downsampled.index.is_unique
    assert len(downsampled) == 2 * downsampled["class"].sum() == 2 * pdf["class"].sum()
    np.testing.assert_array_equal(
        downsampled, pdf.loc[downsampled.index, downsampled.columns]
    )


@pytest.mark.parametrize(
    ("n_genuine", "n_frauds", "ratio", "kept"),
    [(9, 0, 1, 0), (4, 4, 1, 8), (30, 4, 2.5, 14)],
)
def test_downsampling_row_counts(spark, n_genuine, n_frauds, ratio, kept):
    assert (
        downsample(
            to_spark(
                spark, make_synthetic_transactions(n_genuine, n_frauds, FEATURES_2D)
            ),
            ratio,
        ).count()
        == kept
    )


def test_scaling_and_rebalancing_do_not_leak_test_data(spark, any_dir, target):
    pdf = read_modelling_frame(any_dir)
    result = (
        preparation.transform_training_data(spark, any_dir, target)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert list(result.index) == list(pdf.index)
    if pdf.empty:
        return

    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert (
        test["class"].value_counts().to_dict()
        == percent_of_half_up(pdf["class"].value_counts(), 20).to_dict()
    )
    means = pdf.loc[train.index, COLUMNS].mean()
    stddevs = pdf.loc[train.index, COLUMNS].std().round(12)
    np.testing.assert_allclose(
        result[COLUMNS], (pdf[COLUMNS] - means) / stddevs.replace(0, np.inf), atol=1e-8
    )
    assert load_scaling(spark, target).means == pytest.approx(means.to_dict())
    assert test.weight.isna().all() and not test.downsampled.any()
    assert list(train.groupby("class").weight.sum()) == pytest.approx(
        [len(train) / 2] * 2
    )
    assert list(train.groupby("class").downsampled.sum()) == [train["class"].sum()] * 2

    published_dir = get_published_folder(spark, target)
    assert set(pd.read_parquet(published_dir / "test").id) == set(test.index)
    assert set(pd.read_parquet(published_dir / "train_downsampled").id) == set(
        train[train.downsampled].index
    )
    balanced = pd.read_parquet(published_dir / "train_smote")
    assert set(balanced[~balanced.synthetic].id) == set(train.index)
    assert 2 * balanced["class"].sum() == len(balanced)
