"""Tests that rank selection, running totals and lookups match in-memory sorts and joins."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.operators.binning import with_bin_index
from rarelens.operators.joins import join_lookup
from rarelens.operators.order_statistics import RankSelection, select_ranks
from rarelens.operators.running_totals import running_totals
from tests.helpers import assert_same_rows, to_spark

RNG = np.random.default_rng(1)

EDGE_CASE_DISTRIBUTIONS = {
    "spread": RNG.normal(size=3000),
    "crowded far from zero": 1e9 + RNG.random(3000) * 1e-3,
    "a third tied": np.concatenate([np.full(1000, 0.5), RNG.normal(0.5, 1e-3, 2000)]),
    "every magnitude": RNG.choice([-1, 1], 3000) * 10.0 ** RNG.uniform(-320, 308, 3000),
    "integers that doubles cannot tell apart": 2**62 + RNG.integers(0, 100_000, 3000),
}


@pytest.mark.parametrize("name", EDGE_CASE_DISTRIBUTIONS)
def test_select_ranks_is_exact_after_repeated_range_splits(spark, name):
    values = EDGE_CASE_DISTRIBUTIONS[name]
    ranks = [1, 700, 1500, 1501, 3000]
    df = to_spark(spark, pd.DataFrame({"value": values}))
    selections = select_ranks(
        df, [], lambda _: [F.lit(rank) for rank in ranks], max_parts=16
    )
    assert selections[()].values == [np.sort(values)[rank - 1] for rank in ranks]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30)
)
def test_select_ranks_matches_sorted_order_for_any_finite_values(spark, values):
    df = create_local_dataframe(spark, zip(values), "value double")
    selections = select_ranks(
        df, [], lambda _: [F.lit(rank) for rank in range(len(values) + 2)]
    )
    assert selections[()].values == [None, *sorted(values), None]


def test_select_ranks_groups_by_key_including_null(spark):
    df = create_local_dataframe(
        spark, [(None, 1.001), (None, 1.002), ("a", 1.003)], "key string, value double"
    )
    selections = select_ranks(df, ["key"], lambda size: [size])
    assert selections == {
        (None,): RankSelection(2, [2], [1.002]),
        ("a",): RankSelection(1, [1], [1.003]),
    }


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_handle_range_boundaries_and_ties(spark, descending):
    rng = np.random.default_rng(2)
    keys = rng.choice(np.array(["hot", "hot", "a", "b", None], dtype=object), 20_000)
    pdf = pd.DataFrame(
        {
            "key": keys,
            "at": rng.normal(size=20_000).round(3),
            "n": rng.integers(-3, 9, 20_000),
        }
    )
    increments = (
        pdf.groupby(["key", "at"], dropna=False)
        .n.sum()
        .sort_index(ascending=not descending)
    )
    by_key = increments.groupby("key", dropna=False)
    totals_pdf = pd.DataFrame(
        {
            "running": by_key.cumsum(),
            "tied": increments,
            "total": by_key.transform("sum"),
        }
    )
    expected_pdf = pdf.merge(totals_pdf.reset_index())

    result_df = running_totals(to_spark(spark, pdf), ["key"], "at", ["n"], descending)
    assert_same_rows(result_df.collect(), to_spark(spark, expected_pdf).collect())


def test_running_totals_follow_spark_ordering_of_infinities_zeros_and_nan(spark):
    values = [-np.inf, -0.0, 0.0, np.inf, np.nan]
    df = create_local_dataframe(
        spark, [(value, 1) for value in values] * 100, "at double, n int"
    )
    rows = (
        running_totals(df, [], "at", ["n"]).orderBy("at").select("running_n").collect()
    )
    assert [row.running_n for row in rows[::100]] == [100, 300, 300, 400, 500]


@pytest.mark.parametrize("n_cuts", [0, 1, 7, 8])
def test_bin_index_counts_cut_points_at_or_below_value(spark, n_cuts):
    cuts_expr = (
        f"cast(array({', '.join(map(str, range(0, 2 * n_cuts, 2)))}) as array<int>)"
    )
    df = spark.range(-1, 20).withColumn("cuts", F.expr(cuts_expr))
    bin_indices = dict(
        with_bin_index(df, "id", n_cuts).select("id", "passed").collect()
    )
    assert bin_indices == {
        value: min(value // 2 + 1, n_cuts) for value in range(-1, 20)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_regular_join(spark, how):
    df = create_local_dataframe(
        spark,
        [(key, n) for n, key in enumerate([1] * 9 + [2, 2, 3, 4, 7, None])],
        "key int, n int",
    )
    lookup_df = create_local_dataframe(
        spark, [(key, str(key)) for key in (1, 3, 4, 5)], "key int, name string"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how, max_rows=2)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())
