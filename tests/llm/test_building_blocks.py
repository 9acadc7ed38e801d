"""Tests for token hashing, offsets, connected components, deduplication and sampling, checked against plain Python."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.llm.batches import iter_chunks
from rarelens.llm.calibration import calibrate
from rarelens.llm.components import connected_components
from rarelens.llm.corpus import deduplicate_by_doc_id, labelled_sample
from rarelens.llm.offsets import with_cumulative_offset
from rarelens.llm.tokens import ngrams, tokenize
from tests.llm.texts import (
    make_documents,
    make_labels,
    make_edge_case_documents,
    words_of,
)


def assert_hashes_preserve_equality(hashes, values):
    """Assert that two hashes are equal if and only if their values are equal."""
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé9ß日 \n.—_", max_size=60), min_size=1), st.integers(1, 5))
def test_word_and_ngram_hashes_preserve_equality(texts, n):
    tokens = tokenize(pa.array(["skipped", *texts])[1:])
    words_per_doc = list(map(words_of, texts))
    assert tokens.counts.tolist() == list(map(len, words_per_doc))
    assert_hashes_preserve_equality(
        tokens.hashes.tolist(), [word for words in words_per_doc for word in words]
    )
    expected = [
        tuple(words[start : start + n])
        for words in words_per_doc
        if words
        for start in range(max(len(words) - n + 1, 1))
    ]
    assert_hashes_preserve_equality(
        ngrams(tokens, n, keep_short=True).hashes.tolist(), expected
    )


def test_long_words_that_differ_anywhere_get_different_hashes():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(tokenize(pa.array([" ".join(words)])).hashes.tolist())) == 41


def test_chunking_does_not_split_texts():
    texts = ["a" * 6, "", "b" * 6, "c" * 50, "d"]
    chunks = [
        batch["text"].to_pylist()
        for batch in iter_chunks(iter([pa.record_batch({"text": texts})]), 10)
    ]
    assert chunks == [texts[:3], texts[3:4], texts[4:]]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(40), 40)
    star = [(999, leaf) for leaf in range(100, 400)]
    edges = [*pairwise(chain), *star, (-5, 70), (70, -5), (8, 8)]
    components = connected_components(
        create_local_dataframe(spark, edges, "left long, right long")
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*range(100, 400), 999], 100)
        | {-5: -5, 70: -5}
    )
    assert dict(components.collect()) == expected


def test_cumulative_offset_distributes_hot_key_and_is_independent_of_partition_count(
    spark,
):
    def compute_offsets(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        df = session.range(4000).selectExpr("id", "id % 3 + 1 as size", "0 as key")
        offsets_df = with_cumulative_offset(df, "place", ["key"], F.col("size"), ["id"])
        return offsets_df.withColumn("task", F.spark_partition_id()).toPandas()

    few_partitions = compute_offsets(2).sort_values("place")
    many_partitions = compute_offsets(16).sort_values("place")
    assert list(many_partitions.place) == list(
        many_partitions["size"].cumsum() - many_partitions["size"]
    )
    assert list(few_partitions.id) == list(many_partitions.id)
    assert many_partitions.task.value_counts().max() < 1000


def test_deduplication_keeps_one_row_per_doc_id_and_all_columns(spark):
    docs = make_edge_case_documents(spark)
    assert deduplicate_by_doc_id(docs).columns == docs.columns
    assert sorted(row.doc_id for row in deduplicate_by_doc_id(docs).collect()) == [
        *range(8),
        50,
    ]
    assert deduplicate_by_doc_id(
        create_local_dataframe(spark, [(1, "b"), (1, "a")], "doc_id long, text string")
    ).collect() == [(1, "a")]


def test_labelled_sample_caps_rows_per_label_and_deduplicates_texts(spark):
    docs = make_documents(
        spark, [*map(str, range(30)), "same", "same", "unlabelled", "odd label"]
    )
    sample = labelled_sample(docs, make_labels(spark, [0] * 30 + [1, 1, None, 7]), 5)
    assert dict(sample.groupBy("label").count().collect()) == {0: 5, 1: 1}


def test_calibration_recovers_population_curve_from_balanced_sample():
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], 20_000)
    calibration = calibrate(rng.normal(2.0 * labels - 1), labels, [900_000, 100_000])
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, np.log(1 / 9)), abs=0.08
    )
