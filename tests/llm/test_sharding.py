"""Tests that shards are balanced and linked documents are co-located."""

import random
import zlib

import pandas as pd
import pytest

from rarelens.execution import create_local_dataframe
from rarelens.llm import jobs
from rarelens.llm.sharding import (
    assign_shards,
    exact_duplicate_edges,
    compute_document_stats,
    write_shards,
)
from tests.helpers import read_table_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    prose,
)


def collect_and_check_shards(assignment_df, n_shards, slack=0.0):
    pdf = assignment_df.toPandas().set_index("doc_id").sort_index()
    assert pdf.index.is_unique and pdf.shard.between(0, n_shards - 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    assert (
        pdf.groupby("shard")["size"].sum().max()
        <= (1 + slack) * pdf["size"].sum() / n_shards + pdf["size"].max()
    )
    return pdf


def shard_with_duplicate_links(docs, n_shards):
    stats_df = compute_document_stats(docs)
    return assign_shards(stats_df, exact_duplicate_edges(stats_df), n_shards)


def test_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    pdf = collect_and_check_shards(jobs.balanced_shards(spark, data_dir), 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    assert pdf["size"].to_dict() == {
        doc_id: len(text) + 1 for doc_id, text in texts.items()
    }
    assert pdf.text_crc32.to_dict() == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    assert pdf.groupby("text_crc32").shard.nunique().max() == 1
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert shard_sizes.max() < 1.05 * shard_sizes.min()


def test_label_propagation_reduces_edge_cut(spark):
    rng = random.Random(0)
    ids = rng.sample(range(600), 600)
    edges = [
        (ids[n], ids[n // 30 * 30 + rng.randrange(30)])
        for n in range(600)
        for _ in range(6)
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (1, None), (1, 9999)], "left long, right long"
    )
    nodes_df = spark.range(600).selectExpr(
        "id as doc_id", "id % 5 + 10 as size", "'extra' as shard", "'extra' as anchor"
    )

    def count_cut_edges(max_steps):
        shards = collect_and_check_shards(
            assign_shards(nodes_df, edges_df, 4, slack=0.05, max_steps=max_steps),
            4,
            0.05,
        ).shard
        assert len(shards) == 600
        return sum(shards[left] != shards[right] for left, right in edges)

    assert count_cut_edges(6) < count_cut_edges(0) / 3


def test_oversized_group_is_split_independently_of_input_partitioning(spark):
    docs = make_documents(
        spark,
        [prose("hot")] * 200 + [prose(n // 2 if n < 40 else n) for n in range(400)],
    )
    pdf = collect_and_check_shards(shard_with_duplicate_links(docs, 8), 8)
    assert pdf.shard[:200].value_counts().max() >= 60
    pd.testing.assert_frame_equal(
        pdf,
        collect_and_check_shards(shard_with_duplicate_links(docs.repartition(5), 8), 8),
    )


def test_edge_case_rows_are_sharded_and_written(spark, target):
    docs = make_edge_case_documents(spark)
    assignment_df = shard_with_duplicate_links(docs, 3)
    pdf = collect_and_check_shards(assignment_df, 3)
    assert list(pdf.index) == [*range(8), 50]
    assert pdf.loc[[0, 1], ["size", "text_crc32"]].to_numpy().tolist() == [
        [1, 0],
        [1, 0],
    ]
    write_shards(docs, assignment_df, target)
    written_rows = spark.read.parquet(target).orderBy("doc_id").collect()
    assert [row.text for row in written_rows] == [*EDGE_CASE_TEXTS, prose(50)]
    assert [(row.shard, row.slot) for row in written_rows] == list(
        zip(pdf.shard, pdf.slot, strict=True)
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        shard_with_duplicate_links(make_documents(spark, ["a"]), 0)
