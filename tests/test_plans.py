"""Test that physical plans are scalable and that skewed groups are distributed across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from rarelens.operators import curves
from rarelens.operators.rows import deduplicate_by_key
from rarelens.operators.running_totals import running_totals
from rarelens.plans import evaluation, exploration, ingestion, preparation, reports


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        evaluation.compare_model_pairs,
        exploration.feature_histograms,
        ingestion.check_schema,
        ingestion.select_features,
        reports.report_metric_history,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan_of(job)
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<amount:double,class:int>" in plan_of(
        exploration.class_amount_summary
    )
    pushdown_pattern = r"PushedFilters: .*EqualTo\(class,1\).*LessThan\(score,0.5\)"
    assert re.search(pushdown_pattern, plan_of(evaluation.costliest_misses))


@pytest.mark.parametrize(
    "job",
    [preparation.three_way_split, preparation.assign_folds, ingestion.select_features],
)
def test_rows_are_not_shuffled(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 100, Partial" in plan_of(evaluation.costliest_misses)


def test_single_group_with_near_identical_scores_is_sorted_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = "'only' as model", "1 - id * 1e-14 as score", "int(id % 30 = 0) as class"
    scored = session.range(100_000).selectExpr(*columns)
    curve = curves.threshold_curve(scored, ["model"])
    partition_counts = curve.groupBy(F.spark_partition_id()).agg(
        F.count("tp").alias("count")
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 30_000


def test_threshold_at_recall_sorts_only_fraud_rows_and_handles_null_group(
    spark, monkeypatch
):
    sorted_row_counts = []

    def spy_running_totals(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return running_totals(df, *args, **kwargs)

    monkeypatch.setattr(curves, "running_totals", spy_running_totals)
    columns = (
        "if(id < 500, 'low', null) as model",
        "id / 1000 as score",
        "int(id % 50 = 0) as class",
    )
    result = curves.threshold_at_recall(
        spark.range(1000).selectExpr(*columns), ["model"], 0.9
    )
    assert {row[:5] for row in result.collect()} == {
        ("low", 0.05, 9, 441, 1),
        (None, 0.55, 9, 441, 1),
    }
    assert sorted_row_counts == [20]


def test_streaming_deduplication_sends_only_key_columns_to_python(
    spark, tmp_path, capsys
):
    deduplicate_by_key(
        spark.readStream.schema("id long, amount double").parquet(str(tmp_path)), ["id"]
    ).explain()
    (arrow_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "Arrow" in line
    ]
    assert "id#" in arrow_node and "amount#" not in arrow_node
