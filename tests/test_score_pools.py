"""Summaries of large synthetic score tables match the full-curve results while sorting few rows in Spark."""

import numpy as np
import pandas as pd
import pytest
from rarelens.operators.curves import pr_auc, score_summary, threshold_curve
from tests.helpers import average_precision, shuffled_rows


def test_pr_auc_avoids_shuffling_individual_genuine_scores(spark):
    scored_df = spark.range(600_000).selectExpr(
        "int(id % 100 = 0) as class", "sin(id) + int(id % 100 = 0) as score"
    )
    with shuffled_rows(spark) as shuffle_write_counts:
        (actual,) = pr_auc(scored_df).collect()
    pdf = scored_df.toArrow().to_pandas()
    assert tuple(actual) == pytest.approx(
        (600_000, 6000, average_precision(pdf["class"], pdf.score)), abs=1e-10
    )
    assert 0 < sum(shuffle_write_counts) < 60_000
