"""Tests for the compression classifier and the quality rules. Texts not read from the tables are synthetic."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from rarelens.llm import jobs
from rarelens.llm.compression_quality import fit_compression_classifier, score_quality
from rarelens.llm.jobs_sql import BASE_QUALITY_COUNTS
from rarelens.llm.quality_rules import apply_quality_rules, base_counts, fit_log_ratios
from rarelens.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_labels,
    make_edge_case_documents,
    prose,
    write_corpus,
)


def junk(seed, n_words=120):
    """Generate low-quality text: uppercase words separated by symbols."""
    return "### | ".join(prose(seed, n_words).upper().split())


def join_labels(result_df, data_dir):
    return result_df.toPandas().merge(pd.read_parquet(table_path(data_dir, "labels")))


@pytest.fixture(scope="module")
def examples(spark):
    return make_documents(
        spark, [*map(prose, range(90)), *map(junk, range(90, 150))]
    ), make_labels(spark, [1] * 90 + [0] * 60)


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, data_dir):
    scored = join_labels(jobs.quality_scores(spark, data_dir), data_dir)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= 0.7)
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().mean() > 0.85
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < held_out.quality.var() / 3


def test_low_quality_text_scores_low_despite_clean_prefix(spark, examples):
    texts = [prose("new", 5000), prose("new", 1000) + junk("new", 9000)]
    scored = collect_by_doc_id(
        score_quality(
            make_documents(spark, texts), fit_compression_classifier(*examples)
        )
    )
    assert scored[0].score > 0.9 and scored[1].score < 0.1


def test_classifier_scores_all_edge_case_rows(spark, examples):
    rows = score_quality(
        make_edge_case_documents(spark), fit_compression_classifier(*examples)
    ).collect()
    assert len(rows) == 11 and all(
        0 <= row.score <= 1 and row["a.b"] == "extra" for row in rows
    )
    assert {row.advantage for row in rows if not row.text} == {0}


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([1, 1, None], 0.75)])
def test_missing_class_falls_back_to_base_rate(spark, marks, score):
    docs = make_documents(spark, [prose(1), None, junk(2)])
    scored_df = score_quality(
        docs, fit_compression_classifier(docs, make_labels(spark, marks))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_classifier_fits_on_edge_case_texts(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs, fit_compression_classifier(docs, make_labels(spark, [1, 0] * 4))
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("", (0, 0, 0, 0, 0)),
        ("é𝒳\N{NO-BREAK SPACE}b\x0bc\x1cd", (2, 7, 0, 0, 0)),
        ("a #\n \n \na #\na # \n<|>", (7, 9, 6, 1, 0)),
        ("a a a a a", (5, 5, 0, 0, 0)),
        ("a a a a a a", (6, 6, 0, 0, 6)),
        ("a b c d e x a b c\nd e A", (12, 12, 0, 0, 10)),
    ],
)
def test_base_counts_match_hand_computed_values(text, counts):
    assert base_counts(text) == counts


@pytest.mark.parametrize("odd", [False, True])
def test_base_counts_match_sql(spark, data_dir, tmp_path, odd):
    input_dir = (
        write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
        if odd
        else data_dir
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{table_path(input_dir, 'documents')}'"
        )
        expected = connection.execute(BASE_QUALITY_COUNTS).fetchall()
    assert_same_rows(
        jobs.quality_verdicts(spark, input_dir).drop("kept", "log_ratio").collect(),
        expected,
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(n_words):
        return " ".join(["a b c d e", *map(str, range(n_words - 10)), "a b c d e"])

    docs = make_documents(
        spark,
        [prose(0, 9), prose(0, 10), make_repetitive_text(50), make_repetitive_text(49)],
    )
    assert [
        row.kept for row in apply_quality_rules(docs, np.zeros(4), 0.0).collect()
    ] == [False, True, True, False]


def test_log_ratio_filter_separates_high_and_low_quality_documents(spark, data_dir):
    verdicts = join_labels(jobs.quality_verdicts(spark, data_dir), data_dir)
    assert not verdicts.kept[verdicts.base_failed].any()
    pass_rates = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_log_ratios_match_smoothed_multinomial_estimates(spark):
    docs = make_documents(spark, ["a", "a", "a", "b"])
    n_buckets = 64
    scored = collect_by_doc_id(
        apply_quality_rules(
            docs, fit_log_ratios(docs, docs.where("doc_id < 2"), n_buckets)
        )
    )
    raw_prob = (3 + 1) / (4 + n_buckets)
    assert scored[0].log_ratio == pytest.approx(
        np.log((2 + 5 * n_buckets * raw_prob) / (2 + 5 * n_buckets) / raw_prob)
    )
    assert scored[3].log_ratio == pytest.approx(
        np.log(5 * n_buckets / (2 + 5 * n_buckets))
    )


def test_rules_handle_edge_case_rows_with_empty_trusted_corpus(spark):
    docs = make_edge_case_documents(spark)
    rows = apply_quality_rules(
        docs, fit_log_ratios(docs, docs.where("false"))
    ).collect()
    assert [row.log_ratio for row in rows] == pytest.approx([0] * 11)
    assert [row.doc_id for row in rows if row.kept] == [6, 50, 50, None]
