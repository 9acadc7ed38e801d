"""Tests for BM25 retrieval against exhaustive scoring, and for detecting leaks injected into synthetic documents."""

from collections import Counter

import numpy as np
import pytest

from rarelens.execution import create_local_dataframe, materialize
from rarelens.llm import decontamination, jobs
from rarelens.llm.bm25_index import BlockMaxIndex, compute_impacts
from rarelens.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_off_answers,
)
from rarelens.llm.tokens import Tokens, mix64, counts_to_offsets
from tests.helpers import read_table_rows
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    prose,
    with_typos,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = prose("question", 24)
ANSWER = prose("answer", 40)
LONG_QUESTION = prose("long question", 400)


@pytest.fixture
def items(spark):
    filler_items = [(10 + i, prose(f"item {i}", 30), "yes") for i in range(40)]
    edge_cases = [(3, None, None), (4, "", ""), (5, "ba", None)]
    return create_local_dataframe(
        spark,
        [
            *[(1, QUESTION, ANSWER)] * 2,
            (2, LONG_QUESTION, None),
            *edge_cases,
            *filler_items,
        ],
        ITEM_SCHEMA,
    )


@pytest.mark.parametrize("threshold", [0.13, 0.41, 0.87])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries, queries = (
        [mix64(rng.zipf(1.3, rng.integers(1, max_len)) % 500) for _ in range(150)]
        for max_len in (30, 70)
    )
    queries += entries[:20]
    scores = {
        (query_id, entry_id): sum(weights.get(term, 0) for term in set(terms.tolist()))
        for entry_id, weights in enumerate(compute_impacts(entries))
        for query_id, terms in enumerate(queries)
    }
    query_tokens = Tokens(
        np.concatenate(queries), counts_to_offsets(list(map(len, queries)))
    )
    hits = BlockMaxIndex(entries, threshold).search(query_tokens)
    assert {hit[:2]: hit[2] for hit in hits} == pytest.approx(
        {k: v for k, v in scores.items() if v >= threshold}
    )


def test_impacts_match_bm25_formula():
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    common = np.log(1.2) * 2 / (2 + length_norm)
    rare = np.log(2) / (1 + length_norm)
    impacts, _ = compute_impacts([np.array([1, 1, 2]), np.array([1])])
    assert impacts == pytest.approx(
        {1: common / (common + rare), 2: rare / (common + rare)}
    )


def test_detects_leak_at_any_document_offset(spark, items):
    texts = [
        f"{prose(n, n)} {QUESTION.upper().replace(' ', ', ')} {prose(-n, n % 3)}"
        for n in [*range(70), 80_000]
    ]
    rows = find_leaks(make_documents(spark, texts), items).collect()
    assert [
        [(leak.item_id, leak.question_overlap) for leak in row.leaks] for row in rows
    ] == [[(1, 1.0)]] * 71


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(index_bytes=4000)], ids=["one index", "several"]
)
def test_flags_only_verified_overlap(spark, items, rules):
    cases = [
        (f"{QUESTION} {prose(1)} {ANSWER}", [1]),
        (with_typos(f"{QUESTION} {ANSWER}", 0, 5), [1]),
        (f"{ANSWER} {LONG_QUESTION[: len(LONG_QUESTION) * 2 // 3]}", [1, 2]),
        (" ".join(reversed(f"{QUESTION} {ANSWER}".split())), []),
        (LONG_QUESTION[:300], [2]),
        (prose(2, 5000) + " yes", []),
    ]
    docs = make_documents(spark, [text for text, _ in cases])
    actual = collect_by_doc_id(find_leaks(docs, items, rules))
    assert [[leak.item_id for leak in actual[n].leaks] for n in range(6)] == [
        expected_ids for _, expected_ids in cases
    ]
    assert (
        actual[0].leaks[0][2:] == (1.0, 1.0)
        and actual[2].leaks[1].answer_overlap is None
    )
    assert sorted(collect_by_doc_id(drop_contaminated(docs, items, rules))) == [3, 5]


def test_flags_verbatim_span_at_any_offset_only_from_minimum_length(spark, items):
    long_question_words = LONG_QUESTION.split()
    qa_words = f"{QUESTION} {ANSWER}".split()
    starts = [*((long_question_words, start) for start in range(385)), (qa_words, 16)]
    texts = [
        f"xx {' '.join(words[start : start + n])} xx"
        for n in (16, 15)
        for words, start in starts
    ]
    actual = collect_by_doc_id(find_leaks(make_documents(spark, texts), items))
    assert [[leak.item_id for leak in actual[n].leaks] for n in range(772)] == [
        [2]
    ] * 385 + [[1]] + [[]] * 386
    assert 0 < min(actual[n].leaks[0].bm25 for n in range(385)) < LeakRules().min_bm25


def test_index_sharding_does_not_change_scores(spark, items):
    edited_texts = [with_typos(prose(f"item {i}", 30), i, 2) for i in range(40)]
    docs = make_documents(
        spark, [*edited_texts, " ".join(LONG_QUESTION.split()[23:39])]
    ).coalesce(1)
    unsharded = collect_by_doc_id(find_leaks(docs, items))
    assert all(0 < row.leaks[0].bm25 < 1 for row in unsharded.values())
    assert (
        collect_by_doc_id(find_leaks(docs, items, LeakRules(index_bytes=4000)))
        == unsharded
    )


def test_contamination_flags_match_substring_search_on_sample_data(spark, data_dir):
    item_texts = [row["text"].lower() for row in read_table_rows(data_dir, "benchmark")]
    docs = read_table_rows(data_dir, "documents")
    expected = {
        row["doc_id"]: any(item_text in row["text"].lower() for item_text in item_texts)
        for row in docs
    }
    assert (
        dict(jobs.benchmark_leaks(spark, data_dir).drop("leaks").collect()) == expected
    )


def test_splits_off_last_sentence_as_answer(spark):
    texts = ["Why? Say it.\nBecause. ", "Only one. ", None]
    split_df = split_off_answers(
        create_local_dataframe(spark, enumerate(texts), "item_id long, text string")
    )
    assert split_df.collect() == [
        (0, "Why? Say it.\n", "Because. "),
        (1, "Only one. ", None),
        (2, "", None),
    ]


def test_edge_case_rows_are_not_flagged_with_or_without_benchmark_items(spark, items):
    docs = make_edge_case_documents(spark)
    assert drop_contaminated(docs, items).collect() == docs.collect()
    assert (
        find_leaks(docs, items.filter("false"))
        .select("leaks", "contaminated")
        .collect()
        == [([], False)] * 11
    )


def test_sharded_index_preserves_edge_case_rows_without_materializing_text(
    spark, items, monkeypatch
):
    materialized_columns = set()

    def spy_materialize(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    clean_df = make_edge_case_documents(spark)
    contaminated_df = make_documents(
        spark, [prose(f"item {i}", 30) for i in range(40)] * 2
    )
    docs = clean_df.unionByName(contaminated_df, allowMissingColumns=True)
    result_df = drop_contaminated(docs, items, LeakRules(index_bytes=4000))
    assert result_df.dtypes == clean_df.dtypes and Counter(
        result_df.collect()
    ) == Counter(clean_df.collect())
    assert materialized_columns and "text" not in materialized_columns
