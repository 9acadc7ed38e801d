"""Tests for near-duplicate detection against a brute-force pairwise comparison. All texts are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rarelens.llm import jobs, near_duplicates
from rarelens.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from rarelens.llm.shingle_weights import WeightingConfig
from rarelens.llm.tokens import mix64
from rarelens.llm.weighted_minhash import WeightedSampler
from tests.helpers import read_table_rows
from tests.llm.texts import (
    make_documents,
    make_edge_case_documents,
    prose,
    with_typos,
    words_of,
)


def classes_by_brute_force(texts, threshold=0.8):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )

    def idf(doc_freq):
        return 1 + math.log((1 + len(texts)) / (1 + doc_freq))

    shingle_counts = {
        doc_id: count_shingles(words_of(text)) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    tfidf = {
        doc_id: {
            hash(shingle): n * max(idf(doc_freqs[shingle]), idf(1) / 2)
            for shingle, n in counts.items()
        }
        for doc_id, counts in shingle_counts.items()
    }
    classes = {doc_id: doc_id for doc_id in texts}
    for vectors in (
        tfidf,
        {
            doc_id: {hash(shingle): n for shingle, n in counts.items()}
            for doc_id, counts in shingle_counts.items()
        },
    ):
        totals = {doc_id: sum(vector.values()) for doc_id, vector in vectors.items()}
        for a, b in combinations(texts, 2):
            if min(totals[a], totals[b]) < threshold * max(totals[a], totals[b]):
                continue
            overlap = sum(
                min(vectors[a][key], vectors[b][key])
                for key in vectors[a].keys() & vectors[b].keys()
            )
            if (texts[a] or "") == (texts[b] or "") or overlap >= threshold * (
                totals[a] + totals[b] - overlap
            ) > 0:
                low, high = sorted((classes[a], classes[b]))
                classes = {
                    doc_id: low if class_id == high else class_id
                    for doc_id, class_id in classes.items()
                }
    return classes


def collect_class_ids(df):
    rows = df.collect()
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize("n_features", [4, 3000])
def test_minhash_collision_rate_estimates_weighted_jaccard_similarity(n_features):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(1000)
    features, (weights_a, weights_b) = mix64(np.arange(1, n_features + 1)), rng.uniform(
        0.2, 9, (2, n_features)
    )
    collision_rate = (
        sampler.signature(features, weights_a) == sampler.signature(features, weights_b)
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.05,
    )


def test_classes_match_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert collect_class_ids(
        jobs.near_duplicates(spark, data_dir)
    ) == classes_by_brute_force(texts)


@pytest.mark.parametrize(
    "matching",
    [
        MatchingConfig(),
        MatchingConfig(tile_shingles=8000, weighting=WeightingConfig(hot_documents=20)),
    ],
)
def test_skewed_buckets_do_not_lose_matches(spark, matching):
    template = prose("template", 200)
    chain = [prose("chain", 200)]
    for step in range(12):
        chain.append(with_typos(chain[-1], step, 2))
    # Variants too dissimilar to match the template. Each has a near-duplicate that pivot comparisons alone would miss.
    variants = [with_typos(template, 100 + i, 5) for i in range(30)]
    texts = [
        *(with_typos(template, 1000 + i, 1 + i % 4) for i in range(120)),
        *variants,
        *(with_typos(variant, 500 + i, 1) for i, variant in enumerate(variants)),
        *[template] * 100,
        *chain,
        *(prose("passage", 60) + " " + prose(i) for i in range(30)),
        "Short text",
        "short, TEXT!",
    ]
    expected = classes_by_brute_force(dict(enumerate(texts)))
    assert len(set(expected.values())) == 58
    assert (
        collect_class_ids(
            near_duplicate_classes(make_documents(spark, texts), matching)
        )
        == expected
    )


@pytest.mark.parametrize("n_copies", [1, 300])
def test_detects_near_duplicates_regardless_of_group_size(spark, n_copies):
    original = prose("original", 200)
    # Four typos leave at least 176 of the 196 shingles unchanged, a Jaccard similarity of 0.81.
    group = [original, *(with_typos(original, i, 4) for i in range(n_copies))]
    texts = [*group, with_typos(original, 9999, 20), *(prose(i) for i in range(20))]
    expected = {
        doc_id: 0 if doc_id < len(group) else doc_id for doc_id in range(len(texts))
    }
    assert (
        collect_class_ids(near_duplicate_classes(make_documents(spark, texts)))
        == expected
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of document-to-tile assignments and returned edges for each comparison step."""
    step_counts = []
    original_compare = near_duplicates._compare

    def spy_compare(tile_assignments, vectors, matching):
        edges = original_compare(tile_assignments, vectors, matching)
        step_counts.append((tile_assignments.count(), edges.count()))
        return edges

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    return step_counts


def test_below_threshold_candidates_are_not_compared_with_entire_group(
    spark, comparisons
):
    original = prose("original", 200)
    texts = [
        original,
        *(with_typos(original, i, 1 if i % 3 else 6) for i in range(300)),
    ]
    actual = collect_class_ids(
        near_duplicate_classes(
            make_documents(spark, texts), MatchingConfig(tile_shingles=20_000)
        )
    )
    assert actual == classes_by_brute_force(dict(enumerate(texts)))
    _, (n_assignments, _) = comparisons
    assert n_assignments < len(texts)


def test_emits_no_redundant_edges_within_connected_component(spark, comparisons):
    original = prose("original", 200)
    variants = [with_typos(original, i, 3) for i in range(10)]
    texts = [
        original,
        *variants,
        *(with_typos(variants[i % 10], 100 + i, 2) for i in range(200)),
    ]
    actual = collect_class_ids(
        near_duplicate_classes(
            make_documents(spark, texts), MatchingConfig(tile_shingles=20_000)
        )
    )
    assert actual == dict.fromkeys(range(len(texts)), 0)
    _, (_, n_edges) = comparisons
    assert n_edges == 0


def test_drops_only_duplicates_from_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        50,
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose("start", 20_000)
    suffix = prose("ending", 20_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {prose('other', 20_000)}",
        f"{with_typos(prefix, 1, 50)} {suffix}",
    ]
    assert collect_class_ids(near_duplicate_classes(make_documents(spark, texts))) == {
        0: 0,
        1: 1,
        2: 0,
    }
