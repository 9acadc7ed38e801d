"""Tests for the masked language model. All texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rarelens.llm import pseudo_likelihood
from rarelens.llm.corpus import read_table
from rarelens.llm.pseudo_likelihood import (
    Training,
    score_pseudo_likelihood,
    train_masked_model,
)
from rarelens.llm.tokens import tokenize
from rarelens.llm.window_network import WindowNetwork
from tests.llm.texts import collect_by_doc_id, make_documents, make_edge_case_documents

SMALL_NETWORK = WindowNetwork(embedding_size=8, hidden_size=16, depth=2)


def phrases(seed, n_phrases=100):
    """Generate random word pairs in which each word uniquely determines the other."""
    rng = random.Random(seed)
    return " ".join(
        f"left{pair_id} right{pair_id}"
        for pair_id in rng.choices(range(20), k=n_phrases)
    )


@pytest.fixture(scope="module")
def model(spark):
    training = Training(n_passes=3, mask_share=1.0, batch_size=64)
    return train_masked_model(
        make_documents(spark, map(phrases, range(200))), SMALL_NETWORK, training
    )


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        0, 0.3, len(SMALL_NETWORK.initial_parameters(np.zeros(256), 0))
    )


def test_token_probabilities_sum_to_one(parameters):
    tokens = np.array([[3, 200, token, 17, 256] for token in range(256)]).ravel()
    assert np.exp(
        SMALL_NETWORK.log_probabilities(
            parameters, tokens, np.arange(2, len(tokens), 5)
        )
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 256, 300)
    positions = np.arange(2, 298)
    for delta in rng.normal(0, 1e-7, (5, len(parameters))):
        f_plus, f_minus = (
            SMALL_NETWORK.log_probabilities(
                parameters + sign * delta, tokens, positions
            ).sum()
            for sign in (1, -1)
        )
        assert SMALL_NETWORK.gradient(
            parameters, tokens, positions
        ) @ delta == pytest.approx((f_minus - f_plus) / 2, rel=1e-4)


def test_predicts_words_from_left_and_right_context(model):
    token_ids, positions = model.vocabulary.encode(
        tokenize(pa.array([phrases("unseen")])), SMALL_NETWORK
    )
    log_probs = SMALL_NETWORK.log_probabilities(model.parameters, token_ids, positions)
    assert log_probs[0::2].mean() > -0.5 and log_probs[1::2].mean() > -0.5


def test_shuffled_text_has_higher_perplexity_and_log_likelihood_sums_over_tokens(
    spark, model
):
    text = phrases("unseen", 20_000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 40_000))
    scored = collect_by_doc_id(
        score_pseudo_likelihood(
            make_documents(spark, ["left1", text, shuffled]).coalesce(1), model
        )
    )
    assert scored[1].pseudo_perplexity < 2 and scored[2].pseudo_perplexity > 40
    log_probs = SMALL_NETWORK.log_probabilities(
        model.parameters,
        *model.vocabulary.encode(tokenize(pa.array([text])), SMALL_NETWORK),
    )
    assert (scored[1].n_tokens, scored[1].log_likelihood) == (
        40_000,
        pytest.approx(log_probs.sum(), rel=1e-4),
    )


@pytest.mark.parametrize(
    "n_held", [0, 193, 1000], ids=["all joined", "some joined", "none joined"]
)
def test_rare_word_is_scored_by_relative_frequency_within_suffix_class(
    spark, monkeypatch, n_held
):
    monkeypatch.setattr(pseudo_likelihood, "HELD_WORDS", n_held)
    common_text = " ".join(f"word{i}" for i in range(192))
    docs = make_documents(
        spark, [*[common_text] * 10, "nation " * 6 + "lemon " * 3 + "baron"]
    )
    trained_model = train_masked_model(
        docs.coalesce(2), SMALL_NETWORK, Training(n_passes=0)
    )
    word_probs = {
        "nation": 0.6,
        "lemon": 0.3,
        "baron": 0.1,
        "xqzzon": 0.05,
        "word7": 1.0,
    }
    texts = [f"word1 {word} word2 {word} lemon" for word in word_probs]
    expected = []
    for text, prob in zip(texts, word_probs.values(), strict=True):
        encoded = trained_model.vocabulary.encode(
            tokenize(pa.array([text])), SMALL_NETWORK
        )
        expected.append(
            SMALL_NETWORK.log_probabilities(trained_model.parameters, *encoded).sum()
            + math.log(prob * prob * 0.3)
        )
    scored = collect_by_doc_id(
        score_pseudo_likelihood(
            make_documents(spark, texts * 2).coalesce(2), trained_model
        )
    )
    assert [scored[doc_id].log_likelihood for doc_id in range(10)] == pytest.approx(
        expected * 2
    )


def test_default_network_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    docs = read_table(spark, data_dir.replace("sf0.01", "sf0.1"), "documents")

    def compute_held_out_log_likelihood(training):
        trained_model = train_masked_model(
            docs.filter("doc_id >= 500"), training=training
        )
        return (
            score_pseudo_likelihood(docs.filter("doc_id < 500"), trained_model)
            .groupBy()
            .sum("log_likelihood")
            .first()[0]
        )

    assert compute_held_out_log_likelihood(
        Training()
    ) > 0.9 * compute_held_out_log_likelihood(Training(n_passes=0))


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = score_pseudo_likelihood(
        docs, train_masked_model(docs, SMALL_NETWORK)
    ).collect()
    assert [row.n_tokens for row in rows] == [
        0,
        0,
        0,
        2,
        1,
        4,
        60_000,
        1,
        120,
        120,
        120,
    ]
    assert [row[-2:] for row in rows[:3]] == [(0, None)] * 3
    assert all(-math.inf < row.log_likelihood < 0 for row in rows[3:])


def test_model_trained_on_empty_corpus_predicts_uniform_distribution(spark):
    untrained_model = train_masked_model(make_documents(spark, []), SMALL_NETWORK)
    assert score_pseudo_likelihood(
        make_documents(spark, ["a b"]), untrained_model
    ).first().pseudo_perplexity == pytest.approx(256)
