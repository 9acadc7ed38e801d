"""Tests for lexicon matching and learning. The insults and their obfuscated forms are synthetic test data."""

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rarelens.llm import jobs
from rarelens.llm.lexicon import TermMatcher, fold
from rarelens.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from rarelens.sources.tables import table_path
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents,
    make_labels,
    make_edge_case_documents,
    prose,
    with_typos,
)

LEXICON = Lexicon(
    {"idiot*": 2.0, "trash": 1.0, "shut up": 0.5, "loser": 1.0, "stupid": 1.0}
)
CYRILLIC_O = "\N{CYRILLIC SMALL LETTER O}"
GREEK_IOTA = "\N{GREEK CAPITAL LETTER IOTA}"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!!", ["idiot*"]),
        (
            f"1d10t {GREEK_IOTA}di{CYRILLIC_O}t id!ot id\N{ZERO WIDTH SPACE}iot ｉｄｉｏｔ",
            ["idiot*"] * 5,
        ),
        ("tr@sh$$$ $tupid 1o53r", ["trash", "stupid", "loser"]),
        ("Shut,\n up", ["shut up"]),
        ("closer, trashy, 7 4 5", []),
        ("an idiot-proof trash can", []),
        ("trash can trash", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    lexicon_terms = list(LEXICON.weights)
    assert [
        lexicon_terms[index]
        for index in TermMatcher(lexicon_terms, LEXICON.exceptions).find(fold(text))
    ] == terms


@given(st.lists(st.sampled_from(["a", "b", "ab", "c"]), max_size=12))
def test_matcher_agrees_with_brute_force_search(words):
    terms = ["a", "a b", "b a b", "b"]
    bigrams = list(zip(words, words[1:], strict=False))
    exception_starts = {
        start for start, bigram in enumerate(bigrams) if bigram == ("b", "c")
    }
    expected = [
        term_index
        for term_index, term in enumerate(map(str.split, terms))
        for start in range(len(words))
        if words[start : start + len(term)] == term
        and not (term == ["b"] and start in exception_starts)
    ]
    assert sorted(TermMatcher(terms, ["b c"]).find(words)) == expected


def test_density_is_length_normalized_and_covers_full_text(spark):
    texts = [prose(0, 98) + " idiot trash", prose(0, 49_798) + " idiot trash"]
    scored = collect_by_doc_id(score_toxicity(make_documents(spark, texts), LEXICON))
    assert [(row.n_matches, row.density) for row in scored.values()] == [
        (2, 3 / 300),
        (2, 3 / 50_000),
    ]
    assert scored[0].score > 0.9 and scored[1].score < 0.1


def test_learned_lexicon_contains_insults_but_not_cooccurring_words(spark):
    insults = ["blixqua", "wyrch", "quolch"]
    toxic_texts = [
        f"{prose(n if n < 40 else 'copied')} {insults[n % 3]} {insults[n // 3 % 3]} {n}"
        for n in range(70)
    ]
    docs = make_documents(spark, [*toxic_texts, *map(prose, range(100, 400))])
    assert set(
        learn_lexicon(docs, make_labels(spark, [1] * 70 + [0] * 300)).weights
    ) == set(insults)


def test_learns_insults_despite_near_duplicates_of_long_toxic_text(spark):
    insults = ["blixqua", "wyrch", "quolch"]
    toxic_texts = [
        f"{prose(n)} {insults[n % 3]} {insults[n // 3 % 3]}" for n in range(60)
    ]
    near_duplicates = [
        with_typos(prose("copied", 5000) + " blixqua" * 40, n, 50) for n in range(150)
    ]
    docs = make_documents(
        spark, [*toxic_texts, *near_duplicates, *map(prose, range(100, 340))]
    )
    lexicon = learn_lexicon(docs, make_labels(spark, [1] * 210 + [0] * 240))
    assert set(insults) <= set(lexicon.weights)
    eval_texts = [
        *map(prose, range(500, 530)),
        *(f"{prose(insult)} {insult} {insult}" for insult in insults),
        near_duplicates[0],
    ]
    assert sorted(
        collect_by_doc_id(drop_toxic(make_documents(spark, eval_texts), lexicon))
    ) == list(range(30))


def test_classifies_held_out_documents(spark, data_dir):
    scored = (
        jobs.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(table_path(data_dir, "labels")))
    )
    assert list(scored.predicted) == list(scored.score >= 0.3)
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.03


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([0, 0, None], 0.25)])
def test_missing_class_falls_back_to_base_rate_and_drops_no_rows(spark, marks, score):
    docs = make_documents(spark, [prose(1), None, "idiot"])
    lexicon = learn_lexicon(docs, make_labels(spark, marks))
    assert [
        row.score for row in score_toxicity(docs, lexicon).collect()
    ] == pytest.approx([score] * 3)
    assert drop_toxic(docs, lexicon).count() == 3


def test_edge_case_rows_are_scored_and_pass_through_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert [row.score < 0.05 for row in score_toxicity(docs, LEXICON).collect()] == [
        True
    ] * 11
    assert drop_toxic(docs, LEXICON).collect() == docs.collect()
