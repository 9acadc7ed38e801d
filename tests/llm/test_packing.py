"""Tests for tokenization and sequence packing against the reference tokenizer and naive bin packing."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarelens.llm import jobs
from rarelens.llm.packing import assemble_sequences, pack_pieces
from rarelens.llm.packing_plan import best_fit_decreasing, linear_groups, plan_packing
from rarelens.llm.text_encoding import CACHE_BYTES, make_encoder
from rarelens.llm.token_pieces import tokenize_pieces, resolve_tokenizer_path
from tests.helpers import read_table_rows
from tests.llm.texts import make_edge_case_documents

FRAGMENTS = [
    *"aZéÉßΣİ日1.,!'<| \n\t\x1c\x85\N{COMBINING TILDE}",
    *"'s the QUE Ёж <|endoftext|> <|ENDOFTEXT|>".split(),
]


def n_sequences(runs):
    return sum(run.n_sequences for run in runs)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield row["doc_id"], piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def assert_gapless(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def assert_matches_tokenizer(encode, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = encode(pa.array(["skipped", *texts])[1:])
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected


@pytest.mark.parametrize("memory", [CACHE_BYTES, 2000])
@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, memory):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encode = make_encoder(tokenizer, memory)
    for n_texts in (0, 1, 1, 20, 20, 10_000, 10_000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(n_texts)
        ]
        assert_matches_tokenizer(encode, tokenizer, texts)


def test_encoder_matches_tokenizer_for_unicode_at_any_word_position():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    texts = [
        f"{char} a{char} {char}a a{char}a a{char}. a.{char}"
        for char in map(chr, range(0x3100))
    ]
    assert_matches_tokenizer(make_encoder(tokenizer), tokenizer, texts)


@pytest.mark.parametrize("added", ["orla", "@@", "<extra_0>"])
def test_added_tokens_are_matched_within_words(added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    tokenizer.add_tokens([added])
    assert_matches_tokenizer(
        make_encoder(tokenizer), tokenizer, [f"b{added} {added}, x{added}y"]
    )


def test_linear_groups_have_equal_size_and_round_lengths_up():
    groups = linear_groups({9: 1, 8: 4, 6: 3, 5: 1}, 3)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (6, 1)],
        6: [(6, 2), (5, 1)],
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**11) | st.integers(1, 9)),
    st.integers(1, 30),
)
def test_plan_assigns_every_piece_once_within_capacity(counts, n_groups):
    assigned_counts = Counter()
    for run in plan_packing(counts, 100, n_groups):
        assert (
            0
            <= run.room
            == 100 - sum(length * count for length, count in run.contents)
            < 100
        )
        for length, count in run.contents:
            assigned_counts[length] += count * run.n_sequences
    assert assigned_counts == counts


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_decreasing_matches_naive_implementation(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [20] * all(space < length for space in free_space)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    assert [
        run.room
        for run in best_fit_decreasing([], Counter(lengths), 20)
        for _ in range(run.n_sequences)
    ] == sorted(free_space)


def test_plan_finds_optimum_where_best_fit_does_not():
    counts = {40: 6000, 30: 12_000}
    assert (
        n_sequences(plan_packing(counts, 100, 3)),
        n_sequences(best_fit_decreasing([], counts, 100)),
    ) == (6000, 7000)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {
        n: int(1e11 / n * math.exp(-(math.log(n / 600) ** 2) / 2)) + 1
        for n in range(1, 4097)
    }
    runs = plan_packing(counts, 4096)
    assert sum(len(run.contents) for run in runs) < 100_000
    assert (
        n_sequences(runs)
        < 1.005 * sum(length * n for length, n in counts.items()) / 4096
    )


def test_packing_is_within_one_percent_of_lower_bound_on_sample_data(spark, data_dir):
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        expected_pieces(read_table_rows(data_dir, "documents"), 4096)
    )
    sequence_lengths = assert_gapless(packed_rows, 4096)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 4096)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs = make_edge_case_documents(spark)
    pieces = tokenize_pieces(docs, resolve_tokenizer_path(jobs.TOKENIZER), 128)
    packed_df = pack_pieces(
        pieces.withColumns(
            dict.fromkeys(["rank", "offset", "times", "row"], F.lit("extra"))
        ),
        128,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert_gapless(rows, 128)
    actual = [
        (
            *row[:4],
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(expected_pieces(docs.collect(), 128))


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)
