"""Batch-encode texts with a tokenizer, packing each text's token ids as little-endian uint32 bytes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from rarelens.llm.tokens import counts_to_offsets

ID_TYPE = np.dtype("<u4")

# Size limit for cached words and their token ids. Frequent words appear early, so no eviction is needed.
CACHE_BYTES = 16 * 2**20

WORDS_PER_LINE = 128
ENCODE_BATCH_SIZE = 16

# If a tokenizer's word-level and full-text encodings match on this text, they are assumed to match on any text.
PROBE_TEXT = "  The text's  WORDS,\tand\r\n\nlines. End.Start a,b 1,234.5 (x) naïve É. Ёж wait...?' <|endoftext|>, Zyxqwv. "

# Latin and Cyrillic letters that are unchanged by Unicode normalisation and remain letters when lower-cased.
_PLAIN_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øÿ", "Ѐџ")
_PLAIN_LETTERS = "".join(
    chr(code)
    for first, last in _PLAIN_RANGES
    for code in range(ord(first), ord(last) + 1)
)

Encoder = Callable[[pa.Array], pa.Array]


def make_encoder(tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES) -> Encoder:
    """Return a function that encodes non-null texts as packed token ids, without adding special tokens.

    A tokenizer that lower-cases, drops whitespace and uses an end-of-word suffix encodes words independently of their
    context, so each distinct word is encoded only once, which is many times faster. Other tokenizers encode full texts.
    """
    # Spark gives a task one core, whereas the tokenizer would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = partial(_encode_each, tokenizer)
    probe = pa.array([PROBE_TEXT])
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or not all(
        map(_is_bracketed, added_tokens)
    ):
        return text_encoder
    for_letters, for_rest = (
        _with_cache(encode, cache_bytes)
        for encode in (_make_letters_encoder(tokenizer), text_encoder)
    )
    word_encoder = partial(_encode_by_words, for_letters, for_rest)
    return word_encoder if word_encoder(probe) == text_encoder(probe) else text_encoder


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids, counts = _encode_to_ids(tokenizer, texts.to_pylist())
    return _pack_ids(ids, counts_to_offsets(counts))


def _encode_by_words(
    for_letters: Encoder, for_rest: Encoder, texts: pa.Array
) -> pa.Array:
    """Encode whitespace-delimited words. A plain-letter word and its trailing punctuation are encoded separately."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    words = dict_encoded.dictionary
    is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+[[:punct:]]*$")
    letters = pc.utf8_lower(pc.ascii_rtrim(words.filter(is_plain), punctuation))
    letter_ids = pc.replace_with_mask(
        pa.repeat(b"", len(words)), is_plain, for_letters(letters)
    )
    remainder_ids = for_rest(
        pc.if_else(is_plain, pc.utf8_ltrim(words, _PLAIN_LETTERS), words)
    )
    ids = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
        dict_encoded.indices
    )
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


def _make_letters_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return an encoder for plain lower-case words. It skips normalisation, which costs as much as the BPE merges."""
    bpe_tokenizer = Tokenizer(tokenizer.model)
    bpe_tokenizer.pre_tokenizer = Sequence(
        [CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ],
        int,
    )

    def encode(words: pa.Array) -> pa.Array:
        ids, _ = _encode_to_ids(
            bpe_tokenizer,
            map(
                " ".join, batched(words.to_numpy(zero_copy_only=False), WORDS_PER_LINE)
            ),
        )
        end_offsets = np.flatnonzero(np.isin(ids, word_end_ids, kind="table")) + 1
        # A word ending in an out-of-vocabulary letter has no end-of-word token; fall back to encoding each separately.
        return (
            _pack_ids(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else _encode_each(tokenizer, words)
        )

    return encode


def _with_cache(encode: Encoder, max_bytes: int) -> Encoder:
    """Wrap ``encode`` with a cache, so that it only receives distinct strings that are not already cached."""
    cached_strings, cached_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode_with_cache(strings: pa.Array) -> pa.Array:
        nonlocal cached_strings, cached_ids
        # Dictionary encoding orders strings by first appearance, so cache misses come after the cached strings.
        dict_encoded, n_cached = pa.concat_arrays(
            [cached_strings, strings]
        ).dictionary_encode(), len(cached_strings)
        ids = pa.concat_arrays([cached_ids, encode(dict_encoded.dictionary[n_cached:])])
        if dict_encoded.dictionary.nbytes + ids.nbytes <= max_bytes:
            cached_strings, cached_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])

    return encode_with_cache


def _is_bracketed(token: str) -> bool:
    """Check if an added token is a punctuation-prefixed identifier like ``<s>``, which no plain word can contain."""
    return token[0] in punctuation and token.strip(punctuation).isidentifier()


def _encode_to_ids(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, list[int]]:
    """Return the token ids of all texts as one flat array, and the token count of each text."""
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, ENCODE_BATCH_SIZE)
    )
    ids_per_text = [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
    return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE), list(
        map(len, ids_per_text)
    )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
