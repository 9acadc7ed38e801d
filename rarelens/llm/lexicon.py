"""Match words and phrases in obfuscated text using an Aho-Corasick automaton."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

import ahocorasick

# Cyrillic, Greek and other homoglyphs, paired with their Latin equivalents.
HOMOGLYPHS = (
    ("АВЕКМНОРСТУХІЈЅ", "abekmhopctyxijs"),
    ("авекмнорстухіјѕԁԛԝһӏ", "abekmhopctyxijsdqwhl"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx"),
    ("αβεικνορτυχω", "abeikvoptuxw"),
    ("ıİɡɑɩ", "iigai"),
)
# Leetspeak digits and symbols, paired with the letters they replace.
LEET_SUBSTITUTIONS = ("0134578@$!", "oieastbasi")
# The soft hyphen, the zero-width spaces and joiners, and the byte order mark.
INVISIBLE_CHARS = "".join(map(chr, (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))

_TO_LATIN = str.maketrans(
    *("".join(chars) for chars in zip(*HOMOGLYPHS, strict=True)), INVISIBLE_CHARS
)
_TO_LETTERS = str.maketrans(*LEET_SUBSTITUTIONS)
_HOMOGLYPH = re.compile("[" + "".join(map(chr, _TO_LATIN)) + "]")
_LEET_HINT = re.compile(r"[0-9@$!](?:(?<=[0-9])|\w)")
_WORD = re.compile(r"[^\W_]+")
# Symbols count as letters only inside a word, except for a leading dollar sign.
_OBFUSCATED_WORD = re.compile(r"\$?[^\W_]++(?:[@$!]{1,2}[^\W_]++)*+")


def fold(text: str) -> list[str]:
    """Tokenize text into lowercase words, normalizing homoglyphs and leetspeak to Latin letters.

    Accents are preserved because they distinguish words. Standalone numbers are left unchanged.
    """
    text = unicodedata.normalize("NFKC", text)
    if not text.isascii() and _HOMOGLYPH.search(text):
        text = text.translate(_TO_LATIN)
    text = text.lower()
    if not _LEET_HINT.search(text):
        return _WORD.findall(text)
    words = _OBFUSCATED_WORD.findall(text)
    return [
        word if word.isalpha() or word.isdigit() else word.translate(_TO_LETTERS)
        for word in words
    ]


class TermMatcher:
    """Matches all terms in a single pass over text normalized by `fold`.

    A term is a word or phrase matched on word boundaries; a trailing ``*`` makes its last word a prefix match.
    Matches fully covered by exception matches are ignored. Terms that contain no words never match.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()) -> None:
        patterns = [
            (_term_pattern(term), term_idx)
            for term_idx, term in enumerate(terms)
            if fold(term)
        ]
        patterns += [
            (_term_pattern(phrase), None) for phrase in exceptions if fold(phrase)
        ]
        # The digit 1 normalizes to "i" but is also used in place of "l".
        variants = [
            (pattern.replace("l", "i"), term_idx) for pattern, term_idx in patterns
        ]
        self._automaton = ahocorasick.Automaton()
        for pattern, term_idx in variants + patterns:
            self._automaton.add_word(pattern, (term_idx, len(pattern)))
        self._automaton.make_automaton()

    def find(self, words: Sequence[str]) -> list[int]:
        """Return the term index of each match."""
        if len(self._automaton) == 0:
            return []
        text = f" {' '.join(words)} "
        matches = [
            (term_idx, end + 1 - length, end + 1)
            for end, (term_idx, length) in self._automaton.iter(text)
        ]
        exception_mask = bytearray(len(text))
        for term_idx, start, end in matches:
            if term_idx is None:
                exception_mask[start:end] = b"\1" * (end - start)
        return [
            term_idx
            for term_idx, start, end in matches
            if exception_mask.find(0, start, end) >= 0
        ]


def _term_pattern(term: str) -> str:
    return " " + " ".join(fold(term)) + ("" if term.endswith("*") else " ")
