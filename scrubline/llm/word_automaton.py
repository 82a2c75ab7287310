"""A single Aho-Corasick automaton that finds candidate matches for the word windows of any number of items.

Each word is hashed to one symbol. Every item contributes short word *patterns*, spaced so that each of its windows
contains one. A small alphabet keeps the automaton compact and fast at the cost of some false positives, so a pattern
match only marks the surrounding windows as candidates. These are verified later by looking up their full hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from scrubline.llm.arrays import (
    Words,
    to_bytes_array,
    to_list_array,
    tokenize_normalized,
    hash_strings,
    hash_segments,
    expand_ranges,
)
from scrubline.llm.tasks import Columns

PATTERN_WORDS = 5
SYMBOLS = bytes(range(64, 96)).decode()

ITEM_SCHEMA = "length bigint, windows array<bigint>, patterns array<string>"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def describe_items(texts: pa.Array, window: int) -> Columns:
    """Return each item's window size (``length``), window hashes (``windows``) and ``patterns``."""
    words = tokenize_normalized(texts)
    hashes = _hash_words(words)
    starts = np.cumsum(words.counts) - words.counts
    lengths = np.minimum(words.counts, window)
    window_counts = (words.counts - lengths + 1) * (lengths > 0)
    window_hashes = hash_segments(
        hashes, expand_ranges(starts, window_counts), np.repeat(lengths, window_counts)
    )

    symbols, patterns = _hashes_to_symbols(hashes), []
    for start, n_words, length in zip(
        starts.tolist(), words.counts.tolist(), lengths.tolist()
    ):
        pattern_size = min(length, PATTERN_WORDS)
        offsets = (
            range(start, start + n_words - pattern_size + 1, length - pattern_size + 1)
            if pattern_size
            else ()
        )
        patterns.append([symbols[offset : offset + pattern_size] for offset in offsets])
    return lengths, to_list_array(window_hashes.view(np.int64), window_counts), patterns


class WordAutomaton:
    """An automaton of ``patterns`` over the first ``alphabet_size`` symbols, for windows of the given ``lengths``."""

    def __init__(
        self, patterns: Iterable[str], alphabet_size: int, lengths: Sequence[int]
    ) -> None:
        self._symbols = alphabet_size
        self._lengths = lengths
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for pattern in patterns:
            self._automaton.add_word(pattern)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Table]:
        """Return per-text word counts and the candidate windows (``row``, ``first`` word, ``length`` and ``hash``)."""
        words = tokenize_normalized(texts)
        hashes = _hash_words(words)
        ends = np.cumsum(words.counts)
        match_iter = (
            self._automaton.iter(_hashes_to_symbols(hashes, self._symbols))
            if len(self._automaton)
            else ()
        )
        matches = np.fromiter(chain.from_iterable(match_iter), np.int64).reshape(-1, 2)

        candidates = [np.zeros((3, 0), np.int64)]
        for length in self._lengths:
            pattern_size = min(length, PATTERN_WORDS)
            pattern_ends = matches[matches[:, 1] == pattern_size, :1] + 1
            starts = np.unique(
                np.maximum(pattern_ends - np.arange(pattern_size, length + 1), 0)
            )
            rows = np.searchsorted(ends, starts, side="right")
            candidates.append(
                np.vstack([rows, starts, np.full_like(rows, length)])[
                    :, starts + length <= ends[rows]
                ]
            )
        rows, starts, lengths = np.hstack(candidates)
        window_hashes = hash_segments(hashes, starts, lengths).view(np.int64)
        columns = [rows, starts - (ends - words.counts)[rows], lengths, window_hashes]
        return words.counts, pa.table(columns, names=["row", "first", "length", "hash"])


def with_offsets(windows: pa.Table, texts: pa.Array) -> pa.Table:
    """Sort scanned windows by ``row`` and add their ``start`` and ``end`` code point offsets in the original texts."""
    windows = windows.sort_by("row")
    starts = []
    ends = []
    current_row = None
    word_spans = []
    for row, first, length in zip(
        *(windows[name].to_pylist() for name in ("row", "first", "length"))
    ):
        if row != current_row:
            current_row = row
            word_spans = [word.span() for word in _WORD.finditer(texts[row].as_py())]
        starts.append(word_spans[first][0])
        ends.append(word_spans[first + length - 1][1])
    return windows.append_column("start", pa.array(starts, pa.int64())).append_column(
        "end", pa.array(ends, pa.int64())
    )


def _hash_words(words: Words) -> np.ndarray:
    return hash_strings(to_bytes_array(words.vocabulary))[words.codes]


def _hashes_to_symbols(hashes: np.ndarray, alphabet_size: int = len(SYMBOLS)) -> str:
    return (
        (hashes.astype(np.uint8) % alphabet_size + ord(SYMBOLS[0])).tobytes().decode()
    )
