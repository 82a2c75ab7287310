"""Vectorized tokenization, hashing and ragged-array helpers for batches of texts, backed by flat arrays."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
WORD_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``counts`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
        )
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(word_lists.offsets.to_numpy()).astype(np.int64),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with the vocabulary, over the words of each text."""
        return sum_segments(values[self.codes], self.counts)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``window_size`` words, and the n-gram count per text.

        A text with fewer words yields a single n-gram, or none if it has no words.
        """
        padded_lengths = self.counts + window_size - 1
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        padded_hashes[expand_ranges(starts, self.counts)] = hash_strings(
            to_bytes_array(self.vocabulary)
        )[self.codes]
        window_counts = np.maximum(self.counts - window_size + 1, self.counts > 0)
        return (
            hash_windows(padded_hashes, window_size)[
                expand_ranges(starts, window_counts)
            ],
            window_counts,
        )


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python bytes objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of their boundaries."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Split ``values`` into consecutive Arrow lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)], values)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize texts after lowercasing ASCII letters and replacing ASCII punctuation with spaces."""
    data, offsets = flatten_strings(texts)
    return Words.of(
        unflatten_strings(
            data.tobytes().translate(WORD_NORMALIZATION_TABLE), offsets
        ).view(pa.large_string())
    )


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return combined


def hash_segments(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the same hash as :func:`hash_windows` for only the segments given by ``starts`` and ``lengths``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        extended = combined * _GOLDEN_RATIO + hashes.take(starts + offset, mode="clip")
        combined = np.where(offset < lengths, extended, combined)
    return combined


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bijection to unsigned 64-bit integers (Steele et al., 2014)."""
    values = values + _GOLDEN_RATIO
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. An empty segment sums to 0."""
    sums = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[lengths > 0])
    result = np.zeros(len(lengths), sums.dtype)
    result[lengths > 0] = sums
    return result


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
