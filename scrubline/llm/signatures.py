"""Compute shingle sets, b-bit MinHash signatures and multi-index hashing keys for texts.

A signature consists of ``chunks`` integers, each packing ``length`` symbols of ``bits`` bits (Li and König, 2010). If
two signatures differ in at most ``radius`` symbols, then by the pigeonhole principle one of their chunks differs in at
most ``errors`` symbols (Norouzi et al., 2012). A signature has one key for each way of masking that many symbols in a
chunk, so any two signatures within the radius are guaranteed to share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    exists,
    lit,
    sequence,
    when,
    zip_with,
)

from scrubline.llm.arrays import Words, sum_segments, splitmix64
from scrubline.llm.tasks import Columns, apply_text_udf

PARITY_BITS = 1024

# The low bits of a key store its slot: its index among the signature's keys.
SLOT_MASK = (1 << 12) - 1

_SKETCH_SCHEMA = (
    "size bigint, fingerprint binary, signature array<bigint>, parity array<bigint>"
)


@dataclass(frozen=True)
class SignatureLayout:
    """Signature layout: the number of chunks, the symbols per chunk and the mismatches allowed per chunk."""

    chunks: int
    length: int
    errors: int

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        max_symbols: int = 128,
        errors: int = 1,
        max_miss_rate: float = 1e-6,
    ) -> SignatureLayout:
        """Return the most selective layout whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        for length in range(min(15, max_symbols), errors, -1):
            layout = cls(max_symbols // length, length, errors)
            if (
                layout.miss_probability(similarity) <= max_miss_rate
                and layout.chunks * len(layout.masks) <= SLOT_MASK
            ):
                return layout
        raise ValueError(
            f"A similarity of {similarity} needs more than {max_symbols} symbols"
        )

    @property
    def bits(self) -> int:
        """Bits per symbol: the most that still fit in a signed 64-bit chunk, capped at 31."""
        return min(63 // self.length, 31)

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """One bitmask per combination of ``errors`` ignored symbols, selecting the rest of the chunk."""
        position_sets = combinations(range(self.length), self.length - self.errors)
        return [
            sum(((1 << self.bits) - 1) << (pos * self.bits) for pos in positions)
            for positions in position_sets
        ]

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        num_symbols = self.chunks * self.length
        p_mismatch = (1 - similarity) * (1 - 0.5**self.bits)
        distances = range(self.radius + 1, num_symbols + 1)
        return sum(
            math.comb(num_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (num_symbols - k)
            for k in distances
        )

    def sketch(self, text: Column, shingle: int) -> Column:
        """Return a struct column summarizing a text's shingle set.

        The struct contains the set's ``size``, a 128-bit ``fingerprint``, the ``signature``, and a ``parity`` bitmap
        in which each shingle flips one bit.
        """

        def sketch_batch(texts: pa.Array) -> Columns:
            shingles, sizes = compute_shingle_sets(texts, shingle)
            summaries = self._signatures(shingles, sizes), _compute_parity_bits(
                shingles, sizes
            )
            return (
                sizes,
                compute_fingerprints(shingles, sizes),
                *map(_to_list_array, summaries),
            )

        return apply_text_udf(sketch_batch, _SKETCH_SCHEMA, text)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the index keys of each signature, one per chunk and mask."""
        masked = (
            (signatures[:, :, None] & np.array(self.masks))
            .reshape(len(signatures), -1)
            .view(np.uint64)
        )
        slots = np.arange(masked.shape[1], dtype=np.uint64)
        return (
            (splitmix64(masked ^ splitmix64(slots)) & ~np.uint64(SLOT_MASK)) | slots
        ).view(np.int64)

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two signatures, in symbols."""
        high_mask = sum(1 << ((pos + 1) * self.bits - 1) for pos in range(self.length))
        low_mask = (1 << (self.length * self.bits)) - 1 - high_mask

        def add_mismatches(acc: Column, diff: Column) -> Column:
            # Adding all ones to the lower bits of a symbol carries into its top bit unless they are all zero.
            return acc + bit_count(
                (diff.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(diff)
                .bitwiseAND(high_mask)
            )

        return aggregate(
            zip_with(left, right, lambda x, y: x.bitwiseXOR(y)), lit(0), add_mismatches
        )

    def share_earlier_key(self, left: Column, right: Column, slot: Column) -> Column:
        """Return whether two signatures share a key in any slot before ``slot``."""
        masks = lit(self.masks)
        keys_per_chunk = len(self.masks)

        def is_shared(earlier_slot: Column) -> Column:
            chunk = (earlier_slot / keys_per_chunk).cast("int")
            return (
                left[chunk]
                .bitwiseXOR(right[chunk])
                .bitwiseAND(masks[earlier_slot % keys_per_chunk])
                == 0
            )

        return when(slot > 0, exists(sequence(lit(0), slot - 1), is_shared)).otherwise(
            False
        )

    def _signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the packed b-bit MinHash signature of each shingle set.

        Each odd multiplier permutes the shingle hashes. A symbol is the top ``bits`` bits of the rehashed minimum.
        """
        hashes = (shingles >> 32).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = (
            splitmix64(np.arange(self.chunks * self.length, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(sizes), len(multipliers)), np.uint64)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(multipliers):
            min_hashes[sizes > 0, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        symbols = (
            (splitmix64(min_hashes) >> (64 - self.bits))
            .view(np.int64)
            .reshape(len(sizes), self.chunks, self.length)
        )
        return (symbols << (self.bits * np.arange(self.length))).sum(axis=2)


def compute_shingle_sets(
    texts: pa.Array, shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the hash count per text."""
    hashes, counts = Words.of(pc.ascii_lower(texts)).windows(shingle)
    hashes = splitmix64(hashes)
    starts = np.cumsum(counts) - counts
    for text_hashes in np.split(hashes, starts[1:]):
        text_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[starts[counts > 0]] = True
    return hashes[is_first_occurrence], sum_segments(is_first_occurrence, counts)


def compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 128-bit hash of each set produced by :func:`compute_shingle_sets`."""
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
    ]


def _compute_parity_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    bit_indices = np.repeat(np.arange(len(sizes)) * PARITY_BITS, sizes) + (
        shingles.view(np.int64) & (PARITY_BITS - 1)
    )
    words = np.zeros(len(sizes) * PARITY_BITS // 64, np.int64)
    np.bitwise_xor.at(words, bit_indices >> 6, 1 << (bit_indices & 63))
    return words.reshape(len(sizes), -1)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
