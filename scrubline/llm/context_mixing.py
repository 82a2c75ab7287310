"""NumPy kernels for a byte-level logistic context-mixing model (Mahoney, 2005).

Each byte is predicted bit by bit. For each context order, a *predictor* hashes the preceding bytes into a table that
stores the log-odds of the next bit. The *mixer* computes their weighted sum, using the weight set selected by a *gate*:
the bit position and the number of predictors that matched their context. An adaptive probability map (APM) then
calibrates the sum, conditioned on its value and the bits read so far. The mixer and APM are trained online, and each
bit is predicted before it is used for an update.

Tables are indexed by nibble, so one lookup covers four bits. Array axes are (predictor, nibble, bit).
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scrubline.llm.arrays import (
    to_bytes_array,
    find_equal_runs,
    expand_ranges,
    sum_segments,
)

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as left padding for the context.
_END = b"\xff"
_HISTORY = 7

# The multiplier is odd, so distinct contexts never collide in the 64-bit hash.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_AT_ONCE = 1 << 14

_STEPS_PER_LOGIT = 10
_MAX_LOGIT = 12
_MAP_BUCKETS = 4 * _MAX_LOGIT + 1

# Segment length in bytes. During scoring, the mixer resets to the trained weights at the start of each segment.
STRETCH = 1024
READING_RATE = 0.002
_STRETCHES_AT_ONCE = 1500

# For each nibble, the binary tree nodes along its four-bit path.
_SHIFTS = np.arange(3, -1, -1)
_NODES = (np.arange(16, 32)[:, None] >> (_SHIFTS + 1)) - 1
# A *prefix* is a 1 followed by a byte's bits up to the end of one of its nibbles. For each bit of that nibble, these
# tables give its value as +1 or -1 and the midpoint of the APM row selected by the preceding bits.
_SIGNS = (2 * ((np.arange(512)[:, None] >> _SHIFTS) & 1) - 1).astype(np.float32)
_MAP_ROWS = (
    (np.arange(512)[:, None] >> (_SHIFTS + 1)) * _MAP_BUCKETS + _MAP_BUCKETS / 2
).astype(np.float32)
MAP_SIZE = 256 * _MAP_BUCKETS


@dataclass(frozen=True)
class ContextConfig:
    """Context orders and broadcast table size for a model.

    Attributes:
        orders: the context length of each predictor, in bytes.
        slot_bits: up to ``2 ** slot_bits`` frequent contexts are broadcast, at 23 bytes each serialized and about 90 in
            memory. The rest are fetched with a join, so this setting affects performance but not results.
    """

    orders: tuple[int, ...] = (1, 2, 3, 5)
    slot_bits: int = 20

    def __post_init__(self) -> None:
        if (
            not self.orders
            or not 0 <= min(self.orders) <= max(self.orders) <= MAX_ORDER
        ):
            raise ValueError(f"Context orders lie between 0 and {MAX_ORDER}")

    @property
    def weight_shape(self) -> tuple[int, int, int]:
        """Shape of the mixer weights: (gates, predictors, bits per nibble)."""
        return 2 * (len(self.orders) + 1), len(self.orders), 4

    @property
    def gram_mask(self) -> int:
        """Bit mask that selects an n-gram's last byte and the longest context before it."""
        return 256 ** (max(self.orders) + 1) - 1

    def finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping n-grams to last-byte context keys, whose low four bits encode order and nibble."""
        masks = np.array(
            [
                [[256 ** (order + 1) - cutoff] for cutoff in (256, 16)]
                for order in self.orders
            ],
            np.uint64,
        )
        tags = np.array(
            [[[2 * order], [2 * order + 1]] for order in self.orders], np.uint64
        )
        return lambda grams: ((grams & masks) | tags).view(np.int64)

    def longest(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's longest context, which contains all of its other contexts."""
        return (grams.view(np.int64) & (self.gram_mask - 15)) | (
            2 * max(self.orders) + 1
        )


def extract_byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a view of all byte 8-grams as big-endian integers, and the start and count of those ending in each text."""
    encoded = to_bytes_array(texts)
    padded = _END * _HISTORY + (_END * (_HISTORY + 1)).join(encoded) + _END
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    grams = np.ndarray(len(padded) - _HISTORY, ">u8", padded, strides=1)
    return grams, np.cumsum(lengths + _HISTORY) - lengths - _HISTORY, lengths


def split_nibbles(grams: np.ndarray) -> np.ndarray:
    """Return the high and low nibbles of each n-gram's last byte."""
    return (grams.view(np.int64) >> np.array([[4], [0]])) & 15


def compute_node_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each slot's 16 nibble counts to the log-odds of a 1 bit at the 15 tree nodes, quantized to int8."""
    halves = np.concatenate(
        [
            counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
            for depth in range(4)
        ],
        axis=1,
    )
    log_odds = np.log((halves[..., 1] + 0.25) / (halves[..., 0] + 0.25))
    return np.rint(_STEPS_PER_LOGIT * log_odds.clip(-_MAX_LOGIT, _MAX_LOGIT)).astype(
        np.int8
    )


class _ContextHashTable:
    """Hash table with one slot per context, sorted by hash. Slot 0 is the sentinel for missing contexts."""

    def __init__(self, context_keys: np.ndarray, log_odds: np.ndarray) -> None:
        hashes = context_keys.view(np.uint64) * _HASH_FACTOR
        order = np.argsort(hashes)
        order = order[find_equal_runs(hashes[order])[0]]
        hashes = hashes[order]
        log_odds = np.pad(log_odds.take(order, axis=0), ((1, 0), (0, 0)))
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._hashes = np.concatenate(
            [np.zeros(1, np.uint64), hashes, ~np.zeros(1, np.uint64)]
        )
        gaps = np.diff(
            (hashes >> self._shift).view(np.int64), prepend=-1, append=(1 << bits) - 1
        )
        self._firsts = np.repeat(np.arange(1, len(hashes) + 2, dtype=np.uint32), gaps)
        self.known = log_odds.any(axis=1)
        self.paths = log_odds.take(_NODES.ravel(), axis=1).view(np.uint32).ravel()

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's slot, or 0 if missing. The hash's leading bits select where linear probing starts."""
        hashes = contexts.ravel().view(np.uint64) * _HASH_FACTOR
        slots = self._firsts.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        slot_hashes = self._hashes.take(slots)
        pending = np.flatnonzero(slot_hashes < hashes)
        while len(pending):
            slots[pending] = next_slots = slots.take(pending) + 1
            slot_hashes[pending] = probed = self._hashes.take(next_slots)
            pending = pending[probed < hashes.take(pending)]
        slots *= slot_hashes == hashes
        return slots.reshape(contexts.shape)


class Predictors:
    """Lookup table for all predictors, built from full context keys and their :func:`compute_node_log_odds` values."""

    def __init__(
        self, config: ContextConfig, context_keys: np.ndarray, log_odds: np.ndarray
    ) -> None:
        self.gram_mask = config.gram_mask
        self._contexts_of = config.finder()
        self._longest = config.longest
        self._common = _ContextHashTable(context_keys, log_odds)
        self._rare: _ContextHashTable | None = None
        self._first_gates = np.array([[0], [len(config.orders) + 1]])

    def with_rare(self, context_keys: np.ndarray, log_odds: np.ndarray) -> Predictors:
        """Return a copy that shares this table and adds the given rare contexts, which may contain duplicates."""
        extended = copy.copy(self)
        extended._rare = _ContextHashTable(context_keys, log_odds)
        return extended

    def missing(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram index and key of each context missing from the frequent-context table.

        Assumes the table holds every context above some frequency. A context is never more frequent than one it
        contains, so n-grams whose longest context is present can be skipped.
        """
        gram_indices, missing_contexts = [], []
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            chunk = grams[start : start + _GRAMS_AT_ONCE].astype(np.uint64)
            rare_indices = np.flatnonzero(self._common.find(self._longest(chunk)) == 0)
            contexts = self._contexts_of(chunk[rare_indices])
            misses = np.nonzero(self._common.find(contexts) == 0)
            gram_indices.append(start + rare_indices[misses[-1]])
            missing_contexts.append(contexts[misses])
        return np.concatenate(gram_indices), np.concatenate(missing_contexts)

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return the packed :class:`MixerInputs` for both nibbles of each n-gram's last byte."""
        contexts = self._contexts_of(grams)
        nibbles = split_nibbles(grams)
        slots = self._common.find(contexts)
        known = self._common.known.take(slots)
        paths = self._common.paths.take((slots << 4) | nibbles)
        if self._rare is not None:
            misses = np.flatnonzero(slots == 0)
            slots = self._rare.find(contexts.take(misses))
            known.put(misses, self._rare.known.take(slots))
            paths.put(
                misses,
                self._rare.paths.take((slots << 4) | nibbles.take(misses, mode="wrap")),
            )
        gates = known.sum(axis=0, dtype=np.uint8) + self._first_gates
        prefixes = ((grams.view(np.int64) & 255) | 256) >> np.array([[4], [0]])
        fields = np.concatenate(
            [paths, [gates, prefixes]], dtype=np.uint32, casting="unsafe"
        )
        return fields.transpose(2, 0, 1).copy().view(np.uint64)[..., 0]


class MixerInputs(NamedTuple):
    """Inputs for a batch of nibbles: log-odds per predictor and bit (0 for a missing context), gates and prefixes."""

    odds: np.ndarray
    gates: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> MixerInputs:
        """Unpack the output of :meth:`Predictors.look_up`, which has two nibbles per row."""
        fields = packed.T.copy().view(np.int32)
        log_odds = fields[:-2].view(np.int8).astype(np.float32)
        log_odds *= 1 / _STEPS_PER_LOGIT
        return cls(
            log_odds.reshape(len(log_odds), -1, 4),
            fields[-2],
            fields[-1].astype(np.intp),
        )

    def predict(
        self, weights: np.ndarray, apm_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each observed bit's predicted probability, its residual ``bit - P(1)`` and the APM cell used."""
        logits = np.einsum("pnb,pnb->nb", weights, self.odds).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )
        cells = (_MAP_ROWS.take(self.prefixes, axis=0) + logits + logits).astype(
            np.intp
        )
        signs = _SIGNS.take(self.prefixes, axis=0)
        correct_odds = np.exp((logits + apm_table.take(cells)) * signs)
        error_prob = 1 / (1 + correct_odds)
        return correct_odds * error_prob, error_prob * signs, cells


def compute_code_lengths(
    texts: pa.Array, predictors: Predictors, weights: np.ndarray, apm_table: np.ndarray
) -> np.ndarray:
    """Return the code length of each text in bits, including its end-of-text marker."""
    grams, text_starts, lengths = extract_byte_grams(texts)
    segment_counts = -(-lengths // STRETCH)
    offsets = STRETCH * expand_ranges(np.zeros_like(segment_counts), segment_counts)
    starts = np.repeat(text_starts, segment_counts) + offsets
    sizes = np.minimum(np.repeat(lengths, segment_counts) - offsets, STRETCH)
    bits = np.empty(len(sizes))
    for indices in np.array_split(
        np.argsort(-sizes), -(-len(sizes) // _STRETCHES_AT_ONCE)
    ):
        bits[indices] = _score_segments(
            grams, starts[indices], sizes[indices], predictors, weights, apm_table
        )
    return sum_segments(bits, segment_counts)


def _score_segments(
    grams: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    predictors: Predictors,
    weights: np.ndarray,
    apm_table: np.ndarray,
) -> np.ndarray:
    """Return the code length of each segment in bits. Segments must be sorted longest first.

    Segments are scored in lockstep, one byte per step. To keep them independent, each has its own copy of the weights,
    updated by a gradient step after every byte. The predictors are fixed, so each distinct n-gram is looked up once.
    """
    n_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    step_grams = np.concatenate(
        [grams[starts[:count] + step] for step, count in enumerate(n_active)],
        dtype=np.uint64,
    )
    encoded = pa.array(step_grams & predictors.gram_mask).dictionary_encode()
    packed = np.concatenate(
        [
            predictors.look_up(chunk)
            for chunk in np.array_split(encoded.dictionary.to_numpy(), 32)
        ]
    )

    segment_weights = _PerSegmentWeights(weights, 2 * len(starts))
    bits = np.zeros((2 * len(starts), 4), np.float32)
    for codes in np.split(encoded.indices.to_numpy(), np.cumsum(n_active)[:-1]):
        inputs = MixerInputs.unpack(packed.take(codes, axis=0))
        active_weights = segment_weights.select(inputs.gates)
        probabilities, errors, _ = inputs.predict(active_weights, apm_table)
        bits[: len(errors)] -= np.log2(probabilities)
        active_weights += np.multiply(
            inputs.odds, errors * READING_RATE, out=inputs.odds
        )
    return bits.reshape(len(starts), -1).sum(axis=1, dtype=np.float64)


class _PerSegmentWeights:
    """A copy of all weight sets for each stream, that is, the high or low nibbles of one segment.

    A stream's active set is swapped only when its gate changes.
    """

    def __init__(self, weights: np.ndarray, n_streams: int) -> None:
        # View a nibble's four weights as one 16-byte element so they are copied together.
        self._stored = np.repeat(
            weights.astype(np.float32, order="C").view(np.complex128), n_streams
        )
        self._current = self._stored[: weights.shape[1] * n_streams].copy()
        self._rows = n_streams * np.arange(weights.shape[1])[:, None]
        self._gates = np.zeros(n_streams, np.int32)

    def select(self, gates: np.ndarray) -> np.ndarray:
        """Return a writable view of the weights selected by ``gates`` for the first ``len(gates)`` streams."""
        changed = np.flatnonzero(gates != self._gates[: len(gates)])
        indices = self._rows + changed
        self._stored.put(
            indices + self._gates[changed] * len(self._current),
            self._current.take(indices),
        )
        self._gates[changed] = gates[changed]
        self._current.put(
            indices,
            self._stored.take(indices + self._gates[changed] * len(self._current)),
        )
        return self._current.view(np.float32).reshape(len(self._rows), -1, 4)[
            :, : len(gates)
        ]


class MixerLearner:
    """Online trainer for the mixer and APM. Uses Newton steps to handle the strongly correlated predictors.

    Each update is the gradient divided by the accumulated curvature (Hessian). The curvature also measures the
    precision of a learner's estimates, so multiple learners are merged with a curvature-weighted average.
    """

    _PRIOR = 20.0
    _MAX_STEP = 0.1

    def __init__(self, config: ContextConfig) -> None:
        n_gates, n_predictors, n_bits = config.weight_shape
        self._weights = np.full((n_gates * n_bits, n_predictors), 1 / n_predictors)
        self._curvature = np.tile(
            self._PRIOR * np.eye(n_predictors), (n_gates * n_bits, 1, 1)
        )
        self._refinements = np.zeros(MAP_SIZE)
        self._map_curvature = np.full(MAP_SIZE, self._PRIOR)

    def learn(
        self, grams: np.ndarray, counts: np.ndarray, predictors: Predictors
    ) -> None:
        """Predict the last byte of each n-gram, then update the parameters using ``counts`` as sample weights."""
        inputs = MixerInputs.unpack(predictors.look_up(grams))
        log_odds = inputs.odds
        set_ids = inputs.gates[:, None] * 4 + np.arange(4)
        counts = np.repeat(counts, 2)[:, None]
        probabilities, errors, cells = inputs.predict(
            self._weights.T[:, set_ids], self._refinements
        )
        logit_grads = errors * counts
        hessians = probabilities * (1 - probabilities) * counts

        def sum_by_set(values: np.ndarray) -> np.ndarray:
            return np.bincount(set_ids.ravel(), values.ravel(), len(self._weights))

        self._curvature += np.transpose(
            [
                [sum_by_set(scaled * x) for x in log_odds]
                for scaled in hessians * log_odds
            ]
        )
        gradient = np.transpose([sum_by_set(logit_grads * x) for x in log_odds])
        self._weights += _solve(self._curvature, gradient).clip(
            -self._MAX_STEP, self._MAX_STEP
        )
        self._map_curvature += np.bincount(cells.ravel(), hessians.ravel(), MAP_SIZE)
        step = (
            np.bincount(cells.ravel(), logit_grads.ravel(), MAP_SIZE)
            / self._map_curvature
        )
        self._refinements += step.clip(-self._MAX_STEP, self._MAX_STEP)

    def summary(self) -> np.ndarray:
        """Flatten the curvatures and weighted parameters into one vector. Sum these vectors to merge learners."""
        weighted = np.einsum("spq,sq->sp", self._curvature, self._weights)
        parts = [
            self._curvature,
            weighted,
            self._map_curvature,
            self._map_curvature * self._refinements,
        ]
        return np.concatenate([part.ravel() for part in parts])

    def parameters(self, summary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Recover the merged mixer weights and APM table from a sum of :meth:`summary` vectors."""
        ends = np.cumsum([self._curvature.size, self._weights.size, MAP_SIZE])
        curvature, weighted, apm_curvature, apm_sums = np.split(summary, ends)
        weights = _solve(
            curvature.reshape(self._curvature.shape),
            weighted.reshape(self._weights.shape),
        )
        return weights.reshape(-1, 4, weights.shape[1]).swapaxes(1, 2), (
            apm_sums / apm_curvature
        ).astype(np.float32)


def _solve(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, vectors[..., None])[..., 0]
