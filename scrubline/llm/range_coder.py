"""Compress blocks of token ids with an adaptive context-mixing model and a range coder.

The model combines three predictors: the frequencies of all ids seen so far (order 0), the majority successor of the
previous id (order 1), and the majority successor of the previous two ids (order 2). Mixing weights are learned
separately for each confidence level, and the mixed distribution drives the coder. The model uses only integer
arithmetic and is reset for every block, so blocks can be decoded independently.

A block is split into *lanes* that advance in lockstep, one id per step. Lanes share the model but each has its own
range coder, so one vectorized operation processes thousands of ids. Block layout (all little-endian):

    header    magic, id count, lane count, table size in bytes, CRC-32 of the ids as 32-bit integers
    tables    deflated 32-bit integers: the digit count per lane, then the delta-encoded distinct ids
    digits    the encoded output of each lane in order, as 24-bit digits
    checksum  CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"SRC1"
MAX_DISTINCT_IDS = 1 << 20

_HEADER_FORMAT = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_LANES = 4096
_MIN_LANE_IDS = 256

# Probabilities have the same precision as digits, so one id never costs more than one digit. The range stays between
# 2**28 and 2**52, where double-precision division is exact after truncation.
_DIGIT_BITS = 24
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_INITIAL_RANGE = 1 << (2 * _DIGIT_BITS)
_MIN_RANGE = 1 << 28

_PAIR_SLOT_BITS = 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REFRESH_STEPS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails its magic number or checksum validation."""


def encode_block(token_ids: np.ndarray) -> bytes:
    """Encode token ids as a self-contained compressed block."""
    token_ids = np.ascontiguousarray(token_ids, "<u4")
    is_present = np.bincount(token_ids, minlength=1) > 0
    alphabet = np.flatnonzero(is_present)
    if len(alphabet) >= MAX_DISTINCT_IDS:
        raise ValueError(f"A block holds fewer than {MAX_DISTINCT_IDS} distinct ids")
    num_lanes = min(max(len(token_ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    symbols = np.zeros(-(-len(token_ids) // num_lanes) * num_lanes, np.int32)
    symbols[: len(token_ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[token_ids]
    digits, lengths = _encode_lanes(
        symbols.reshape(num_lanes, -1).T.copy(), _MixtureModel(len(alphabet), num_lanes)
    )
    tables = zlib.compress(
        np.append(lengths, np.diff(alphabet, prepend=0)).astype("<u4").tobytes()
    )
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        len(token_ids),
        num_lanes,
        len(tables),
        zlib.crc32(token_ids),
    )
    block = (
        header
        + tables
        + digits.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    )
    return block + struct.pack("<I", zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, verifying the checksums of both the encoded bytes and the decoded ids."""
    body = memoryview(block)[:-4]
    checksum = block[-4:]
    if not block.startswith(MAGIC) or checksum != struct.pack("<I", zlib.crc32(body)):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    _, num_ids, num_lanes, table_bytes, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    tables = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES:][:table_bytes]), "<u4"
    ).astype(np.int64)
    lengths = tables[:num_lanes]
    alphabet = np.cumsum(tables[num_lanes:]).astype("<u4")
    # Each lane reads one digit past its end. That value is irrelevant, so the last lane can read into the checksum.
    digits = (
        np.ndarray(
            lengths.sum() + 1, "<u4", block, _HEADER_BYTES + table_bytes, strides=3
        )
        & _DIGIT_MASK
    )
    symbols = _decode_lanes(
        digits,
        lengths,
        -(-num_ids // num_lanes),
        _MixtureModel(len(alphabet), num_lanes),
    )
    token_ids = alphabet[symbols.T.ravel()[:num_ids]]
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return token_ids


def _encode_lanes(
    symbols_by_step: np.ndarray, model: _MixtureModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded digits of all lanes and the digit count per lane. Carry propagation is deferred to the end."""
    num_lanes = symbols_by_step.shape[1]
    digits = np.zeros((len(symbols_by_step) + 2, num_lanes), np.int64)
    flat_digits = digits.reshape(-1)
    write_pos = np.arange(num_lanes) + num_lanes
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _INITIAL_RANGE)
    for symbols in symbols_by_step:
        model.predict()
        cumulative_mass, mass = model.observe(symbols)
        unit = width >> _DIGIT_BITS
        low += unit * cumulative_mass
        width = unit * mass
        flat_digits[write_pos] = low
        needs_renorm = (width < _MIN_RANGE).astype(np.int64)
        low *= 1 - needs_renorm
        write_pos += needs_renorm * num_lanes
        width <<= needs_renorm * _DIGIT_BITS
    # Round up so the code stays within the final range regardless of its last digit, which can then be omitted.
    flat_digits[write_pos] += _DIGIT_MASK
    lengths = write_pos // num_lanes
    for row in range(lengths.max(), 0, -1):
        digits[row - 1] += digits[row] >> _DIGIT_BITS
    lane_digits = digits[: lengths.max()].T
    return (
        lane_digits[np.arange(lane_digits.shape[1]) < lengths[:, None]] & _DIGIT_MASK,
        lengths,
    )


def _decode_lanes(
    digits: np.ndarray, lengths: np.ndarray, num_steps: int, model: _MixtureModel
) -> np.ndarray:
    symbols_by_step = np.empty((num_steps, len(lengths)), np.int32)
    read_pos = np.cumsum(lengths) - lengths + 1
    code = (digits[read_pos - 1].astype(np.int64) << _DIGIT_BITS) | digits[read_pos]
    width = np.full(len(lengths), _INITIAL_RANGE)
    for step in range(num_steps):
        model.predict()
        unit = width >> _DIGIT_BITS
        symbols_by_step[step] = symbols = model.symbols_at(
            (code / unit).astype(np.int32)
        )
        cumulative_mass, mass = model.observe(symbols)
        code -= unit * cumulative_mass
        width = unit * mass
        needs_renorm = (width < _MIN_RANGE).astype(np.int64)
        shift = needs_renorm * _DIGIT_BITS
        read_pos += needs_renorm
        code = (code << shift) | (needs_renorm * digits.take(read_pos))
        width <<= shift
    return symbols_by_step


class _MixtureModel:
    """Mixture model for the next symbol in each lane. The encoder and decoder alternate ``predict`` and ``observe``.

    Out of a total probability mass of 2**24, the order-1 and order-2 predictions receive ``_masses``, and every
    symbol receives ``_scale`` times its order-0 frequency.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._size = max(alphabet_size, 1)
        self._frequency_bits = max(self._size.bit_length() + 2, 16)
        self._counts = np.ones(self._size, np.int64)
        # Each context stores its prediction followed by 3 confidence bits. Order 1 is indexed directly, order 2 by hash.
        self._table = np.zeros(self._size + (1 << _PAIR_SLOT_BITS), np.int32)
        self._slots = np.repeat([[0], [self._size]], num_lanes, axis=1)
        # Outcome counts per gate: neither prediction correct, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((2 << (2 * _CONFIDENCE_BITS), 4), np.int64)
        # Baseline per gate, sampled at each refresh: the summed order-0 frequency of each prediction, and the lane count.
        self._by_chance = np.zeros((3, len(self._outcomes)), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the predictions and the mixing weights for their gate (confidence levels and agreement)."""
        entries = self._table.take(self._slots)
        self._guesses, self._confidence = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        agree = self._guesses[0] == self._guesses[1]
        self._gates = (
            (((self._confidence[0] << _CONFIDENCE_BITS) | self._confidence[1]) << 1)
            | agree
        ).astype(np.intp)
        weights = self._weights.take(self._gates, axis=1)
        self._scale = (
            (1 << (_DIGIT_BITS - self._frequency_bits)) - weights[0] - weights[1]
        )
        self._masses = weights << self._frequency_bits

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``.

        Subtracting the prediction masses reduces this to an order-0 lookup.
        """
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(self._size, dtype=np.int32), self._frequencies
            )
        starts = self._scale * self._below.take(self._guesses)
        first_is_lower = self._guesses[0] < self._guesses[1]
        starts[0] += self._masses[1] * ~first_is_lower
        starts[1] += self._masses[0] * first_is_lower
        mass_below = np.minimum(np.maximum(points - starts, 0), self._masses)
        return self._owners.take(
            ((points - mass_below[0] - mass_below[1]) / self._scale).astype(np.intp)
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative mass below each symbol and the symbol's own mass, and update the model."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * hits
        cumulative_mass = (
            self._scale * self._below.take(indices) + mass_below[0] + mass_below[1]
        )
        mass = self._scale * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]

        # Majority vote: increment confidence on a hit, decrement it on a miss, and replace the prediction at zero.
        confidence = np.minimum(self._confidence + hits + hits - 1, _MAX_CONFIDENCE)
        predictions = self._guesses + (symbols - self._guesses) * (confidence < 1)
        self._table.put(
            self._slots, (predictions << _CONFIDENCE_BITS) | np.maximum(confidence, 1)
        )
        pair_hashes = self._slots[0] * 0x9E3779B1 + indices * 0x85EBCA77
        self._slots[1] = (
            (pair_hashes >> (32 - _PAIR_SLOT_BITS)) & ((1 << _PAIR_SLOT_BITS) - 1)
        ) + self._size
        self._slots[0] = indices

        self._recent.append(
            (indices, (self._gates << 2) | hits[0] | (hits[1].view(np.uint8) << 1))
        )
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or _REFRESH_STEPS % self._steps == 0:
            self._refresh()
        return cumulative_mass, mass

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and the mixing weights."""
        if self._recent:
            symbols, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += 8 * np.bincount(symbols, minlength=self._size)
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent.clear()
            for total, bin_weights in zip(
                self._by_chance, (*self._frequencies.take(self._guesses), None)
            ):
                total += np.bincount(self._gates, bin_weights, len(total)).astype(
                    np.int64
                )
        remaining_mass = (1 << self._frequency_bits) - self._size
        self._frequencies = (
            1 + self._counts * remaining_mass // self._counts.sum()
        ).astype(np.int32)
        self._below = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None
        # Weight each prediction by how much its hit rate exceeds the order-0 baseline.
        hit_counts = np.stack(
            [self._outcomes[:, 1], self._outcomes[:, 2] + self._outcomes[:, 3]]
        )
        hit_rates = (hit_counts << self._frequency_bits) // (
            self._outcomes.sum(axis=1) + 2
        )
        baseline = np.minimum(
            self._by_chance[:2] // np.maximum(self._by_chance[2], 1), hit_rates
        )
        residual = (1 << self._frequency_bits) - baseline.sum(axis=0)
        self._weights = (
            ((hit_rates - baseline) << (_DIGIT_BITS - self._frequency_bits)) // residual
        ).astype(np.int32)
