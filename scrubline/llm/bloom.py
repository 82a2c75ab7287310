"""Bloom filters built with Spark, and filter cascades that are exact over a known universe (Larisch et al., 2017).

A key is a 128-bit hash stored in two columns, ``high`` and ``low``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or

from scrubline.llm.arrays import splitmix64
from scrubline.llm.tasks import Columns, map_batches, broadcast_with_worker_cache
from scrubline.sources.storage import short_lived_scratch, stage

KEY_SCHEMA = "high bigint, low bigint"

# Cap each filter at 128 MB. A capped filter has a higher false positive rate, but still no false negatives.
MAX_BITS = 1 << 30


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: np.ndarray
    probes: int
    seed: int

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        maybe_present = np.ones(len(high), bool)
        for probe in range(self.probes):
            candidates = np.flatnonzero(maybe_present)
            word_index, bit_mask = self.address(
                high[candidates], low[candidates], probe
            )
            maybe_present[candidates] = (self.words[word_index] & bit_mask) != 0
        return maybe_present

    def address(
        self, high: np.ndarray, low: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given probe."""
        hashes = splitmix64(
            splitmix64(high.view(np.uint64) + np.uint64((self.seed << 8) | probe))
            ^ low.view(np.uint64)
        )
        return (hashes >> 6).view(np.int64) & (len(self.words) - 1), np.uint64(1) << (
            hashes & 63
        )


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int, error: float, seed: int = 0
) -> BloomFilter:
    """Build a Bloom filter from the ``num_keys`` rows of ``keys_df`` with a false positive rate of about ``error``."""
    num_probes = math.ceil(-math.log2(error))
    num_bits = min(
        2 ** math.ceil(num_keys * num_probes / math.log(2)).bit_length(), MAX_BITS
    )
    num_words = max(num_bits // 64, 1)
    num_probes = min(
        num_probes, math.ceil(64 * num_words / max(num_keys, 1) * math.log(2))
    )

    def build_partition_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bloom = BloomFilter(np.zeros(num_words, np.uint64), num_probes, seed)
        for batch in batches:
            for probe in range(num_probes):
                np.bitwise_or.at(
                    bloom.words,
                    *bloom.address(
                        batch["high"].to_numpy(), batch["low"].to_numpy(), probe
                    ),
                )
        nonzero_indices = np.flatnonzero(bloom.words)
        for chunk in np.array_split(
            nonzero_indices, len(nonzero_indices) // 100_000 + 1
        ):
            yield chunk, bloom.words[chunk].view(np.int64)

    merged = (
        map_batches(keys_df, build_partition_filter, "word int, bits bigint")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[merged[0].to_numpy()] = merged[1].to_numpy().view(np.uint64)
    return BloomFilter(words, num_probes, seed)


def build_bloom_cascade(
    members_df: DataFrame, universe_df: DataFrame
) -> list[BloomFilter]:
    """Build a cascade that tells exactly which keys of ``universe_df`` are in ``members_df``; see :func:`in_cascade`.

    The first level holds the members, the second the non-members that pass the first, the third the members that
    pass the second, and so on until no false positives remain. The first level is sized to yield fewer false
    positives than there are members, so the cascade grows linearly with the members and only logarithmically with
    the universe.
    """
    levels: list[BloomFilter] = []
    with short_lived_scratch():
        include_df, exclude_df = stage(members_df.distinct(), "cascade"), universe_df
        while num_keys := include_df.count():
            error = 1 / 16 if levels else num_keys / (2 * num_keys + exclude_df.count())
            levels.append(
                build_bloom_filter(include_df, num_keys, error, seed=len(levels))
            )
            include_df, exclude_df = (
                stage(
                    _apply_bloom_filter(exclude_df, levels[-1]).subtract(include_df),
                    "cascade",
                ),
                include_df,
            )
    return levels


def in_cascade(
    levels: Sequence[BloomFilter], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return a membership mask for keys from the cascade's universe. Members pass an odd number of levels."""
    is_member = np.zeros(len(high), bool)
    candidates = np.arange(len(high))
    for level in levels:
        candidates = candidates[level.contains(high[candidates], low[candidates])]
        is_member[candidates] ^= True
    return is_member


def share(
    spark: SparkSession, filters: Sequence[BloomFilter]
) -> Callable[[], list[BloomFilter]]:
    """Broadcast the filters and return a function that tasks call to retrieve them."""
    return broadcast_with_worker_cache(
        spark,
        lambda payload: [BloomFilter(**fields) for fields in payload],
        [vars(bloom) for bloom in filters],
    )


def _apply_bloom_filter(keys_df: DataFrame, bloom: BloomFilter) -> DataFrame:
    get_filters = share(keys_df.sparkSession, [bloom])

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch.filter(
                get_filters()[0].contains(
                    batch["high"].to_numpy(), batch["low"].to_numpy()
                )
            ).columns

    return map_batches(keys_df, filter_batches, KEY_SCHEMA).distinct()
