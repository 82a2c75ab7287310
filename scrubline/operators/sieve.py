"""Bitmap prefilters that select the few rows relevant to a shuffle, so the rest need not be shuffled.

A condition is first evaluated on keys or hashes alone. The result is then joined back to the full rows as a
bitmap, which takes about one bit per row regardless of row width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from scrubline.operators.joins import fits_broadcast
from scrubline.sources.storage import stage, stage_compressed

# About 50 MB in memory. Tables with more blocks use a shuffle join.
MAX_BROADCAST_BLOCKS = 500_000

_BLOCK_SHIFT = 9
_BLOCK_WORDS = (1 << _BLOCK_SHIFT) // 64

# About one in this many rows has a hash collision with another row.
_HASHES_PER_ROW = 128


class Bitmap:
    """A bitmap of the integer ``number`` values in ``rows``, held as one table row per non-empty 512-bit block.

    The table is materialized and counted, unless the caller knows it is ``bounded`` by ``MAX_BROADCAST_BLOCKS``.
    """

    def __init__(self, rows: DataFrame, number: Column, bounded: bool = False) -> None:
        number = number.cast("bigint")
        numbers_df = rows.select(
            number.alias("number"), _word_index(number).alias("word")
        )
        word_exprs = (
            expr(f"bit_or(IF(word = {n}, shiftleft(1L, int(number & 63)), 0))")
            for n in range(_BLOCK_WORDS)
        )
        by_block = numbers_df.groupBy(
            shiftright("number", _BLOCK_SHIFT).alias("_block")
        )
        blocks_df = by_block.agg(array(*word_exprs).alias("_words"))
        self._blocks = (
            broadcast(blocks_df) if bounded else materialize_block_table(blocks_df)
        )

    def mark(self, rows: DataFrame, number: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``number`` is in the bitmap. Nulls yield false."""
        number = number.cast("bigint")
        bit = getbit(
            get("_words", _word_index(number)), number.bitwiseAND(63).cast("int")
        )
        joined_df = rows.join(
            self._blocks, shiftright(number, _BLOCK_SHIFT) == col("_block"), "left"
        )
        return joined_df.withColumn(name, bit.eqNullSafe(1)).drop("_block", "_words")

    def inside(self, rows: DataFrame, number: Column) -> DataFrame:
        """Return the rows whose ``number`` is in the bitmap."""
        return self.mark(rows, number, "_inside").filter("_inside").drop("_inside")

    def outside(self, rows: DataFrame, number: Column) -> DataFrame:
        """Return the rows whose ``number`` is null or not in the bitmap."""
        return self.mark(rows, number, "_inside").filter("NOT _inside").drop("_inside")


def materialize_block_table(blocks_df: DataFrame) -> DataFrame:
    """Materialize a table with one narrow row per block, and choose a join hint from its actual row count."""
    staged_df = stage(blocks_df, "blocks")
    return staged_df.hint(
        "broadcast" if staged_df.count() <= MAX_BROADCAST_BLOCKS else "merge"
    )


def prefilter_by_join_key(rows: DataFrame, other: DataFrame, key: Column) -> DataFrame:
    """Keep ``rows`` whose ``key`` occurs in ``other`` without shuffling them, at a false positive rate of about 3%.

    ``other`` should be materialized, and the key must have the same type on both sides. The bitmap size is capped, so
    the false positive rate rises beyond eight million keys.
    """
    num_bits = min(32 * other.count() + 1, MAX_BROADCAST_BLOCKS << _BLOCK_SHIFT)
    bit_index = pmod(xxhash64(key), lit(num_bits))
    return Bitmap(other, bit_index, bounded=True).inside(rows, bit_index)


def find_duplicate_candidates(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a superset of the rows duplicated on ``fields`` (null-safe). Small tables are returned unfiltered."""
    if fits_broadcast(rows):
        return rows
    hashed_df = rows.withColumn(
        "_short_hash", pmod(xxhash64(*fields), lit(_HASHES_PER_ROW * rows.count() + 1))
    )
    duplicate_hashes = stage(
        hashed_df.groupBy("_short_hash").count().filter("count > 1").drop("count"),
        "hashes",
    )
    return stage_compressed(
        prefilter_by_join_key(hashed_df, duplicate_hashes, col("_short_hash")).drop(
            "_short_hash"
        ),
        "repeats",
    )


def _word_index(number: Column) -> Column:
    return shiftright(number, 6).bitwiseAND(_BLOCK_WORDS - 1).cast("int")
