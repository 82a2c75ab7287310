"""A left join that shuffles only the matching rows, plus a few percent of the others as false positives.

Texts are expensive to shuffle, and most of them may have no match on the right side. A blocked Bloom filter of the
right side's join keys (Putze, Sanders and Singler, 2007) is built with an aggregation and broadcast. Rows that it
rejects bypass the shuffle, at the cost of a second scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from scrubline.llm.columns import MAX_BROADCAST_KEYS, unique_column_name
from scrubline.operators.joins import fits_broadcast

# Each key sets three bits of one 64-bit word. At this many keys per word, the false positive rate is under 4%.
KEYS_PER_WORD = 8

# Above this many keys per word, the false positive rate reaches 50% and the second scan is not worth its cost.
MOST_KEYS_PER_WORD = 32


def left_join_as_struct(
    rows: DataFrame, key: Mapping[str, Column], right_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``rows`` to ``right_df``, adding the matching row as the struct column ``name`` (null if unmatched).

    ``key`` maps column names in ``right_df`` to expressions over ``rows``. The join is null-safe, and the key types
    must match on both sides. The Bloom filter uses the first key column, which should be cheap to compute.
    ``right_df`` should be materialized, and ``rows`` must be deterministic across scans. The filter is capped at
    ``MAX_BROADCAST_KEYS`` words; if that is too small for ``right_df``, this falls back to a regular join.
    """
    structs_df = right_df.select(struct("*").alias(name))
    join_conditions = [
        key_expr.eqNullSafe(col(name)[key_name]) for key_name, key_expr in key.items()
    ]
    if (
        fits_broadcast(structs_df)
        or (right_count := right_df.count()) > MOST_KEYS_PER_WORD * MAX_BROADCAST_KEYS
    ):
        return rows.join(structs_df, join_conditions, "left")

    (key_name, key_expr), *_ = key.items()
    words = min(right_count // KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
    index_col = unique_column_name(rows, "filter_place")
    word_col = unique_column_name(rows, "filter_word")
    bloom_df = right_df.groupBy(
        _bloom_word_index(col(key_name), words).alias(index_col)
    ).agg(bit_or(_bloom_bit_mask(col(key_name))).alias(word_col))
    probed_df = rows.join(
        broadcast(bloom_df),
        _bloom_word_index(key_expr, words) == col(index_col),
        "left",
    )
    might_match = (
        col(word_col)
        .bitwiseAND(_bloom_bit_mask(key_expr))
        .eqNullSafe(_bloom_bit_mask(key_expr))
    )
    joined_df = (
        probed_df.filter(might_match)
        .drop(index_col, word_col)
        .join(structs_df, join_conditions, "left")
    )
    bypassed_df = (
        probed_df.filter(~might_match)
        .drop(index_col, word_col)
        .withColumn(name, lit(None).cast(structs_df.schema[name].dataType))
    )
    return joined_df.union(bypassed_df)


def _bloom_word_index(key: Column, words: int) -> Column:
    return pmod(shiftright(xxhash64(key), 18), lit(words))


def _bloom_bit_mask(key: Column) -> Column:
    bit_positions = (
        shiftright(xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        ),
    )
