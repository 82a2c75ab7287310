"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    transform,
    translate,
    xxhash64,
)

from scrubline.operators.frames import with_column_evaluated_once

# A hash table with this many keys of one or two numeric columns takes less than 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def text_of(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def document_key() -> dict[str, Column]:
    """Return the join key (``doc_id``, ``text_hash``) that matches results to documents, even with duplicate or null IDs."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64(text_of())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the :func:`document_key` columns and the text of each document."""
    return docs.select(
        *(column.alias(name) for name, column in document_key().items()),
        text_of().alias("text"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct_df = with_column_evaluated_once(df, temp_col, struct_expr)
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition by ``sort_cols`` and sort within partitions. Ties are split by source partition ID to avoid skew."""
    partition_id_col = unique_column_name(df, "origin")
    partitioned_df = df.withColumn(
        partition_id_col, spark_partition_id()
    ).repartitionByRange(*sort_cols, partition_id_col)
    return partitioned_df.sortWithinPartitions(*sort_cols).drop(partition_id_col)


def filter_by_keys(
    df: DataFrame,
    join_key: Mapping[str, Column],
    lookup_df: DataFrame,
    how: str = "left_semi",
) -> DataFrame:
    """Keep rows whose numeric ``join_key`` matches the same-named columns of ``lookup_df``, or drop them with ``left_anti``.

    ``lookup_df`` is counted first, so it should be materialized. It is broadcast if it has at most
    ``MAX_BROADCAST_KEYS`` rows; otherwise both sides are shuffled.
    """
    aliases = [unique_column_name(df, f"listed_{name}") for name in join_key]
    keys_df = lookup_df.select(*join_key).toDF(*aliases)
    join_conditions = [
        key_expr.eqNullSafe(col(alias))
        for key_expr, alias in zip(join_key.values(), aliases)
    ]
    return df.join(
        (
            broadcast(keys_df)
            if keys_df.count() <= MAX_BROADCAST_KEYS
            else keys_df.distinct()
        ),
        join_conditions,
        how,
    )
