"""Deduplication operators that select one row per group.

These use aggregations rather than ranking windows. Partial aggregation collapses duplicates within each task before
the shuffle, so heavily duplicated rows do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from scrubline.sources.tables import ROW_NUMBER_COL

# Number of raw rows that a deduplicated row represents, including itself.
DUPLICATE_COUNT_COL = "_copies"


def deduplicate_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate on ``fields`` (null-safe), keeping the first row and the group's row count in ``_copies``."""
    return df.groupBy(*fields).agg(
        expr(f"min({ROW_NUMBER_COL}) AS {ROW_NUMBER_COL}"),
        expr(f"count(*) AS {DUPLICATE_COUNT_COL}"),
    )


def first_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each key, including null, with ``columns`` from its first row and its row count in ``_copies``."""
    return df.groupBy(key).agg(
        *_aggregate_by_row_order("min_by", columns),
        expr(f"count(*) AS {DUPLICATE_COUNT_COL}"),
    )


def last_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each non-null key with ``columns`` from its last row, the current version of a master record."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*_aggregate_by_row_order("max_by", columns))
    )


def _aggregate_by_row_order(agg_func: str, columns: Sequence[str]) -> list[Column]:
    """Aggregate each column by row number. Row numbers are unique, so all values come from the same row."""
    return [
        expr(f"{agg_func}({column}, {ROW_NUMBER_COL}) AS {column}")
        for column in columns
    ]


def fingerprint(fields: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of ``fields``, for use as a persistent row fingerprint."""
    encoded_fields = ", ".join(
        f"ifnull(concat(octet_length({field}), ':', {field}), '-')" for field in fields
    )
    return expr(f"unhex(sha2(concat({encoded_fields}), 256))")
