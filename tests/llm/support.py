"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "vu", "é", "ñi", "pa", "dor", "ße", "tin")

# Nulls, empty strings, unusual whitespace and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "x",
    "A\xa0B\u2003C\x1cD\x85E",
    "İÉ 𝒜😀 \x00",
    " one  Two\r\n",
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a single line of sentences made of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def generate_random_strings(
    seed: int, fragments: Sequence[str], count: int, max_fragments: int
) -> list[str]:
    """Generate ``count`` strings by concatenating randomly chosen ``fragments``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    rows: Iterable[tuple], columns: Sequence[str] = ("doc_id", "text")
) -> pa.Table:
    """Build an Arrow table with one int64 column followed by string columns."""
    schema = pa.schema(
        {columns[0]: pa.int64(), **dict.fromkeys(columns[1:], pa.string())}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    return spark.createDataFrame(table(rows, columns))


def write_input_folder(path: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column with a dot in its name, and a map column to ``df``."""
    extra_columns = [lit("theirs").alias(name) for name in (*names, "a.b")]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("settings"))


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
