"""Helpers for running vectorized code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Columns = Sequence[Any]

# Working memory is tens of times the input text size, so batches are sliced to about this many bytes of text.
SLICE_BYTES = 1 << 21


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, text: Column
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, returning its columns as a struct matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(func(texts[row_slice])), schema=arrow_schema)
            for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return arrow_udf(apply, spark_schema)(text)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns: lists, NumPy arrays or Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Built], data: Any
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter for ``build(data)``. The caller must bound the size of ``data``.

    Each Python worker builds the object once, caches it across tasks, and releases it along with the broadcast.
    """
    # Compress the payload because every executor stores Python broadcasts on disk exactly as sent.
    broadcast = spark.sparkContext.broadcast(
        {"data": zlib.compress(pickle.dumps(data), level=1)}
    )

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache.update(
                built=build(pickle.loads(zlib.decompress(cache["data"]))), data=None
            )
        return cache["built"]

    return get_or_build


def _slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]
