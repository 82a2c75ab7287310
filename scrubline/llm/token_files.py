"""Write a corpus as compressed token ids sorted by ``doc_id``, and read it back.

Token ids are stored in range-coded blocks of whole documents; see :mod:`scrubline.llm.range_coder` for the format.
Parquet is only the container: it stores each block alongside its document ids and lengths, and lets Spark commit the
files to any storage backend exactly once, even if executors are lost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast

from scrubline.llm.columns import select_keyed_texts, range_partition_and_sort
from scrubline.llm.range_coder import CorruptBlockError, decode_block, encode_block
from scrubline.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    broadcast_with_worker_cache,
    slice_text_batches,
)
from scrubline.llm.tokenizing import Encoder

BLOCK_IDS = 1 << 21
BLOCKS_PER_FILE = 32

# A shard is one range partition of ``doc_id``. ``offset`` is the number of tokens in the shard's preceding blocks.
BLOCK_SCHEMA = "shard int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"

Document = tuple[int | None, np.ndarray]


def get_tokenizer_path(filename: str) -> Path:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    memory_bytes: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write the blocks to ``output_dir``, which must not exist.

    Args:
        tokenizer_path: a ``tokenizers`` JSON file. It is read on the driver and broadcast to the executors.
        block_ids: target tokens per block. A block is flushed after the document that brings it to this size.
        memory_bytes: size limit of each Python worker's token cache; see :class:`Encoder`.

    Null or empty texts are encoded as just ``end_id``, and long texts are not truncated. Every row is written,
    including duplicates. Ties on ``doc_id`` are broken by text hash, and null ids sort last. Other columns are not
    read. Empty input produces a directory with no blocks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_with_worker_cache(
        docs.sparkSession, partial(Encoder, memory_bytes=memory_bytes), tokenizer_json
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            ids, counts = encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(ids_with_eos, np.cumsum(counts + 1)),
            )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, offset = TaskContext.get().partitionId(), 0
        for block in _group_into_blocks(tokenize(batches), block_ids):
            doc_ids, documents = zip(*block)
            ids = np.concatenate(documents)
            yield [shard], [offset], [len(ids)], [doc_ids], [
                list(map(len, documents))
            ], [encode_block(ids)]
            offset += len(ids)

    shards = range_partition_and_sort(
        select_keyed_texts(docs), asc_nulls_last("doc_id"), "text_hash"
    )
    writer = map_batches(shards, encode_shard, BLOCK_SCHEMA).write.option(
        "maxRecordsPerFile", BLOCKS_PER_FILE
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        output_dir, compression="none"
    )


def read_tokens(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate all token blocks in ``input_dir``.

    Returns:
        One row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``ids_crc32`` (over
        its token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. A corrupt block fails
        the job with a :class:`CorruptBlockError`.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            ids, offsets = decode_block(row["block"]), np.cumsum([0, *row["lengths"]])
            if not offsets[-1] == row["n_ids"] == len(ids):
                raise CorruptBlockError(
                    "The documents of a token block do not add up to its ids"
                )
            checksums = [
                zlib.crc32(document) for document in np.split(ids, offsets[1:-1])
            ]
            columns = [
                row["doc_ids"],
                row["shard_start"] + row["offset"] + offsets[:-1],
                row["lengths"],
                checksums,
            ]
            yield (
                [*columns, pa.ListArray.from_arrays(offsets, ids)]
                if with_ids
                else columns
            )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(input_dir)
    # Small enough to broadcast: one row per task that wrote a shard.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_starts = broadcast(
        shard_sizes.selectExpr(
            "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
        )
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return map_batches(blocks.join(shard_starts, "shard"), decode, schema)


def _group_into_blocks(
    documents: Iterable[Document], block_ids: int
) -> Iterator[list[Document]]:
    block, n_tokens = [], 0
    for doc_id, ids in documents:
        block.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= block_ids:
            yield block
            block, n_tokens = [], 0
    if block:
        yield block
