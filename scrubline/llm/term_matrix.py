"""A sparse document-term matrix stored as compressed sparse row (CSR) shards with a corpus-wide dictionary.

The texts are scanned once. Each shard is first dictionary-encoded locally, so even the most frequent word is shuffled
only once per shard. The global dictionary is hash-partitioned, with the bucket count derived from the total size of
the shard vocabularies. The global term ids are then joined back to the shards. Nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrubline.llm.arrays import (
    Words,
    to_bytes_array,
    to_list_array,
    hash_strings,
    sum_segments,
)
from scrubline.llm.columns import text_of
from scrubline.llm.tasks import Columns, map_batches, slice_text_batches
from scrubline.operators.frames import get_shuffle_partitions
from scrubline.sources.storage import stage

# Target text size per shard. Larger shards shuffle fewer words in total but use more memory.
SHARD_BYTES = 1 << 22

# Target size of one dictionary bucket, summed over the words it receives from all shards.
BUCKET_BYTES = 1 << 23


@dataclass(frozen=True)
class CsrMatrix:
    """A shard's matrix: row ``i`` has ``counts[k]`` in column ``terms[k]`` for ``indptr[i] <= k < indptr[i + 1]``."""

    indptr: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, shard: Mapping[str, bytes]) -> CsrMatrix:
        """Deserialize a row of :attr:`TermMatrix.shards`."""
        return cls(*(_unpack_ints(shard[field.name]) for field in fields(cls)))

    @classmethod
    def counting(cls, terms: np.ndarray, lengths: np.ndarray) -> CsrMatrix:
        """Build a count matrix from flattened ``terms`` and per-text ``lengths``. Terms are sorted within each row."""
        term_bits = int(terms.max(initial=0)).bit_length()
        row_keys = np.arange(len(lengths) + 1) << term_bits
        cell_keys, counts = np.unique(
            np.repeat(row_keys[:-1], lengths) | terms, return_counts=True
        )
        return cls(
            np.searchsorted(cell_keys, row_keys),
            cell_keys & ((1 << term_bits) - 1),
            counts,
        )

    @property
    def nonzeros(self) -> np.ndarray:
        """The number of nonzero entries per row, i.e. each text's distinct word count."""
        return np.diff(self.indptr)

    @property
    def row_sums(self) -> np.ndarray:
        """The sum of each row, i.e. each text's total word count."""
        return sum_segments(self.counts, self.nonzeros)


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies for each document.

    Attributes:
        dictionary: every distinct ``word`` and its ``term`` id. Ids are zero-based, with a few gaps.
        shards: ``shard``, its row ``labels``, and the serialized arrays that :meth:`CsrMatrix.of` reads. It is
            recomputed on every action, so persist it if it is used more than once.
    """

    dictionary: DataFrame
    shards: DataFrame

    def row_figures(self) -> DataFrame:
        """Return each document's ``label``, row sum (``n_words``) and number of nonzero entries (``n_distinct``)."""

        def compute_row_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for labels, shard in zip(
                    batch["labels"], batch.drop_columns("labels").to_struct_array()
                ):
                    matrix = CsrMatrix.of(shard.as_py())
                    yield labels.values, matrix.row_sums, matrix.nonzeros

        label_type = self.shards.schema["labels"].dataType.elementType.simpleString()
        return map_batches(
            self.shards,
            compute_row_stats,
            f"label {label_type}, n_words bigint, n_distinct bigint",
        )


def build_term_matrix(
    df: DataFrame,
    label_fn: Callable[[pa.RecordBatch], Columns],
    label_schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> TermMatrix:
    """Build a document-term matrix from the ``text`` column, split on ASCII whitespace without normalization.

    Args:
        label_fn: maps a batch of ``df`` to the ``label_schema`` columns that label its matrix rows.

    Every input row becomes a matrix row, including duplicates. Null or empty texts produce empty rows, and long texts
    are not truncated. Only ``label_fn`` reads the other columns. Empty input produces no words and no shards.
    """
    labels_ddl = f"labels array<struct<{label_schema}>>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(label_schema))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, shard_bytes):
            words = Words.of(batch["text"])
            labels = pa.record_batch(list(label_fn(batch)), schema=arrow_schema)
            arrays = [_pack_ints(words.codes)], [_pack_ints(words.counts)]
            vocabulary = _join_words(words.vocabulary, [len(words.vocabulary)])
            yield to_list_array(
                labels.to_struct_array(), [len(labels)]
            ), vocabulary, *arrays

    texts = df.withColumn("text", text_of())
    encoded = map_batches(
        texts, encode, f"{labels_ddl}, vocabulary string, codes binary, lengths binary"
    )
    encoded = stage(encoded.withColumn("shard", monotonically_increasing_id()), "words")
    (vocabulary_bytes,) = encoded.selectExpr(
        "ifnull(sum(octet_length(vocabulary)), 0)"
    ).first()
    buckets = max(
        math.ceil(vocabulary_bytes / BUCKET_BYTES),
        get_shuffle_partitions(df.sparkSession),
    )

    bucket_ddl = "owner bigint, bucket bigint, words string, places array<int>"
    by_bucket = map_batches(
        encoded.select("shard", "vocabulary"),
        partial(_bucket_vocabulary, buckets),
        bucket_ddl,
    ).groupBy("bucket")
    dictionary = by_bucket.applyInArrow(
        lambda group: _assign_term_ids(group, buckets)[0], "word string, term bigint"
    )
    term_ids_ddl = "owner bigint, places array<int>, terms array<bigint>"
    term_ids = by_bucket.applyInArrow(
        lambda group: _assign_term_ids(group, buckets)[1], term_ids_ddl
    )
    cogrouped = (
        encoded.drop("vocabulary").groupBy("shard").cogroup(term_ids.groupBy("owner"))
    )
    shards = cogrouped.applyInArrow(
        _to_csr,
        f"shard bigint, {labels_ddl}, indptr binary, terms binary, counts binary",
    )
    return TermMatrix(dictionary, shards)


def _bucket_vocabulary(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Hash-partition each shard's vocabulary, yielding the words and their vocabulary indices per bucket."""
    for batch in batches:
        for row in range(len(batch)):
            vocabulary = Words.of(batch["vocabulary"][row : row + 1]).vocabulary
            bucket_ids = (hash_strings(to_bytes_array(vocabulary)) % buckets).view(
                np.int64
            )
            indices, (used_buckets, counts) = np.argsort(bucket_ids), np.unique(
                bucket_ids, return_counts=True
            )
            shard_ids = pa.repeat(batch["shard"][row], len(used_buckets))
            yield shard_ids, used_buckets, _join_words(
                vocabulary.take(indices), counts
            ), to_list_array(indices, counts)


def _assign_term_ids(group: pa.Table, buckets: int) -> tuple[pa.Table, pa.Table]:
    """Return one bucket's dictionary and the global term ids of each shard's words in that bucket.

    Ids are the words' sort ranks interleaved across buckets, so they are deterministic under task retries.
    """
    words = Words.of(group["words"].combine_chunks())
    terms = (pc.rank(words.vocabulary).to_numpy().view(np.int64) - 1) * buckets + group[
        "bucket"
    ][0].as_py()
    by_shard = group.select(["owner", "places"]).append_column(
        "terms", to_list_array(terms[words.codes], words.counts)
    )
    return pa.table({"word": words.vocabulary, "term": terms}), by_shard


def _join_words(words: pa.Array, counts: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(to_list_array(words, counts), pa.scalar(" ", words.type))


def _to_csr(shard: pa.Table, numbered: pa.Table) -> pa.Table:
    codes, lengths = (
        _unpack_ints(shard[name][0].as_py()) for name in ("codes", "lengths")
    )
    local_ids, global_ids = (
        pc.list_flatten(numbered[name]).to_numpy() for name in ("places", "terms")
    )
    local_to_global = np.empty_like(global_ids)
    local_to_global[local_ids] = global_ids
    matrix = CsrMatrix.counting(local_to_global[codes], lengths)
    arrays = {name: [_pack_ints(values)] for name, values in vars(matrix).items()}
    return pa.table({"shard": shard["shard"], "labels": shard["labels"], **arrays})


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers as a compressed Arrow stream, using the narrowest type that fits."""
    batch = pa.record_batch(
        {"values": values.astype(np.min_scalar_type(values.max(initial=0)))}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack_ints(data: bytes) -> np.ndarray:
    return (
        pa.ipc.open_stream(data).read_next_batch()["values"].to_numpy().astype(np.int64)
    )
