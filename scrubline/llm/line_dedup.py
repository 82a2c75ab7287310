"""Cross-document line deduplication, computed on line hashes and returned as keep bitmaps.

The 128-bit hashes of all lines are range-partitioned and sorted by hash, document and position. Including the document
in the partition key avoids skew: a line that appears in half the corpus is spread across many tasks. Each task streams
through its partition and drops the occurrences after the first document of each hash. Only the two hashes at the
partition boundaries can have an earlier document in another partition, and they are resolved afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

from scrubline.llm.arrays import to_bytes_array, find_equal_runs, sum_segments
from scrubline.llm.bypass import left_join_as_struct
from scrubline.llm.columns import (
    document_key,
    select_keyed_texts,
    range_partition_and_sort,
    unique_column_name,
    text_of,
    expand_struct,
)
from scrubline.llm.tasks import Columns, map_batches, apply_text_udf
from scrubline.sources.storage import stage, stage_result

MIN_CHARS = 10

_HASHED_LINES_SCHEMA = (
    "n_lines bigint, lines array<struct<high: bigint, low: bigint, position: int>>"
)
_LINE_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, position int"


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Compute which lines to keep in each document, without shuffling any text.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace, with A to Z
    lowercased. A key of at least ``min_chars`` code points is kept only in the smallest ``doc_id`` that contains it,
    where all of its occurrences are kept.

    Returns:
        One row per distinct ``doc_id`` and ``text_hash``, with ``n_lines``, ``n_dropped`` and ``keep_bitmap``; see
        :func:`encode_bitmap`. A null or empty text is one empty line, and long texts are not truncated. Rows with the
        same id count as one document. So do all rows with a null id, which sort last. Other columns are not read,
        and empty input returns no rows.
    """
    return stage_result(
        docs.sparkSession, "bitmaps", partial(_build_keep_bitmaps, docs, min_chars)
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``bitmaps`` to ``docs``, adding or replacing ``kept_text``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    All rows are preserved, including duplicates. A document without a bitmap keeps all its lines; a null text becomes
    empty. Documents with no dropped lines bypass the shuffle; see :func:`~scrubline.llm.bypass.left_join_as_struct`.
    """

    def rebuild_texts(texts: pa.Array, keep_bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(_filter_lines, to_bytes_array(texts), to_bytes_array(keep_bitmaps)),
            pa.string(),
        )

    edit_col = unique_column_name(docs, "edit")
    edit, text = col(edit_col), text_of()
    joined = left_join_as_struct(
        docs, document_key(), bitmaps.filter("n_dropped > 0"), edit_col
    )
    rebuilt_text = arrow_udf(rebuild_texts, "string")(
        when(edit.isNotNull(), text), edit["keep_bitmap"]
    )
    result = struct(
        coalesce(rebuilt_text, text).alias("kept_text"),
        size(split(text, "\n")).cast("bigint").alias("n_lines"),
        coalesce(edit["n_dropped"], lit(0)).alias("n_dropped"),
        coalesce(edit["keep_bitmap"], lit(b"")).alias("keep_bitmap"),
    )
    return expand_struct(joined, result).drop(edit_col)


def encode_bitmap(dropped: list[int]) -> bytes:
    """Encode the ascending line positions in ``dropped`` as a keep bitmap.

    The bitmap is run-length encoded as alternating kept and dropped run lengths, each a LEB128 varint. The final kept
    run is omitted, so a document with no dropped lines has an empty bitmap.
    """
    boundaries = sorted({*dropped} ^ {position + 1 for position in dropped})
    encoded = bytearray()
    for run_length in (end - start for start, end in pairwise([0, *boundaries])):
        while run_length >= 0x80:
            encoded.append((run_length & 0x7F) | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def decode_kept_ranges(bitmap: bytes) -> list[slice]:
    """Decode a keep bitmap into slices of the lines to keep."""
    run_lengths, run_length, shift = [0], 0, 0
    for byte in bitmap:
        run_length = run_length | ((byte & 0x7F) << shift)
        shift = shift + 7
        if byte < 0x80:
            run_lengths.append(run_length)
            run_length = shift = 0
    boundaries = [*accumulate(run_lengths), None]
    return [slice(start, end) for start, end in zip(boundaries[::2], boundaries[1::2])]


def _build_keep_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    def encode_bitmaps(dropped: pa.Array) -> pa.Array:
        return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())

    line_hashes = apply_text_udf(
        partial(_hash_lines, min_chars=min_chars), _HASHED_LINES_SCHEMA, col("text")
    )
    hashed_docs = stage(
        expand_struct(select_keyed_texts(docs), line_hashes).drop("text"), "lines"
    )
    dropped = _find_duplicate_lines(
        hashed_docs.select("doc_id", "text_hash", inline("lines"))
    )
    documents = (
        dropped.unionByName(hashed_docs.drop("lines"), allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            sort_array(collect_set("position")).alias("dropped"),
        )
    )
    return documents.select(
        "doc_id",
        "text_hash",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped"),
        arrow_udf(encode_bitmaps, "binary")("dropped").alias("keep_bitmap"),
    )


def _hash_lines(texts: pa.Array, min_chars: int) -> Columns:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    offsets = lines.offsets.to_numpy()
    line_counts = np.diff(offsets)
    keys = pc.ascii_trim_whitespace(lines.values)
    meets_min_length = pc.utf8_length(keys).to_numpy() >= min_chars
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_bytes_array(keys.filter(meets_min_length)))
    )
    positions = (np.arange(len(keys)) - np.repeat(offsets[:-1], line_counts))[
        meets_min_length
    ]
    entries = pa.StructArray.from_arrays(
        [*np.frombuffer(digests, np.int64).reshape(-1, 2).T, positions],
        ["high", "low", "position"],
    )
    return line_counts, pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sum_segments(meets_min_length, line_counts))), entries
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash also appears in an earlier document."""
    lines = lines.select("high", "low", "doc_id", "text_hash", "position")
    sorted_lines = range_partition_and_sort(
        lines, "high", "low", asc_nulls_last("doc_id"), "position"
    )
    occurrences = stage(
        map_batches(
            sorted_lines, _scan_sorted_partition, f"{_LINE_SCHEMA}, at_edge boolean"
        ),
        "occurrences",
    )
    boundary_lines = occurrences.filter("at_edge")
    # Safe to broadcast: there are at most two boundary hashes per partition.
    first_docs = broadcast(
        boundary_lines.groupBy("high", "low").agg(F.min("doc_id").alias("owner"))
    )
    boundary_duplicates = (
        boundary_lines.join(first_docs, ["high", "low"])
        .filter("NOT doc_id <=> owner")
        .drop("owner")
    )
    return (
        occurrences.filter("NOT at_edge")
        .unionByName(boundary_duplicates)
        .select("doc_id", "text_hash", "position")
    )


def _scan_sorted_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a sorted partition's duplicate lines, plus each boundary hash's first-document lines flagged ``at_edge``.

    The only row carried between batches is the first line of the current hash.
    """
    carry_row, in_first_hash = None, True
    for batch in batches:
        rows = batch if carry_row is None else pa.concat_batches([carry_row, batch])
        starts, lengths = find_equal_runs(
            rows["high"].to_numpy(), rows["low"].to_numpy()
        )
        run_start_by_row = np.repeat(starts, lengths)
        doc_codes = pc.dictionary_encode(
            rows["doc_id"], null_encoding="encode"
        ).indices.to_numpy()
        in_first_doc = doc_codes == doc_codes[run_start_by_row]
        at_edge = in_first_doc & (run_start_by_row == 0) & in_first_hash
        output_mask = at_edge | ~in_first_doc
        yield *rows.filter(output_mask).columns, at_edge[output_mask]
        carry_row = rows.take(starts[-1:])
        in_first_hash = in_first_hash and len(starts) == 1
    if carry_row is not None:
        yield *carry_row.columns, [True]


def _filter_lines(text: bytes | None, bitmap: bytes | None) -> bytes | None:
    if text is None:
        return None
    lines = text.split(b"\n")
    return b"\n".join(
        line for kept_range in decode_kept_ranges(bitmap) for line in lines[kept_range]
    )
