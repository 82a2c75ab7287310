"""Utilities for ``(kind, start, end)`` text spans, with zero-based code point offsets and an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def build_coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a per-character mask that is 1 inside any span and 0 elsewhere."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\x01" * (end - start)
    return mask


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` labels, sorted by start and then by position in ``kinds``."""

    def to_sort_entry(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            span["start"].alias("start"), kind_rank.alias("place"), label.alias("label")
        )

    return array_join(sort_array(transform(spans, to_sort_entry))["label"], ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and a null span array
    is treated as empty.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(redact_batch, "string")(text, spans)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    segments, cursor = [], 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], span["kind"])
    ):
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(segments) + text[cursor:]
