"""Audit document filter overlap: in every filter order, what each one removes and what earlier ones already removed.

The set of filters a document fails determines its outcome in every order. Documents are therefore evaluated once and
counted by that set, and each order is simulated on this small aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    contains,
    count,
    count_if,
    explode,
    expr,
    lit,
    split,
    when,
)

from scrubline.llm.arrays import to_bytes_array, flatten_strings
from scrubline.llm.columns import text_of
from scrubline.llm.tasks import Columns
from scrubline.llm.term_matrix import build_term_matrix
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage, stage_result

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "#$%&*|"

# The condition under which a document fails each filter.
FILTERS = {
    "A": f"n_words < {MIN_WORDS}",
    "B": f"100 * n_distinct < {MIN_DISTINCT_PERCENT} * n_words",
    "C": f"100L * n_capitals > {MAX_CAPITAL_PERCENT}L * n_characters",
    "D": "has_symbol",
    "E": "doc_id > first_id OR (doc_id IS NULL AND first_id IS NOT NULL)",
}

_DOCUMENT_STATS_SCHEMA = "doc_id bigint, part string, n_characters int, n_capitals int, has_symbol boolean, digest binary"


def evaluate_filters(docs: DataFrame, group_col: str = "lang") -> DataFrame:
    """Return each document's ``doc_id``, its ``group_col`` as ``part`` and the ``FILTERS`` letters it ``failed``.

    A flags too few words, B too low a share of distinct words, C too high a share of capitals, D any of the ``SYMBOLS``
    and E an exact duplicate of a document with a smaller id, in any group. A value exactly at a threshold passes.

    A null text or group is treated as empty, and long texts are not truncated. Null ids sort last, and rows with the
    same id do not count as duplicates of each other. Other columns are not read, and empty input returns no rows.
    """
    input_df = docs.select(
        col("doc_id").cast("bigint"), text_of(group_col).alias("part"), "text"
    )

    def compute() -> DataFrame:
        matrix = build_term_matrix(
            input_df, _compute_document_stats, _DOCUMENT_STATS_SCHEMA
        )
        doc_stats = stage(
            matrix.row_figures().select("label.*", "n_words", "n_distinct"), "figures"
        )
        digest_stats = doc_stats.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
        joined = even_join(
            doc_stats,
            digest_stats.filter("copies > 1"),
            ["digest"],
            spread_by=["doc_id"],
        )
        failed = concat_ws(
            "",
            *(when(expr(condition), letter) for letter, condition in FILTERS.items()),
        )
        return joined.select("doc_id", "part", failed.alias("failed"))

    return stage_result(docs.sparkSession, "verdicts", compute)


def audit_filter_orders(
    results: DataFrame, labels: DataFrame, filters: Sequence[str] = tuple(FILTERS)
) -> DataFrame:
    """Count the documents affected by each step, with one row per ``part``, ``filter_order`` and 1-based ``step``.

    Args:
        results: ``doc_id``, ``part`` and ``failed``, as returned by :func:`evaluate_filters`.
        labels: ``doc_id``, ``quality`` and ``toxic``. An id is good or toxic if any of its rows has a 1 in that column;
            null ids and unlabelled documents are neither.
        filters: the letters of the filters to audit. Every permutation is simulated.

    Returns:
        Counts of documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but were
        already removed) and ``unique_fails`` (they fail only its filter); ``good_lost`` and ``toxic_lost``, the removed
        documents with each label; and ``shapley``, the filter's removals summed over all orders. Steps that affect no
        documents report zeros, and empty input returns no rows.
    """
    label_flags = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    failed_filters = F.filter(
        lit(list(filters)), lambda letter: contains("failed", letter)
    )
    counts = (
        results.select("doc_id", "part", "failed")
        .join(label_flags, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
        .withColumn("failed", failed_filters)
    )
    steps = (
        counts.withColumn(
            "filter_order",
            explode(split(lit(" ".join(map("".join, permutations(filters)))), " ")),
        )
        .selectExpr(
            "*", "transform(failed, letter -> instr(filter_order, letter)) AS failing"
        )
        .selectExpr(
            "*",
            "array_min(failing) AS removed_at",
            f"explode(sequence(1, {len(filters)})) AS step",
        )
    )
    metrics = {
        "kept": ("documents", "removed_at IS NULL OR removed_at > step"),
        "removed": ("documents", "removed_at = step"),
        "redundant": (
            "documents",
            "removed_at < step AND array_contains(failing, step)",
        ),
        "unique_fails": ("documents", "failing = array(step)"),
        "good_lost": ("good", "removed_at = step"),
        "toxic_lost": ("toxic", "removed_at = step"),
    }
    totals = steps.groupBy("part", "filter_order", "step").agg(
        *(
            expr(f"sum(IF({condition}, {count_col}, 0)) AS {name}")
            for name, (count_col, condition) in metrics.items()
        )
    )
    return totals.selectExpr(
        "*",
        "sum(removed) OVER (PARTITION BY part, substring(filter_order, step, 1)) AS shapley",
    )


def _compute_document_stats(batch: pa.RecordBatch) -> Columns:
    """Compute the character-level statistics and SHA-256 digest that the filters need for each document."""
    texts = batch["text"]
    data, offsets = flatten_strings(texts)
    n_capitals = np.diff(
        np.searchsorted(
            np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))), offsets
        )
    )
    has_symbol = pc.match_substring_regex(texts, f"[{SYMBOLS}]")
    digests = [hashlib.sha256(text).digest() for text in to_bytes_array(texts)]
    return (
        batch["doc_id"],
        batch["part"],
        pc.utf8_length(texts),
        n_capitals,
        has_symbol,
        digests,
    )
