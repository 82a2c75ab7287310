"""A lossless prefix filter for long texts, based on each text's least frequent q-grams.

By the pigeonhole principle, ``k`` edits leave one of any ``k // (g + 1) + 1`` disjoint q-grams with at most ``g``
edits. That q-gram equals a q-gram of the matching text after deleting ``g`` characters (``gaps``) from each. Every
text is therefore *indexed* by the deletion variants of all its q-grams, but *probes* the index with only its rarest
q-grams, which avoids the common business terms it shares with other texts.

A join key also includes a length band and an approximate position. A text probes each band that could contain a match,
using that band's edit budget. It starts with a full-band probe (the empty q-gram), which pairs it once with every text
in the band, and moves on to one and then two deletions only while it has too many candidates. More deletions require
fewer q-grams, so wider and rarer ones fit between the common terms.

Texts made up almost entirely of common terms have no rare q-grams, and their letter counts are similar too. They keep
the full-band probe, which has few enough rows to include the text, so false positives are filtered inside the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, xxhash64

from scrubline.operators.edit_budget import (
    EditBudget,
    join_within_buckets,
    with_letter_counts,
)
from scrubline.operators.frames import union_all
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

# Q-gram widths by number of deletions. Wider q-grams are rarer, but fewer of them fit between common terms.
WIDTHS = {1: (4, 5, 6), 2: (5, 6, 7)}

# Comparing up to this many candidates is cheaper than generating more selective keys. Each additional deletion needs
# its own pass with on the order of a thousand keys per text, so it must save ``_COST_OF_A_GAP`` times more.
FEW_TEXTS = 300
_COST_OF_A_GAP = 10

# Approximate number of length bands spanned by the possible matches of one text.
_BANDS = 4

_COUNT_WORDS = 4
_NO_TEXT = "CAST(NULL AS STRING) AS text"

# Columns that identify a q-gram within a text.
_PIECE = ("band", "gaps", "width", "needed", "start")


def find_qgram_candidates(
    texts: DataFrame, budget: EditBudget, count: int
) -> DataFrame:
    """Return ``id``, ``other_id`` candidates covering all similar pairs among ``count`` texts with a ``size`` column."""
    return join_within_buckets(
        *build_qgram_buckets(texts, budget, WIDTHS if count > FEW_TEXTS else {}), budget
    )


def build_qgram_buckets(
    texts: DataFrame, budget: EditBudget, widths: Mapping[int, Sequence[int]] = WIDTHS
) -> tuple[DataFrame, DataFrame]:
    """Build the probe side and the index side of the candidate join.

    Each text probes at least one ``bucket`` of every similar text of equal or greater ``size``. The ``text`` column
    is populated only for full-band buckets.
    """
    counts_df = with_letter_counts(texts, _COUNT_WORDS)
    passthrough_cols = [name for name in counts_df.columns if name != "text"]
    banded_df = counts_df.selectExpr("*", f"{_length_band_sql('size', budget)} AS band")
    index_texts = stage(banded_df, "texts")
    if not widths:
        sides = _build_probes(index_texts.drop("band"), budget), index_texts
        return tuple(
            df.select(*passthrough_cols, "text", xxhash64("band").alias("bucket"))
            for df in sides
        )
    probes = _build_probes(counts_df, budget)
    probe_dfs, index_dfs = [], [index_texts.withColumn("bucket", xxhash64("band"))]
    selected_probes = stage(_build_full_band_probes(probes, index_texts), "pieces")
    for num_deletions in sorted(widths):
        is_expensive = col("cost") > FEW_TEXTS * _COST_OF_A_GAP ** (num_deletions - 1)
        expensive_probes = selected_probes.filter(is_expensive)
        bands = [
            band for (band,) in expensive_probes.select("band").distinct().collect()
        ]
        if not bands:
            break
        probe_dfs.append(selected_probes.filter(~is_expensive))
        # Generate keys in the partitions of ``texts``, since one file split would hold far too many texts for a task.
        index_keys = _build_index_keys(
            banded_df.filter(col("band").isin(bands)),
            budget,
            num_deletions,
            widths[num_deletions],
        )
        index_dfs.append(
            stage(index_keys.select(*passthrough_cols, "bucket"), "pieces").selectExpr(
                "*", _NO_TEXT
            )
        )
        pending_probes = probes.join(
            expensive_probes.select("id", "band").distinct(),
            ["id", "band"],
            "left_semi",
        )
        probe_keys = _build_probe_keys(
            pending_probes, budget, num_deletions, widths[num_deletions]
        ).select(*passthrough_cols, *_PIECE, "bucket")
        qgrams = _compute_qgram_costs(probe_keys, index_dfs[-1]).selectExpr(
            "*", _NO_TEXT
        )
        selected_probes = stage(
            _rarest(qgrams.unionByName(expensive_probes.select(*qgrams.columns))),
            "pieces",
        )
    probe_dfs = [
        qgrams.withColumn("bucket", explode("buckets"))
        for qgrams in (*probe_dfs, selected_probes)
    ]
    return tuple(
        union_all([df.select(*passthrough_cols, "text", "bucket") for df in side])
        for side in (probe_dfs, index_dfs)
    )


def _length_band_sql(length: str, budget: EditBudget) -> str:
    """Return SQL that maps a length to its band. Bands widen geometrically, so there are fewer than 10,000."""
    return f"floor({_BANDS} * log({budget.growth}, {length}))"


def _band_max_length_sql(budget: EditBudget) -> str:
    return f"ceil(pow({budget.growth}, (band + 1) / {_BANDS}))"


def _build_probes(texts: DataFrame, budget: EditBudget) -> DataFrame:
    """Return a row per text and ``band`` that could hold a match at least as long, with the ``edits`` allowed there."""
    max_edits_sql = budget.edits_sql("size")
    bands_sql = f"sequence({_length_band_sql('size', budget)}, {_length_band_sql(f'size + {max_edits_sql}', budget)})"
    edits_sql = f"least({max_edits_sql}, {budget.pair_edits_sql('size', _band_max_length_sql(budget))})"
    return texts.selectExpr("*", f"explode({bands_sql}) AS band").selectExpr(
        "*", f"{edits_sql} AS edits"
    )


def _build_full_band_probes(probes: DataFrame, index_texts: DataFrame) -> DataFrame:
    """Build empty q-gram probes whose ``cost`` is the band's text count. Probes of empty bands are dropped."""
    band_sizes = broadcast(index_texts.groupBy("band").agg(expr("count(*) AS met")))
    empty_qgram_exprs = (
        "0 AS gaps",
        "0 AS width",
        "1L AS needed",
        "0 AS start",
        "array(xxhash64(band)) AS buckets",
    )
    return probes.join(band_sizes, "band").selectExpr(
        "*", *empty_qgram_exprs, "met AS cost"
    )


def _build_index_keys(
    index_texts: DataFrame,
    budget: EditBudget,
    num_deletions: int,
    widths: Sequence[int],
) -> DataFrame:
    """Build all index keys, omitting variants with a leading deletion as they duplicate a key of the next q-gram."""
    keys = _generate_deletion_keys(
        _extract_qgrams(index_texts, widths), num_deletions
    ).filter("skipped = 0 AND length(key) = width - gaps")
    return _assign_position_buckets(keys, budget, reach="0")


def _build_probe_keys(
    probes: DataFrame, budget: EditBudget, num_deletions: int, widths: Sequence[int]
) -> DataFrame:
    """Build probe keys from consecutive disjoint q-grams, for each width at which ``needed`` q-grams fit the text."""
    qgrams = _extract_qgrams(
        probes.selectExpr("*", f"edits DIV {num_deletions + 1} + 1 AS needed"), widths
    )
    disjoint_qgrams = qgrams.filter(
        "needed * width <= size AND start % width = 0 AND start + width <= size"
    )
    return _assign_position_buckets(
        _generate_deletion_keys(disjoint_qgrams, num_deletions), budget, reach="edits"
    )


def _extract_qgrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Extract a q-gram (``piece``) for every ``width`` and ``start``. Those at the end of the text are truncated."""
    qgrams_sql = "regexp_extract_all(text, concat('(?s)(?=(.{1,', width, '})).'), 1)"
    widths_df = texts.withColumn("width", explode(lit(list(widths))))
    return widths_df.selectExpr(
        "* EXCEPT (text)", f"posexplode({qgrams_sql}) AS (start, piece)"
    )


def _generate_deletion_keys(pieces: DataFrame, num_deletions: int) -> DataFrame:
    """Generate every ``key`` obtained by deleting ``num_deletions`` characters from a q-gram.

    ``skipped`` counts the leading deletions. Deleting from right to left generates each combination only once.
    """
    keys = pieces.selectExpr(
        "* EXCEPT (piece)",
        "piece AS key",
        "width + 1 AS gap",
        "0 AS skipped",
        f"{num_deletions} AS gaps",
    )
    for min_position in range(num_deletions, 0, -1):
        keys = (
            keys.selectExpr(
                "* EXCEPT (gap)", f"explode(sequence({min_position}, gap - 1)) AS gap"
            )
            .withColumn("key", expr("overlay(key PLACING '' FROM gap FOR 1)"))
            .withColumn("skipped", expr(f"skipped + int(gap = {min_position})"))
        )
    return keys


def _assign_position_buckets(
    keys: DataFrame, budget: EditBudget, reach: str
) -> DataFrame:
    """Assign each key a ``bucket`` for every position bin within ``reach`` of its position (at most three bins).

    A key's position is twice the offset of its first character from the middle of the text. An edit on either side of
    the key shifts its position by one.
    """
    max_length = _band_max_length_sql(budget)
    position = "2L * (start + skipped) - size"
    bin_width = f"({budget.pair_edits_sql(max_length, max_length)} + 1)"
    bin_bounds = ", ".join(
        f"floor(({position} {sign} {reach}) / {bin_width})" for sign in "-+"
    )
    binned_df = keys.selectExpr("*", f"explode(sequence({bin_bounds})) AS cell")
    return binned_df.selectExpr("*", "xxhash64(key, gaps, band, cell) AS bucket")


def _compute_qgram_costs(probe_keys: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return one row per q-gram, with its non-empty index ``buckets`` and its candidate count (``met``)."""
    bucket_sizes = stage(
        index_df.groupBy("bucket").agg(expr("count(*) AS members")), "sizes"
    )
    joined_df = even_join(
        probe_keys, bucket_sizes, ["bucket"], "left", spread_by=["id"], census=index_df
    )
    non_empty_buckets = expr(
        "collect_set(bucket) FILTER (WHERE members > 0) AS buckets"
    )
    by_qgram = joined_df.repartition("id").groupBy(*probe_keys.drop("bucket").columns)
    return by_qgram.agg(non_empty_buckets, expr("ifnull(sum(members), 0) AS met"))


def _rarest(pieces: DataFrame) -> DataFrame:
    """Select the ``needed`` rarest q-grams per text and band, using the ``gaps`` and ``width`` with the lowest ``cost``."""
    partition_clause = "PARTITION BY id, band, gaps, width"
    return (
        pieces.repartition("id")
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause} ORDER BY met, start) AS rarity"
        )
        .filter("rarity <= needed")
        .selectExpr("*", f"sum(met) OVER ({partition_clause}) AS cost")
        .selectExpr(
            "*",
            "min(struct(cost, gaps, width)) OVER (PARTITION BY id, band) AS cheapest",
        )
        .filter("struct(cost, gaps, width) = cheapest")
    )
