"""Running totals and ranks over groups of any size.

A window function sorts an entire group in one task. Here, rows are first range-partitioned in group order into slices
of about equal size, regardless of group boundaries. Windows then run within each slice, and the few groups that span
multiple slices are adjusted using the subtotals of their other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from scrubline.operators.frames import get_shuffle_partitions
from scrubline.operators.joins import (
    SAMPLE_FRACTION,
    find_skewed_keys,
    even_join,
    fits_broadcast,
)
from scrubline.sources.storage import stage, stage_compressed

SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame split into ``count`` slices, where ``_slice`` is non-decreasing in ``keys`` and then ``order``.

    The first ``whole`` slices are an exception: they contain complete groups in no particular order.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    count: int
    whole: int = 0

    def with_rows(self, rows: DataFrame) -> SlicedFrame:
        """Return a copy with the same slicing for ``rows`` derived by filtering or adding columns."""
        return replace(self, rows=rows)


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SlicedFrame:
    """Range-partition ``rows`` into balanced slices. ``order`` must be unique within each group of ``keys``.

    Range boundaries are sampled, so the result is materialized to keep them identical in every later pass.
    """
    partitioned_df = stage(
        rows.repartitionByRange(*keys, *order).withColumn(SLICE, spark_partition_id()),
        "slices",
    )
    return SlicedFrame(
        partitioned_df, keys, order, count=len(partitioned_df.inputFiles()) or 1
    )


def slice_crowded_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SlicedFrame:
    """Slice ``rows`` like :func:`slice_by_range`, for cases where the order between groups does not matter.

    In a large table, only skewed groups are range-partitioned. The rest are assigned a slice by hash, without a shuffle.
    """
    rows = stage_compressed(rows, "groups")
    if fits_broadcast(rows):
        return slice_by_range(rows, keys, order)
    skewed_hashes = list(
        find_skewed_keys(rows.select(*keys).sample(SAMPLE_FRACTION, seed=0), keys)
    )
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    num_hash_slices = get_shuffle_partitions(rows.sparkSession)
    unsplit_df = rows.filter(~is_skewed).withColumn(
        SLICE, pmod(F.hash(*keys), lit(num_hash_slices))
    )
    if not skewed_hashes:
        return SlicedFrame(unsplit_df, keys, order, num_hash_slices, num_hash_slices)
    split_groups = slice_by_range(rows.filter(is_skewed), keys, order)
    combined_df = unsplit_df.union(
        split_groups.rows.withColumn(SLICE, col(SLICE) + num_hash_slices)
    )
    return SlicedFrame(
        combined_df, keys, order, num_hash_slices + split_groups.count, num_hash_slices
    )


def with_slice_running_totals(
    sliced: SlicedFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Add running sums of the SQL expressions in ``measures``, restarting for each group and slice.

    The result can be grouped by the keys and ``_slice`` without another shuffle or sort.
    """
    window = (
        Window.partitionBy(*sliced.keys, SLICE)
        .orderBy(*sliced.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Give each slice its own partition; hash partitioning would put two or three slices in some partitions.
    return sliced.rows.repartitionById(sliced.count, SLICE).withColumns(
        {name: F.expr(f"sum({expr})").over(window) for name, expr in measures.items()}
    )


def with_running_totals(
    sliced: SlicedFrame, measures: Mapping[str, str], per_group: DataFrame | None = None
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each SQL expression in ``measures``.

    Measures must not be null. The columns of ``per_group``, which has at most one row per group, are also added.
    They are joined along with the totals, avoiding a separate join that a large group would skew.
    """
    if not sliced.whole:
        return _compute_split_group_totals(sliced, measures, per_group)
    unsplit_groups, split_groups = (
        sliced.with_rows(sliced.rows.filter(f"{SLICE} {op} {sliced.whole}"))
        for op in ("<", ">=")
    )
    unsplit_totals = _compute_unsplit_group_totals(unsplit_groups, measures, per_group)
    if sliced.whole == sliced.count:
        return unsplit_totals
    return _compute_split_group_totals(split_groups, measures, per_group).unionByName(
        unsplit_totals
    )


def _compute_unsplit_group_totals(
    sliced: SlicedFrame, measures: Mapping[str, str], per_group: DataFrame | None
) -> DataFrame:
    """Compute totals for non-skewed groups, where the join and both windows can share one shuffle by key."""
    df = sliced.rows
    if per_group is not None:
        df = df.join(per_group.hint("shuffle_hash"), list(sliced.keys), "left")
    window = Window.partitionBy(*sliced.keys, SLICE).orderBy(*sliced.order)
    return df.withColumns(
        {
            f"{name}{suffix}": F.expr(f"sum({expr})").over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for suffix, frame_end in [
                ("", Window.currentRow),
                ("_total", Window.unboundedFollowing),
            ]
            for name, expr in measures.items()
        }
    )


def _compute_split_group_totals(
    sliced: SlicedFrame, measures: Mapping[str, str], per_group: DataFrame | None
) -> DataFrame:
    local_totals = with_slice_running_totals(sliced, measures)
    dtypes = {name: dtype for name, dtype in local_totals.dtypes if name in measures}

    offsets = _compute_slice_offsets(sliced, measures, dtypes)
    if per_group is not None:
        offsets = offsets.join(per_group, list(sliced.keys), "left")
    key_aliases = {column: f"_piece_{column}" for column in [*sliced.keys, SLICE]}
    offsets = offsets.repartitionById(sliced.count, SLICE).withColumnsRenamed(
        key_aliases
    )

    join_condition = " AND ".join(
        [
            f"{SLICE} = {key_aliases[SLICE]}",
            *(f"{key} <=> {key_aliases[key]}" for key in sliced.keys),
        ]
    )
    adjusted_totals = {
        name: F.expr(f"CAST({name} + _before_{name} AS {dtype})")
        for name, dtype in dtypes.items()
    }
    # A hash join against each slice's offsets avoids sorting the rows a second time.
    joined_df = local_totals.join(
        offsets.hint("shuffle_hash"), F.expr(join_condition), "left"
    ).withColumns(adjusted_totals)
    return joined_df.drop(
        *key_aliases.values(), *(f"_before_{name}" for name in measures)
    )


def _compute_slice_offsets(
    sliced: SlicedFrame, measures: Mapping[str, str], dtypes: Mapping[str, str]
) -> DataFrame:
    """For each group and slice, compute the sums over the group's preceding slices and over the entire group.

    Each window processes at most one row per shuffle partition.
    """
    sum_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    partition_clause = f"PARTITION BY {', '.join(sliced.keys)}" if sliced.keys else ""

    def window_sum_sql(name: str, frame_end: str) -> str:
        window = f"{partition_clause} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"CAST(ifnull(sum({name}) OVER ({window}), 0) AS {dtypes[name]})"

    return (
        sliced.rows.groupBy(*sliced.keys, SLICE)
        .agg(*sum_exprs)
        .selectExpr(
            *sliced.keys,
            SLICE,
            *(
                f"{window_sum_sql(name, '1 PRECEDING')} AS _before_{name}"
                for name in measures
            ),
            *(
                f"{window_sum_sql(name, 'UNBOUNDED FOLLOWING')} AS {name}_total"
                for name in measures
            ),
        )
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but for groups of any size."""
    return with_running_totals(slice_by_range(rows, keys, order), {name: "1"}).drop(
        SLICE, f"{name}_total"
    )


def with_global_row_number(
    rows: DataFrame,
    block_keys: Sequence[str],
    position_col: str,
    name: str,
    start: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert the block-local ``position_col`` into a row number that continues across blocks.

    Numbering begins at ``start`` in each ``within`` group. Offsets come from cumulative block lengths, so the rows are
    not sorted. ``rows`` is read twice and should be materialized.
    """
    block_bounds = rows.groupBy(*within, *block_keys).agg(
        F.min(position_col).alias("_first"), F.max(position_col).alias("_last")
    )
    block_ends = with_running_totals(
        slice_by_range(block_bounds, within, block_keys), {"_end": "_last - _first + 1"}
    )
    offsets = stage(
        block_ends.selectExpr(
            *within, *block_keys, f"{start} + _end - 1 - _last AS _shift"
        ),
        "blocks",
    )
    joined_df = even_join(
        rows, offsets, [*within, *block_keys], "inner", spread_by=[position_col]
    )
    return joined_df.withColumn(name, F.expr(f"{position_col} + _shift")).drop("_shift")
