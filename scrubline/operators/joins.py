"""Skew-resistant equi-joins for data where a few keys, including null, account for most rows.

Spark's adaptive skew handling does not apply when a join side has just been aggregated on the join key, which is
the case for master tables here. Skewed keys are therefore salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from scrubline.operators.frames import get_shuffle_partitions
from scrubline.sources.tables import ROW_NUMBER_COL

SAMPLE_FRACTION = 0.01
SKEW_THRESHOLD_ROWS = 2000
ROWS_PER_SALT = 500

# Any key outside this many most frequent keys accounts for at most 0.1% of the rows.
MAX_SKEWED_KEYS = 1000

_SALT_COL = "_salt"


def even_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (ROW_NUMBER_COL,),
    census: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``other``, broadcasting ``other`` if it is small and salting otherwise.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: columns of ``rows`` hashed to derive the salt. They should vary within each join key.
        census: a cheaper DataFrame to sample, with about the same key distribution as ``rows``, such as their source
            table. It only affects salting and cannot change the result.
    """
    if fits_broadcast(other):
        return rows.join(
            other, list(keys), how
        )  # Spark uses the same size estimate and broadcasts automatically.
    sample = (
        (rows if census is None else census)
        .select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
    )
    return salted_join(rows, other, keys, how, spread_by=spread_by, sample=sample)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    sample: DataFrame,
) -> DataFrame:
    """Run a shuffle join that salts skewed keys in ``rows`` and replicates their matches in ``other`` per salt.

    Skew is detected from ``sample``, which holds ``SAMPLE_FRACTION`` of the rows. The salt is a hash of ``spread_by``
    rather than a random number, so partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copied partners more than once"
        )
    salt_counts = _compute_salt_counts(sample, keys)
    if not salt_counts:
        return rows.join(other.hint("merge"), list(keys), how)
    dtypes = dict(rows.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    )
    skewed_hashes = ", ".join(f"{value}L" for value in salt_counts)
    map_entries = ", ".join(
        f"{value}L, {count}" for value, count in salt_counts.items()
    )
    num_salts_sql = (
        f"IF({key_hash} IN ({skewed_hashes}), map({map_entries})[{key_hash}], 1)"
    )
    salted_df = rows.withColumn(
        _SALT_COL, expr(f"pmod(hash({', '.join(spread_by)}), {num_salts_sql})")
    )
    replicated_df = other.withColumn(
        _SALT_COL, expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT_COL], how).drop(
        _SALT_COL
    )


def find_skewed_keys(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed key's ``xxhash64`` to its row count in ``sample``, a ``SAMPLE_FRACTION`` sample of the table."""
    key_counts = (
        sample.groupBy(xxhash64(*keys))
        .count()
        .filter(f"count >= {SKEW_THRESHOLD_ROWS * SAMPLE_FRACTION}")
    )
    return dict(key_counts.orderBy(desc("count")).take(MAX_SKEWED_KEYS))


def _compute_salt_counts(sample: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a salt count per skewed key, proportional to its rows so replication never costs more than it saves."""
    max_salts = 4 * get_shuffle_partitions(sample.sparkSession)
    return {
        key_hash: min(math.ceil(count / SAMPLE_FRACTION / ROWS_PER_SALT), max_salts)
        for key_hash, count in find_skewed_keys(sample, keys).items()
    }
