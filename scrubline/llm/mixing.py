"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, and each source's target determines its sampling rate. A document is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate. Sampling is
deterministic, so reruns and task retries give the same result. The source table is never collected to the driver,
since there may be one source per web domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from scrubline.llm.columns import (
    document_key,
    unique_column_name,
    text_of,
    expand_struct,
)
from scrubline.operators.joins import even_join
from scrubline.operators.running import with_running_totals, slice_by_range, with_rank
from scrubline.sources.storage import stage


def measure(docs: DataFrame) -> DataFrame:
    """Stage one row per document with ``doc_id``, ``source``, ``size`` (word count) and ``ticket`` (sampling hash).

    Null and empty texts have size 0, and long texts are not truncated. Duplicate rows are counted separately and share
    the same hash.
    """
    word_count = regexp_count(text_of(), lit(r"[^ \t-\r]+")).cast("bigint")
    return stage(
        docs.select(
            "doc_id",
            col("source").cast("string"),
            word_count.alias("size"),
            _sampling_hash().alias("ticket"),
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = with_rank(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight_index = expr(f"int((place - 1) % {len(cycle)})")
    return ranked.select("source", get(lit(list(cycle)), weight_index).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return the ``source_size``, ``target``, sampling ``rate`` and ``seed`` of each source.

    Args:
        sizes: the output of :func:`measure`.
        weights: ``source`` and ``weight``. Null is treated as a regular source. Multiple weights for a source are
            summed, and a source without a positive weight is excluded from the mix.
        budget: total word count of the mix, as a multiple of the corpus word count. Allocated to sources by weight.
        max_repeats: cap on each target, as a multiple of its source's size. The excess is redistributed to the other
            sources by weight until none exceeds its cap.
        seed: the sampling seed. A source meets its target in expectation, and the relative error shrinks as its
            document count grows.

    A source with no words has a target and rate of 0, and an empty corpus returns no rows.
    """
    sources = stage(
        sizes.select("source", "size")
        .unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL"),
        "sources",
    )
    words_per_weight = _solve_words_per_weight(sources, budget, max_repeats)
    target = least(
        col("source_size") * float(max_repeats), col("weight") * words_per_weight
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": rate, "seed": lit(seed)}
    ).drop("weight")


def count_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the output of :func:`measure` to ``rates`` by source and add each row's number of ``copies`` in the mix.

    Null is treated as a regular source, and sources missing from ``rates`` are dropped. Rows with the same id and text,
    null or not, share a sampling hash and are counted separately. Empty input returns no rows.
    """
    sizes_with_rates = expand_struct(
        _with_rates(sizes, rates, "plan"), col("plan")
    ).drop("plan")
    return sizes_with_rates.withColumn(
        "copies", _copies(col("ticket"), col("rate"), col("seed"))
    )


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each document the number of times given by :func:`count_copies`, preserving all columns regardless of name.

    Null, empty and long texts are sampled like any other, and each duplicate row gets its own copies. Empty input
    returns no rows.
    """
    plan_col = unique_column_name(docs, "plan")
    num_copies = _copies(_sampling_hash(), col(plan_col)["rate"], col(plan_col)["seed"])
    return (
        _with_rates(docs, rates, plan_col)
        .withColumn(plan_col, explode(array_repeat(lit(0), num_copies)))
        .drop(plan_col)
    )


def _sampling_hash() -> Column:
    return xxhash64(*document_key().values())


def _copies(sampling_hash: Column, rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(seed.cast("bigint"), sampling_hash), 11
    ) / float(1 << 53)
    return floor(rate).cast("int") + (uniform < rate - floor(rate)).cast("int")


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: float
) -> float:
    """Solve for the target word count per unit of weight of the sources that stay below their cap (water-filling).

    Sources reach their cap in order of size per weight. Assuming that exactly the first k are capped gives one
    candidate value for each k. None is an overestimate and the true value is among them, so it is their maximum.
    """
    (total_words,) = sources.agg(F.sum("source_size")).first()
    sort_keys = [col("source_size") / col("weight"), "source"]
    weighted_sources = slice_by_range(sources.filter("weight > 0"), [], sort_keys)
    running_totals = with_running_totals(
        weighted_sources, {"sizes": "source_size", "weights": "weight"}
    )
    remaining_budget = float(budget * (total_words or 0)) - float(max_repeats) * expr(
        "sizes - source_size"
    )
    (words_per_weight,) = running_totals.agg(
        F.max(remaining_budget / expr("weights_total - weights + weight"))
    ).first()
    return words_per_weight or 0.0


def _with_rates(df: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
    """Add per-source rates as the struct ``output_col``, by broadcast join for few sources or salted join for many."""
    join_key = coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )
    keyed_rows = df.select(join_key, "doc_id", struct("*").alias("row"))
    keyed_rates = rates.select(join_key, struct("*").alias("plan"))
    return even_join(
        keyed_rows, keyed_rates, ["key"], "inner", spread_by=["doc_id"]
    ).select("row.*", col("plan").alias(output_col))
