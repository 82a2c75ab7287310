"""Train a byte-level context-mixing model on a full corpus, and score texts in bits per byte.

The corpus is scanned once to compute exact byte n-gram counts. The predictor table and the mixer are both trained
from those counts, so the model does not depend on how the corpus is partitioned, and a passage repeated across many
documents is trained on once, weighted by its count. See :mod:`scrubline.llm.context_mixing` for the math.

No contexts are pruned. Frequent contexts are broadcast, and rare ones are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    floor,
    log2,
    struct,
    xxhash64,
)

from scrubline.llm.arrays import (
    unflatten_strings,
    find_equal_runs,
    flatten_strings,
    expand_ranges,
)
from scrubline.llm.columns import unique_column_name, text_of
from scrubline.llm.context_mixing import (
    ContextConfig,
    MixerLearner,
    Predictors,
    extract_byte_grams,
    compute_code_lengths,
    split_nibbles,
    compute_node_log_odds,
)
from scrubline.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    apply_text_udf,
    broadcast_with_worker_cache,
    slice_text_batches,
)
from scrubline.operators.joins import even_join
from scrubline.sources.storage import scratch, short_lived_scratch, stage

GRAMS_PER_LEARNER = 200_000
GRAMS_PER_STEP = 1024

_GRAMS_PER_STRIPE = 10_000
_SCORE_SCHEMA = "bits double, bits_per_byte double"
_OPPOSITE_FOLD = {"even": "odd", "odd": "even"}


@dataclass(frozen=True)
class ByteModel:
    """A trained model. Frequent contexts are held in ``checks`` and ``odds``; all others are stored in ``rare``."""

    contexts: ContextConfig
    checks: np.ndarray
    odds: np.ndarray
    weights: np.ndarray
    refinements: np.ndarray
    rare: DataFrame

    def with_cost(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add a ``cost`` struct with the ``bits`` and ``bits_per_byte`` of each ASCII-lowercased text.

        Each text is joined to only the rare contexts it contains, so the model may be of any size. The cost depends
        only on the text, and duplicate rows are each scored. The end-of-text marker counts as one byte and is the only
        cost of a null or empty text. Long texts are not truncated, empty input yields no rows, and any existing
        ``cost`` column is replaced.
        """
        spark, text = docs.sparkSession, text_of(column)
        get_predictors = self._broadcast(spark, self.checks, self.odds)
        parameters = (self.weights, self.refinements)
        if self.rare.isEmpty():
            return docs.withColumn(
                "cost",
                apply_text_udf(
                    lambda texts: _score_texts(texts, get_predictors(), parameters),
                    _SCORE_SCHEMA,
                    text,
                ),
            )

        def score_batch(texts: pa.Array, entries: pa.Array) -> pa.Array:
            chunks = []
            for batch in slice_text_batches(
                [pa.record_batch({"text": texts, "entries": entries})]
            ):
                rare_contexts = pa.Table.from_struct_array(batch["entries"].flatten())
                cost = _score_texts(
                    batch["text"],
                    get_predictors().with_rare(
                        *_to_predictor_arrays(rare_contexts, "whole")
                    ),
                    parameters,
                )
                chunks.append(
                    pa.StructArray.from_arrays(cost, ["bits", "bits_per_byte"])
                )
            return pa.concat_arrays(chunks)

        key_col = unique_column_name(docs, "key")
        entries_col = unique_column_name(docs, "entries")
        entries_df = stage(
            _lookup_rare_contexts(
                docs.select(text.alias("text")), get_predictors, self.rare
            ),
            "entries",
        ).toDF(key_col, entries_col)
        joined_df = even_join(
            docs.withColumn(key_col, xxhash64(text)),
            entries_df,
            [key_col],
            spread_by=["spark_partition_id()"],
        )
        return joined_df.withColumn(
            "cost", arrow_udf(score_batch, _SCORE_SCHEMA)(text, entries_col)
        ).drop(key_col, entries_col)

    def _broadcast(
        self, spark: SparkSession, checks: np.ndarray, odds: np.ndarray
    ) -> Callable[[], Predictors]:
        config = self.contexts
        return broadcast_with_worker_cache(
            spark, lambda arrays: Predictors(config, *arrays), (checks, odds)
        )


def train_byte_model(
    docs: DataFrame, config: ContextConfig = ContextConfig()
) -> ByteModel:
    """Train a model on every byte of the ASCII-lowercased ``text`` column. No other column is read.

    A mixer trained on in-sample predictions would overfit to the longest context. To avoid this, texts are split
    into two folds by hash, and the mixer trains on each fold using the other fold's predictors.

    Null texts are treated as empty and contribute only an end-of-text marker. Duplicate rows are each counted. With
    empty input, every byte costs eight bits.
    """
    spark = docs.sparkSession
    contexts_dir = scratch(
        spark, "contexts"
    )  # Created outside the block because the returned model still reads it.
    with short_lived_scratch():
        grams_df = stage(_count_grams(docs, config.gram_mask), "grams")
        odds_df = _compute_context_odds(grams_df, config)
        odds_df.write.mode("append").parquet(contexts_dir.uri)
        frequent_contexts, rare_df = _split_by_frequency(
            spark.read.schema(odds_df.schema).parquet(contexts_dir.uri),
            1 << config.slot_bits,
        )
        return ByteModel(
            config,
            *_to_predictor_arrays(frequent_contexts, "whole"),
            *_train_mixer(grams_df, config, frequent_contexts, rare_df),
            rare_df,
        )


def _count_grams(docs: DataFrame, mask: int) -> DataFrame:
    """Count each byte n-gram, after applying ``mask``, in the ``even`` and ``odd`` folds."""

    def count_partition_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            grams, starts, lengths = extract_byte_grams(pc.ascii_lower(batch["text"]))
            grams = grams.astype(np.int64)[expand_ranges(starts, lengths)]
            grams &= mask
            grams <<= 1
            grams |= np.repeat(batch["half"].to_numpy(), lengths)
            grams.sort()
            run_starts, counts = find_equal_runs(grams >> 1)
            odd_counts = np.add.reduceat(grams & 1, run_starts)
            yield grams[run_starts] >> 1, counts - odd_counts, odd_counts

    texts_df = docs.select(text_of().alias("text")).withColumn(
        "half", expr("tinyint(xxhash64(text) & 1)")
    )
    return _sum_fold_counts(
        map_batches(
            texts_df, count_partition_grams, "gram bigint, even bigint, odd bigint"
        ),
        "gram",
    )


def _compute_context_odds(grams_df: DataFrame, config: ContextConfig) -> DataFrame:
    """Compute each context's ``total`` count and its log-odds per fold (``even``, ``odd``) and overall (``whole``)."""
    find_contexts = ContextConfig(tuple(set(config.orders))).finder()

    def emit_cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            grams = batch["gram"].to_numpy().view(np.uint64)
            for cells in ((find_contexts(grams) << 4) | split_nibbles(grams)).reshape(
                -1, len(grams)
            ):
                yield cells, batch["even"], batch["odd"]

    def compute_stripe_odds(stripe: pa.Table) -> pa.Table:
        cells = stripe["cell"].to_numpy()
        contexts, context_indices = np.unique(cells >> 4, return_inverse=True)
        counts = np.zeros((2, len(contexts), 16), np.int64)
        counts[:, context_indices, cells & 15] = (
            stripe["even"].to_numpy(),
            stripe["odd"].to_numpy(),
        )
        counts_by_fold = {
            "even": counts[0],
            "odd": counts[1],
            "whole": counts.sum(axis=0),
        }
        offsets = 15 * np.arange(len(contexts) + 1)
        odds = {
            fold: unflatten_strings(
                compute_node_log_odds(fold_counts).tobytes(), offsets
            ).cast(pa.binary())
            for fold, fold_counts in counts_by_fold.items()
        }
        return pa.table(
            {"context": contexts, "total": counts_by_fold["whole"].sum(axis=1), **odds}
        )

    num_stripes = math.ceil((grams_df.count() or 1) / _GRAMS_PER_STRIPE)
    cell_counts_df = _sum_fold_counts(
        map_batches(grams_df, emit_cell_counts, "cell bigint, even bigint, odd bigint"),
        "cell",
    )
    cells_by_stripe = cell_counts_df.selectExpr(
        "*", f"pmod(xxhash64(cell >> 4), {num_stripes}) AS stripe"
    ).groupBy("stripe")
    return cells_by_stripe.applyInArrow(
        compute_stripe_odds,
        "context bigint, total bigint, even binary, odd binary, whole binary",
    )


def _split_by_frequency(
    odds_df: DataFrame, max_frequent: int
) -> tuple[pa.Table, DataFrame]:
    """Split contexts into frequent and rare, taking as many top frequency buckets as fit in ``max_frequent`` rows."""
    bucket = floor(4 * log2("total"))
    cumulative_count = 0
    for bucket_id, bucket_size in sorted(
        odds_df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count > max_frequent:
            return odds_df.filter(bucket > bucket_id).drop(
                "total"
            ).toArrow(), odds_df.filter(bucket <= bucket_id)
    return odds_df.drop("total").toArrow(), odds_df.limit(0)


def _to_predictor_arrays(
    table: pa.Table, odds_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the contexts and their log-odds in ``odds_col`` to the arrays that :class:`Predictors` expects."""
    return table["context"].to_numpy(), flatten_strings(
        table[odds_col].combine_chunks()
    )[0].view(np.int8).reshape(-1, 15)


def _score_texts(
    texts: pa.Array, predictors: Predictors, parameters: tuple[np.ndarray, np.ndarray]
) -> Columns:
    bits = compute_code_lengths(pc.ascii_lower(texts), predictors, *parameters)
    return bits, bits / (pc.binary_length(texts).to_numpy() + 1)


def _lookup_rare_contexts(
    texts_df: DataFrame, get_predictors: Callable[[], Predictors], rare_df: DataFrame
) -> DataFrame:
    """Collect the ``entries`` of ``rare_df`` that each text needs, keyed by text hash. Collisions only add extra entries."""

    def find_missing_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            grams, starts, lengths = extract_byte_grams(pc.ascii_lower(batch["text"]))
            positions, missing_contexts = get_predictors().missing(grams)
            text_indices = np.searchsorted(starts, positions, side="right") - 1
            in_bounds = positions < (starts + lengths)[text_indices]
            yield batch["key"].take(text_indices[in_bounds]), missing_contexts[
                in_bounds
            ]

    missing_df = map_batches(
        texts_df.withColumn("key", xxhash64("text")),
        find_missing_contexts,
        "key bigint, context bigint",
    ).distinct()
    matched_df = even_join(
        stage(missing_df, "asked"),
        rare_df.select("context", "whole"),
        ["context"],
        "inner",
        spread_by=["key"],
    )
    return matched_df.groupBy("key").agg(
        collect_list(struct("context", "whole")).alias("entries")
    )


def _train_mixer(
    grams_df: DataFrame,
    config: ContextConfig,
    frequent_contexts: pa.Table,
    rare_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition the n-grams into shards, train one learner per shard and merge the results.

    The target shard size is fixed, so the number of learners grows with the corpus. Each learner also receives the
    rare contexts of its n-grams.
    """

    def build_predictors(arrays_by_fold: dict) -> dict[str, Predictors]:
        return {
            fold: Predictors(config, *arrays) for fold, arrays in arrays_by_fold.items()
        }

    get_predictors = broadcast_with_worker_cache(
        grams_df.sparkSession,
        build_predictors,
        {
            fold: _to_predictor_arrays(frequent_contexts, fold)
            for fold in _OPPOSITE_FOLD
        },
    )

    def find_missing_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            positions, missing_contexts = get_predictors()["even"].missing(
                batch["gram"].to_numpy()
            )  # Both folds have the same slots.
            yield batch["learner"].take(positions), missing_contexts

    def train_shard(shard: pa.Table, rare_contexts: pa.Table) -> pa.Table:
        out_of_fold = {
            fold: get_predictors()[other_fold].with_rare(
                *_to_predictor_arrays(rare_contexts, other_fold)
            )
            for fold, other_fold in _OPPOSITE_FOLD.items()
        }
        learner = MixerLearner(config)
        for batch in (
            shard.sort_by("ticket").combine_chunks().to_batches(GRAMS_PER_STEP)
        ):
            for fold, predictors in out_of_fold.items():
                learner.learn(
                    batch["gram"].to_numpy().view(np.uint64),
                    batch[fold].to_numpy(),
                    predictors,
                )
        summary = learner.summary()
        return pa.table({"place": np.arange(len(summary)), "value": summary})

    num_learners = math.ceil((grams_df.count() or 1) / GRAMS_PER_LEARNER)
    sharded_df = grams_df.selectExpr(
        "*",
        "xxhash64(gram) AS ticket",
        f"pmod(xxhash64(gram), {num_learners}) AS learner",
    )
    missing_df = map_batches(
        sharded_df.select("learner", "gram"),
        find_missing_contexts,
        "learner bigint, context bigint",
    ).distinct()
    rare_by_learner = missing_df.join(
        rare_df.select("context", *_OPPOSITE_FOLD), "context"
    ).groupBy("learner")
    summaries_df = (
        sharded_df.groupBy("learner")
        .cogroup(rare_by_learner)
        .applyInArrow(train_shard, "place bigint, value double")
    )
    sums = summaries_df.groupBy("place").sum("value").toArrow()
    initial_learner = MixerLearner(config)
    merged_summary = initial_learner.summary()
    merged_summary[sums[0].to_numpy()] += sums[1].to_numpy()
    return initial_learner.parameters(merged_summary)


def _sum_fold_counts(counts_df: DataFrame, key_col: str) -> DataFrame:
    return counts_df.groupBy(key_col).agg(
        F.sum("even").alias("even"), F.sum("odd").alias("odd")
    )
