"""An exact word-level unigram model, used as a baseline for more complex language models.

Texts are ASCII-lowercased, split on ASCII whitespace and followed by one end-of-sequence (EOS) token. A token that
occurs c times among N training tokens, V of them distinct, has probability (c + 0.5) / (N + 0.5 * (V + 1)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from scrubline.llm.arrays import Words
from scrubline.llm.columns import unique_column_name, text_of, expand_struct
from scrubline.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    apply_text_udf,
    slice_text_batches,
)
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

# The most frequent words are broadcast for a map-side lookup. Together these limits keep the broadcast below 25 MB.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_BYTES = 32


@dataclass(frozen=True)
class WordModel:
    """A unigram model: the materialized ``word`` and ``count`` table, and the number of training texts."""

    counts: DataFrame
    texts: int

    def score(self, docs: DataFrame, max_common: int = MAX_COMMON_WORDS) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` to ``docs``, and drop ``text``.

        Up to ``max_common`` frequent words are broadcast and the rest are joined to their counts, so the limit affects
        performance but not the result.

        Null or empty texts are scored as a single EOS token, and long texts are not truncated. Every row is scored,
        including duplicates. Empty input produces no rows, and the new columns overwrite existing columns of the same
        name.
        """
        train_words, vocabulary_size = self.counts.selectExpr(
            "ifnull(sum(count), 0)", "count(*)"
        ).first()
        train_tokens = train_words + self.texts
        log_normalizer = math.log10(
            train_tokens + 0.5 * (vocabulary_size + (self.texts > 0) + 1)
        )

        id_col, common_col, rare_col = (
            unique_column_name(docs, name) for name in ("row", "local", "joined")
        )
        scanned = docs.withColumn(
            common_col, _lookup_common_words(docs, self._commonest(max_common))
        ).drop("text")
        scanned = stage(
            scanned.withColumn(id_col, monotonically_increasing_id()), "words"
        )
        rare_words = scanned.select(
            col(id_col).alias("row"), explode(col(common_col)["rare"]).alias("word")
        )
        sums = struct(
            count("*").alias("known"), F.sum(log10(2 * col("count") + 1)).alias("gain")
        )
        rare_stats = (
            even_join(rare_words, self.counts, ["word"], "inner", spread_by=["row"])
            .groupBy("row")
            .agg(sums)
        )

        def sum_field(field: str, eos_value: float) -> Column:
            return (
                col(common_col)[field]
                + coalesce(col(rare_col)[field], lit(0))
                + eos_value
            )

        n_tokens = col(common_col)["words"] + 1
        # A token's gain is its log-probability minus that of an out-of-vocabulary token.
        log_prob = sum_field("gain", math.log10(2 * self.texts + 1)) + n_tokens * (
            math.log10(0.5) - log_normalizer
        )
        result = struct(
            n_tokens.alias("n_tokens"),
            sum_field("known", int(self.texts > 0)).alias("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            log_prob.alias("log10_probability"),
        )
        scanned = scanned.withColumn(common_col, col(common_col).dropFields("rare"))
        return expand_struct(
            scanned.join(rare_stats.toDF(id_col, rare_col), id_col, "left"), result
        ).drop(id_col, common_col, rare_col)

    def _commonest(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent short words, taking whole frequency buckets to avoid a sort."""
        short_words = self.counts.filter(octet_length("word") <= MAX_COMMON_BYTES)
        bucket = floor(4 * log2("count"))
        histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
        top_buckets = [
            row[0]
            for row, total in zip(histogram, accumulate(row[1] for row in histogram))
            if total <= limit
        ]
        return short_words.filter(
            bucket >= top_buckets[-1] if top_buckets else lit(False)
        ).toArrow()


def train_word_model(docs: DataFrame) -> WordModel:
    """Train a unigram model on ``text``. Null or empty texts add only an EOS token, and duplicate rows all count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            yield words.vocabulary, np.bincount(words.codes)

    counts = map_batches(
        docs.select(text_of().alias("text")), count_words, "word string, count bigint"
    )
    return WordModel(
        stage(counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"),
        docs.count(),
    )


def _lookup_common_words(docs: DataFrame, common_counts: pa.Table) -> Column:
    """Return a struct of each text's word count, the count and total gain of its common words, and its rare words."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        common_counts.combine_chunks()
    )

    def lookup_batch(texts: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts))
        indices = pc.index_in(
            words.vocabulary, broadcast_counts.value["word"].cast(words.vocabulary.type)
        )
        counts = broadcast_counts.value["count"].take(indices).fill_null(0).to_numpy()
        n_known = words.totals(counts > 0)
        rare = words.vocabulary.take(words.codes[(counts == 0)[words.codes]])
        offsets = np.append(0, np.cumsum(words.counts - n_known))
        return (
            words.counts,
            n_known,
            words.totals(np.log10(2 * counts + 1)),
            pa.ListArray.from_arrays(offsets, rare),
        )

    return apply_text_udf(
        lookup_batch,
        "words bigint, known bigint, gain double, rare array<string>",
        text_of(),
    )
