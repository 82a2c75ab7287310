"""Corpus pipeline from raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages except the last
preserve the input columns, regardless of their names, and every stage accepts an empty DataFrame. Long texts are never
truncated.

Stages that run Python code lower the session's Arrow batch size. Executors and their Python workers retain the memory
allocated for their largest batch, which accumulates across chained stages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scrubline.llm import mixing
from scrubline.llm.decontamination import drop_contaminated
from scrubline.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from scrubline.llm.quality import clean_documents
from scrubline.llm.queries import export_tokens, compute_default_repetition_rates
from scrubline.sources.inputs import InputFolder
from scrubline.sources.storage import stage_result

ARROW_BATCH_BYTES = 1 << 21

# Earlier stages leave several Python workers per core, and each keeps its own cache of word ids.
WORD_MEMORY_BYTES = 64 << 20


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and documents that fail the quality rules, and recompute ``n_chars`` if present.

    Null and empty texts are dropped. Duplicate rows and nulls in other columns do not affect filtering.
    """
    _configure_arrow_batch_size(spark)
    cleaned_docs = clean_documents(docs)
    return (
        cleaned_docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates that share 80% of their five-word shingles, keeping the smallest id (nulls last).

    Exact duplicate rows are reduced to one. Texts without words never match another text.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle=5, similarity=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    _configure_arrow_batch_size(spark)
    return drop_contaminated(docs, InputFolder(spark, sf_dir).scan("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their id; null is a separate source."""
    return mixing.mix(docs, compute_default_repetition_rates(mixing.measure(docs)))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows, including copies, to token files and return the index. A null text yields only the end token."""
    _configure_arrow_batch_size(spark)
    return export_tokens(docs, target, WORD_MEMORY_BYTES)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token file index.

    Each stage's output is written as Parquet to the shared checkpoint folder and read back by the next stage. Token
    files are written to the new folder ``target``; if it is omitted, they only exist for the application's lifetime.
    """
    docs = InputFolder(spark, sf_dir).scan("documents")
    *transform_stages, (_, export) = STAGES
    for name, transform in transform_stages:
        docs = stage_result(spark, name, partial(transform, spark, docs, sf_dir))
    return export(spark, docs, sf_dir, target)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size. It is not restored because stages are evaluated lazily, at write time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
