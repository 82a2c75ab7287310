"""Run each corpus operator on a folder's full tables, returning a summary row per document or page to compare runs.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, sha2, struct

from scrubline.llm import mixing, personal_data, secret_scan
from scrubline.llm.byte_model import train_byte_model
from scrubline.llm.decontamination import find_contamination
from scrubline.llm.filter_audit import audit_filter_orders, evaluate_filters
from scrubline.llm.jaccard_join import find_similar_groups
from scrubline.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from scrubline.llm.near_dedup import find_near_duplicate_groups
from scrubline.llm.quality import assess_quality
from scrubline.llm.spans import count_spans, format_spans
from scrubline.llm.token_files import read_tokens, get_tokenizer_path, write_tokens
from scrubline.llm.url_filter import classify_urls
from scrubline.llm.word_model import train_word_model
from scrubline.sources.inputs import InputFolder
from scrubline.sources.storage import scratch

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's seed PII counts by kind, a hash of those spans, and all seed and discovered spans."""
    detections = personal_data.find_personal_data(
        _read_documents(spark, source)
    ).documents
    return _build_span_report(
        detections, personal_data.PII_TYPES, personal_data.PII_TYPES
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams, and a hash of the matching items."""
    contamination = find_contamination(
        _read_documents(spark, source), InputFolder(spark, source).scan("benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines seen in earlier documents. Return each document's line counts, kept-text hash and hex bitmap."""
    docs = _read_documents(spark, source)
    deduplicated = apply_bitmaps(docs, compute_keep_bitmaps(docs))
    summary_exprs = (
        "sha2(kept_text, 256) AS kept_sha256",
        "hex(keep_bitmap) AS keep_bitmap",
    )
    return deduplicated.selectExpr("doc_id", "n_lines", "n_dropped", *summary_exprs)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's known-format secret counts by kind, their span hash, and all spans including assignments."""
    return _build_span_report(
        secret_scan.find_secrets(_read_documents(spark, source)),
        secret_scan.SECRET_PATTERNS,
        secret_scan.SECRET_KINDS,
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word statistics, whether it is kept, and the fraction of text removed by line rules."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(_read_documents(spark, source)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "lost_share"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under the word model (``base_score``) and byte model (``score``).

    One fifth of the documents, selected by a checksum of the id, are held out from training. Documents with a null
    id are never held out.
    """
    held_out_expr = "crc32(string(doc_id)) % 5 <=> 1 AS held_out"
    docs = _read_documents(spark, source).selectExpr("doc_id", "text", held_out_expr)
    train_docs = docs.filter("NOT held_out")
    scored = train_word_model(train_docs).score(
        train_byte_model(train_docs).with_cost(docs)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10_probability").alias("base_score"),
        (-math.log10(2) * col("cost.bits")).alias("score"),
        "cost.bits_per_byte",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the smallest id in each document's connected component, at 85% similarity of three-word shingles."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, source), shingle=3, similarity=0.85
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and the amount sampled."""
    sizes = mixing.measure(_read_documents(spark, source))
    copy_counts = mixing.count_copies(sizes, compute_default_repetition_rates(sizes))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's host, path, applied ``URL_RULES`` entry and verdict. Unmatched pages are allowed."""
    rule_structs = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = spark.tvf.inline(array(*rule_structs)).toDF("verdict", "host", "path")
    pages = InputFolder(spark, source).scan("pages")
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write token files, then read back the position, count and checksum of each document's token ids."""
    return export_tokens(_read_documents(spark, source), target)


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Count kept, dropped and previously dropped documents per language, ordering of the five filters, and step."""
    return audit_filter_orders(
        evaluate_filters(_read_documents(spark, source)),
        InputFolder(spark, source).scan("labels"),
    )


def jaccard_components(spark: SparkSession, source: str) -> DataFrame:
    """Return the smallest id in each document's component, from an exact 90% Jaccard join on three-word shingles."""
    groups = find_similar_groups(
        _read_documents(spark, source), shingle=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def compute_default_repetition_rates(sizes: DataFrame) -> DataFrame:
    """Compute repetition rates for a mix of 150% of the corpus, using ``SOURCE_WEIGHTS`` and a 2x cap per source."""
    return mixing.compute_sampling_rates(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def export_tokens(
    docs: DataFrame, target: str | None = None, memory_bytes: int | None = None
) -> DataFrame:
    """Write token files for ``docs`` to ``target`` (default: scratch space), then decode them to build an index."""
    output_dir = target or (scratch(docs.sparkSession, "tokens") / "blocks").uri
    write_tokens(
        docs,
        output_dir,
        get_tokenizer_path(TOKENIZER),
        END_ID,
        memory_bytes=memory_bytes,
    )
    return read_tokens(docs.sparkSession, output_dir, with_ids=False)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return InputFolder(spark, source).scan("documents")


def _build_span_report(
    detections: DataFrame, base_kinds: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    base_spans = col("base_spans")
    return detections.select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans, kinds), 256).alias("base_sha256"),
        format_spans(concat(base_spans, "added_spans"), kinds).alias("spans"),
    )
