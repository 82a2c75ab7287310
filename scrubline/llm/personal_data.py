"""Detect PII by matching well-formed identifiers, then bootstrapping from the words that precede them.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the *seeds*. The one to three words
before a seed or any other candidate identifier are its context *patterns*. Confidence is propagated over the
bipartite graph of patterns and identifiers, as in Snowball (Agichtein and Gravano, 2000): a pattern is scored from
the identifiers it precedes, and an identifier takes the score of its best pattern. For example, "call me at" is
learned from international phone numbers and then detects local ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from scrubline.llm.arrays import (
    WORD_NORMALIZATION_TABLE,
    tokenize_normalized,
    hash_strings,
    hash_windows,
)
from scrubline.llm.bloom import build_bloom_filter, share
from scrubline.llm.columns import (
    document_key,
    select_keyed_texts,
    unique_column_name,
    text_of,
    expand_struct,
)
from scrubline.llm.spans import SPANS_TYPE, Span, build_coverage_mask, redact
from scrubline.llm.tasks import Columns, map_batches, apply_text_udf, slice_text_batches
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

PII_TYPES = ("email", "ip", "card", "phone")
PATTERN_WORDS = (1, 2, 3)

# The seed regexes are written to backtrack at most once per character on any input.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PII_HINT_CHARS = re.compile(r"[0-9@(\[]")

# Matches obfuscated emails, digit sequences, and tokens containing a digit or @, with no maximum length. The last
# branch consumes non-matching colon-separated chains, since the search would otherwise restart after each colon.
_IDENTIFIER = re.compile(
    r"""(?<![\w@.+-]) (?: (?P<identifier>
          [\w.+-]++ \ ?[(\[]at[)\]]\ ? [\w-]++ (?: (?: \. | \ ?[(\[]dot[)\]]\ ? ) [\w-]++ )+
        | \(?[0-9] (?: [\ ().-]{0,2} [0-9] ){6,}
        | (?=[\w@]) (?=[\w.:-]*[0-9@]) [\w@] [\w.:@-]{4,} \w
    ) (?![\w@]) | [\w@] (?: [\w.@-]*+ : )++ )""",
    re.VERBOSE,
)
_DATE_OR_QUANTITY = re.compile(
    r"\d{4}-\d\d-\d\d.* | \d\d?[.-]\d\d?[.-]\d{2,4} | \d\d?(:\d\d)+\w* | \d+\.\d+ | \d{1,4}-?[^\W\d]+",
    re.VERBOSE,
)

_PATTERN_TYPE = "struct<key: bigint, words: string>"
_MENTION_TYPE = f"struct<start: bigint, end: bigint, seed_kind: string, value: string, patterns: array<{_PATTERN_TYPE}>>"
_SCAN_SCHEMA = f"base_spans {SPANS_TYPE}, mentions array<{_MENTION_TYPE}>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for accepting a context pattern.

    Attributes:
        iterations: maximum rounds of confidence propagation from identifiers to patterns and back.
        min_support: minimum number of distinct known identifiers of one kind that a pattern must precede.
        min_confidence: minimum pattern score: the summed confidence of those identifiers, divided by one plus the
            number of distinct identifiers that the pattern precedes.
        min_specificity: minimum fraction of the pattern's corpus occurrences that are followed by an identifier.
            This excludes common words such as "the".
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2


@dataclass(frozen=True)
class PersonalDataResult:
    """Result of :func:`find_personal_data`.

    Attributes:
        documents: one row per input row, with ``doc_id``, ``text_hash``, ``base_spans`` (the seeds) and
            ``added_spans`` (every mention of a discovered identifier, regardless of its context).
        patterns: the accepted patterns, with ``key``, ``words``, ``kind`` and ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame

    def redact(self, docs: DataFrame) -> DataFrame:
        """Mask all detected spans in ``text`` of the scanned documents, leaving everything else unchanged."""
        temp_col = unique_column_name(docs, "found")
        spans = self.documents.select(
            "doc_id", "text_hash", concat("base_spans", "added_spans").alias("spans")
        )
        detections = stage(
            spans.filter("size(spans) > 0")
            .distinct()
            .select(struct("*").alias(temp_col)),
            "spans",
        )
        joined = docs.join(
            detections,
            [
                value.eqNullSafe(col(temp_col)[key])
                for key, value in document_key().items()
            ],
            "left",
        )
        masked = redact(
            when(col(temp_col).isNotNull(), text_of()), col(temp_col)["spans"]
        )
        return joined.withColumn("text", coalesce(masked, "text")).drop(temp_col)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PersonalDataResult:
    """Detect PII in all documents. Texts are scanned twice; only mentions are shuffled, never the texts.

    Seeds are the leftmost non-overlapping matches of each kind that pass validation: IP octets up to 255, cards of
    12 to 19 digits with a Luhn check digit, phones of 9 to 15 digits after a plus. A discovered identifier takes the
    kind of its best pattern, with ties going to the alphabetically last kind, and never overlaps a seed.

    Null and empty texts have no spans, and long texts are not truncated. Every row gets a result, even with a null
    or duplicate id. Repeated identifiers count once. Other columns are not read, and empty input produces two empty
    DataFrames.
    """
    scan = apply_text_udf(
        lambda texts: zip(*map(_extract_mentions, texts.to_pylist())),
        _SCAN_SCHEMA,
        col("text"),
    )
    scanned = expand_struct(select_keyed_texts(docs), scan).drop("text")
    scanned = stage(
        scanned.withColumn("row", monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row", inline("mentions"))
    seeds = mentions.filter("seed_kind IS NOT NULL").selectExpr(
        "value", "seed_kind AS kind", "1D AS confidence"
    )
    patterns, identifiers = _bootstrap_patterns(
        _build_pattern_graph(docs, mentions, config), seeds, config
    )

    discovered = even_join(
        mentions.filter("seed_kind IS NULL"),
        identifiers,
        ["value"],
        "inner",
        spread_by=["row"],
    )
    added_spans = discovered.groupBy("row").agg(
        sort_array(collect_list(struct("kind", "start", "end"))).alias("added")
    )
    documents = scanned.join(added_spans, "row", "left")
    return PersonalDataResult(
        documents.selectExpr(
            "doc_id", "text_hash", "base_spans", "ifnull(added, array()) AS added_spans"
        ),
        patterns,
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the (``key``, ``value``) edges of the candidate patterns, with each pattern's ``words`` and ``degree``."""
    edges = stage(
        mentions.select("value", inline("patterns"))
        .groupBy("key", "words", "value")
        .count(),
        "edges",
    )
    patterns = edges.groupBy("key").agg(
        count("*").alias("degree"), F.sum("count").alias("mentions")
    )
    patterns = stage(patterns.filter(col("degree") >= config.min_support), "patterns")
    is_specific = col("mentions") >= config.min_specificity * coalesce(
        "occurrences", lit(0)
    )
    patterns = (
        patterns.join(_count_pattern_occurrences(docs, patterns), "key", "left")
        .filter(is_specific)
        .select("key", "degree")
    )
    graph = even_join(
        edges.drop("count"),
        stage(patterns, "patterns"),
        ["key"],
        "inner",
        spread_by=["value"],
    )
    return stage(graph, "graph")


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's occurrences in the corpus, using a Bloom filter to skip most other n-grams."""
    bloom_filter = build_bloom_filter(
        patterns.selectExpr("key AS high", "key AS low"), patterns.count(), error=1e-4
    )
    get_filters = share(docs.sparkSession, [bloom_filter])

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            for size in PATTERN_WORDS:
                keys, counts = np.unique(
                    words.windows(size)[0].view(np.int64), return_counts=True
                )
                is_candidate = get_filters()[0].contains(keys, keys)
                yield keys[is_candidate], counts[is_candidate]

    counts = map_batches(
        docs.select(text_of().alias("text")), count_ngrams, "key bigint, count bigint"
    )
    return counts.groupBy("key").agg(F.sum("count").alias("occurrences"))


def _bootstrap_patterns(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and the identifiers they precede, each with ``kind`` and ``confidence``."""

    def select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select(*keys, "best.*")
        )

    known_identifiers = seeds = stage(select_most_confident(seeds, "value"), "seeds")
    for _ in range(max(config.iterations, 1)):
        grouped_edges = even_join(
            graph, known_identifiers, ["value"], "inner", spread_by=["key"]
        ).groupBy("key", "words", "degree", "kind")
        # Decimal sums are order-independent, so accepting a pattern at the threshold does not depend on partitioning.
        confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)")).cast("double")
        scored = grouped_edges.agg(
            count("*").alias("support"),
            (confidence_sum / (col("degree") + 1)).alias("confidence"),
        )
        is_accepted = (col("support") >= config.min_support) & (
            col("confidence") >= config.min_confidence
        )
        patterns = stage(
            select_most_confident(scored.filter(is_accepted), "key", "words"),
            "patterns",
        )
        matched_edges = even_join(
            graph.select("key", "value"),
            patterns,
            ["key"],
            "inner",
            spread_by=["value"],
        )
        identifiers = stage(
            select_most_confident(matched_edges, "value"), "identifiers"
        )
        if identifiers.isEmpty():
            break
        known_identifiers = select_most_confident(
            seeds.unionByName(identifiers), "value"
        )
    return patterns, identifiers


def _extract_mentions(text: str) -> tuple[list[Span], list[tuple]]:
    """Return a text's seed spans, and all seed and candidate mentions with their context patterns."""
    if not _PII_HINT_CHARS.search(text):
        return [], []
    seeds = list(_find_seed_spans(text))
    seed_mask = build_coverage_mask(text, seeds)
    candidates = [
        (None, *match.span())
        for match in _IDENTIFIER.finditer(text)
        if match["identifier"]
        and seed_mask.find(1, *match.span()) < 0
        and not _DATE_OR_QUANTITY.fullmatch(match[0])
    ]
    mentions = sorted(seeds + candidates, key=lambda span: span[1])
    # Every mention contains at least one word, so an n-word pattern never needs to look back more than n mentions.
    context_starts = [0] * max(PATTERN_WORDS) + [start for _, start, _ in mentions]
    return seeds, [
        (
            start,
            end,
            kind,
            text[start:end].lower(),
            _extract_context_patterns(text[context_start:start]),
        )
        for (kind, start, end), context_start in zip(mentions, context_starts)
    ]


def _extract_context_patterns(preceding_text: str) -> list[tuple[int, bytes]]:
    words = (
        preceding_text.encode()
        .translate(WORD_NORMALIZATION_TABLE)
        .rsplit(maxsplit=max(PATTERN_WORDS))
    )
    phrases = [words[-size:] for size in PATTERN_WORDS if size <= len(words)]
    keys = (
        hash_windows(hash_strings(phrase), len(phrase)).view(np.int64).item()
        for phrase in phrases
    )
    return list(zip(keys, map(b" ".join, phrases)))


def _find_seed_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
        min_start = match.end() if start < match.start() else match.start()
    for match in _IP_PATTERN.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
