"""Detect benchmark contamination in a corpus, using one Aho-Corasick automaton and a single scan of each text.

Both sides are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A *window* is a run of consecutive words from a test question or answer. The automaton in ``word_automaton`` generates
candidate windows, whose 64-bit hashes are checked against the benchmark's: by binary search during the scan if those
are small enough to broadcast, and with a join otherwise. Neither path shuffles or stores any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
    translate,
)

from scrubline.llm.arrays import to_list_array, expand_ranges
from scrubline.llm.bloom import build_bloom_filter, share
from scrubline.llm.columns import (
    document_key,
    select_keyed_texts,
    filter_by_keys,
    unique_column_name,
    text_of,
    expand_struct,
)
from scrubline.llm.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    broadcast_with_worker_cache,
)
from scrubline.llm.word_automaton import (
    ITEM_SCHEMA,
    SYMBOLS,
    WordAutomaton,
    describe_items,
    with_offsets,
)
from scrubline.operators.frames import with_column_evaluated_once
from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

WINDOW = 10

# Broadcast threshold for a benchmark's window hashes and item ids.
MAX_WINDOW_BYTES = 1 << 26

# Above this many patterns, the automaton's alphabet is halved, which caps it at 1.1 million patterns.
MAX_PATTERNS = 1 << 21

_PLACE = ("first", "length", "start", "end")
_PASSAGE = "struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>"
_FINDINGS = (
    f"n_words bigint, n_hit bigint, items array<string>, passages array<{_PASSAGE}>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    max_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Find the benchmark passages contained in each document.

    Args:
        benchmark: a table with ``item_id`` and the text columns in ``fields``, such as a question and its answer.
        window: the window size in words. A shorter field with at least one word is treated as a single window.
        max_bytes: the broadcast threshold. A larger window table is joined instead, with the same result.

    Returns:
        One row per input row, with ``doc_id``, ``text_hash`` and ``n_words``; ``n_hit``, the number of words covered by
        a matching window; ``items``, the matching item ids as sorted strings; and ``passages``, each run of matched
        words with its ``start`` and ``end`` as code point offsets into the original text.

        On both sides, null and empty texts have no words and long texts are not truncated. A window shared by several
        items matches all of them; an item with a null id matches words but is not listed. Duplicate items count once,
        and duplicate documents each get a row. Other columns are not read. An empty benchmark matches nothing, and an
        empty corpus returns no rows.
    """
    index = _BenchmarkIndex.of(benchmark, fields, window)
    texts = select_keyed_texts(docs)
    return (
        index.by_join(texts)
        if index.size > max_bytes
        else expand_struct(texts, index.by_broadcast()).drop("text")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW,
    max_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, leaving all columns unchanged."""
    index = _BenchmarkIndex.of(benchmark, fields, window)
    if index.size > max_bytes:
        contaminated_keys = (
            index.by_join(select_keyed_texts(docs))
            .filter("n_hit > 0")
            .select(*document_key())
        )
        return filter_by_keys(
            docs, document_key(), stage(contaminated_keys, "contaminated"), "left_anti"
        )
    name = unique_column_name(docs, "findings")
    return (
        with_column_evaluated_once(docs, name, index.by_broadcast())
        .filter(col(name)["n_hit"] == 0)
        .drop(name)
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A benchmark's automaton, its ``windows`` table (``hash``, ``item``) and that table's ``size`` in bytes."""

    automaton: Callable[[], WordAutomaton]
    windows: DataFrame
    size: int

    @classmethod
    def of(
        cls, benchmark: DataFrame, fields: Sequence[str], window: int
    ) -> _BenchmarkIndex:
        texts = explode(array(*map(text_of, fields)))
        items = benchmark.select(
            col("item_id").cast("string").alias("item"), texts.alias("text")
        )
        item_features = apply_text_udf(
            partial(describe_items, window=window), ITEM_SCHEMA, col("text")
        )
        items = stage(
            expand_struct(items, item_features).drop("text").filter("length > 0"),
            "items",
        )
        size_expr = (
            "ifnull(sum(size(windows) * (12L + ifnull(octet_length(item), 0))), 0)"
        )
        size_bytes, lengths = items.selectExpr(size_expr, "collect_set(length)").first()

        n_symbols, patterns = (
            len(SYMBOLS),
            items.selectExpr("explode(patterns) AS pattern").distinct(),
        )
        if len(collected := patterns.limit(MAX_PATTERNS + 1).toArrow()) > MAX_PATTERNS:
            n_symbols //= 2
            collected = (
                patterns.select(translate("pattern", SYMBOLS, 2 * SYMBOLS[:n_symbols]))
                .distinct()
                .toArrow()
            )

        def build_automaton(table: pa.Table) -> WordAutomaton:
            return WordAutomaton(
                (pattern.as_py() for pattern in table[0]), n_symbols, lengths
            )

        windows = items.selectExpr("explode(windows) AS hash", "item")
        return cls(
            broadcast_with_worker_cache(
                benchmark.sparkSession, build_automaton, collected
            ),
            windows,
            size_bytes,
        )

    def by_broadcast(self) -> Column:
        """Match the ``text`` column against the broadcast windows and return the results as a struct column."""

        def to_arrays(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
            return table["hash"].to_numpy(), table["item"].combine_chunks()

        automaton = self.automaton
        lookup = broadcast_with_worker_cache(
            self.windows.sparkSession,
            to_arrays,
            self.windows.distinct().toArrow().sort_by("hash"),
        )

        def scan(texts: pa.Array) -> Columns:
            (word_counts, candidates), (hashes, items) = (
                automaton().scan(texts),
                lookup(),
            )
            low, high = (
                np.searchsorted(hashes, candidates["hash"].to_numpy(), side)
                for side in ("left", "right")
            )
            hits = candidates.append_column(
                "items",
                to_list_array(items.take(expand_ranges(low, high - low)), high - low),
            )
            return word_counts, *_summarize_hits(
                _group_windows_by_text(hits.filter(high > low), texts)
            )

        return apply_text_udf(scan, _FINDINGS, text_of())

    def by_join(self, docs: DataFrame) -> DataFrame:
        """Match keyed texts against the windows with a join and return their keys and results.

        A size-bounded Bloom filter removes most false-positive candidates before the join.
        """
        bloom = build_bloom_filter(
            self.windows.selectExpr("hash AS high", "hash AS low"),
            self.windows.count(),
            error=1e-3,
        )
        automaton = self.automaton
        filters = share(docs.sparkSession, [bloom])

        def scan(texts: pa.Array) -> Columns:
            word_counts, candidates = automaton().scan(texts)
            hashes = candidates["hash"].to_numpy()
            return word_counts, _group_windows_by_text(
                candidates.filter(filters()[0].contains(hashes, hashes)), texts
            )

        candidate_type = "struct<first: bigint, length: bigint, hash: bigint, start: bigint, end: bigint>"
        scanned = expand_struct(
            docs,
            apply_text_udf(
                scan, f"n_words bigint, proposed array<{candidate_type}>", col("text")
            ),
        )
        scanned = stage(
            scanned.drop("text").withColumn("row", monotonically_increasing_id()),
            "proposals",
        )

        windows = stage(self.windows.distinct(), "windows")
        hits = even_join(
            scanned.select("row", inline("proposed")),
            windows,
            ["hash"],
            "inner",
            spread_by=["row"],
        )
        hits = hits.groupBy("row").agg(
            collect_list(struct(*_PLACE, array("item").alias("items"))).alias("hits")
        )
        doc_hits = scanned.join(hits, "row", "left").select(
            *document_key(), "n_words", "hits"
        )
        summarize = partial(
            map, lambda batch: (*batch.columns[:-1], *_summarize_hits(batch["hits"]))
        )
        return map_batches(
            doc_hits, summarize, f"doc_id bigint, text_hash bigint, {_FINDINGS}"
        )


def _group_windows_by_text(windows: pa.Table, texts: pa.Array) -> pa.Array:
    """Return one list of structs per text, containing its windows and their offsets."""
    spans = with_offsets(windows, texts)
    fields = [column.combine_chunks() for column in spans.columns[1:]]
    counts = np.bincount(spans["row"].to_numpy(), minlength=len(texts))
    return to_list_array(
        pa.StructArray.from_arrays(fields, spans.column_names[1:]), counts
    )


def _summarize_hits(hits: pa.Array) -> Iterable[Sequence]:
    """Compute ``n_hit``, ``items`` and ``passages`` for each text by merging its overlapping or adjacent matches."""

    def summarize(windows: list[dict]) -> tuple[int, list[str], list[tuple]]:
        passages: list[list[int]] = []
        for first_word, length, start, end in sorted(map(itemgetter(*_PLACE), windows)):
            if not passages or first_word > passages[-1][0] + passages[-1][1]:
                passages.append([first_word, length, start, end])
            elif end > passages[-1][3]:
                passages[-1][1], passages[-1][3] = (
                    first_word + length - passages[-1][0],
                    end,
                )
        items = {item for window in windows for item in window["items"]} - {None}
        return (
            sum(length for _, length, _, _ in passages),
            sorted(items),
            list(map(tuple, passages)),
        )

    return zip(
        *(
            summarize(windows) if windows else (0, [], [])
            for windows in hits.to_pylist()
        )
    )
