from __future__ import annotations

import re

import pytest

from scrubline.llm import decontamination
from scrubline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    lower_ascii,
    generate_random_strings,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

ITEM_COLUMNS = ("item_id", "text")


def reference_contamination(text, items, window):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize(("window", "max_bytes"), [(10, 1 << 20), (7, 500), (3, 0)])
def test_contamination_matches_brute_force_search(
    spark, monkeypatch, window, max_bytes
):
    monkeypatch.setattr(decontamination, "MAX_PATTERNS", max_bytes)
    fragments = ["a ", "A, ", "é\n", "é_", "a-"]
    items = list(
        enumerate(
            text
            for text in generate_random_strings(1, fragments, 40, 25)
            if len(text) > 10
        )
    )
    items += [
        items[0],
        (100, items[1][1]),
        (101, "two"),
        (77, None),
        (78, "?!"),
        (None, "x"),
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_random_strings(2, [*fragments, "a"], 300, 60)]
    docs_df = create_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df,
        create_df(spark, items, ITEM_COLUMNS),
        window=window,
        max_bytes=max_bytes,
    )
    assert collect_tuples(result_df, "doc_id", "n_words", "n_hit", "items") == [
        (doc_id, *reference_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    ]


def test_passage_offsets_index_original_text_of_long_document(spark):
    question = "Which river runs through the old town of Zürich in the north?"
    answer = "The Limmat"
    leaked_question = (
        "WHICH river -- runs through\nthe old town of Zürich in... the north"
    )
    text = f"😀 {generate_prose(1, 300_000)} {leaked_question}; {generate_prose(2, 20)} (the LIMMAT)"
    benchmark_df = create_df(
        spark, [(7, question, answer)], ("item_id", "question", "answer")
    )
    (row,) = find_contamination(
        create_df(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        leaked_question,
        "the LIMMAT",
    ]
    assert (row.n_hit, row["items"]) == (14, ["7"])


def test_drop_contaminated_preserves_duplicates_null_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, "fine"), (1, "fine"), (None, None), (2, "a Leak!")]),
        "findings",
        "n_hit",
    )
    benchmark_df = create_df(spark, [(1, "leak")], ITEM_COLUMNS)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_tuples(clean_df, "doc_id", "n_hit") == [
        (None, "theirs"),
        (1, "theirs"),
        (1, "theirs"),
    ]
    assert (
        collect_tuples(
            find_contamination(docs_df, create_df(spark, [], ITEM_COLUMNS)), "n_hit"
        )
        == [(0,)] * 4
    )
    assert find_contamination(create_df(spark, []), benchmark_df).count() == 0


def test_benchmark_over_broadcast_limit_scans_corpus_once_without_staging_text(
    spark, monkeypatch
):
    staged_columns = []
    original_stage = decontamination.stage
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df, name: staged_columns.extend(df.columns) or original_stage(df, name),
    )
    benchmark_df = create_df(
        spark,
        [(item_id, generate_prose(item_id, 40)) for item_id in range(3000)],
        ITEM_COLUMNS,
    )
    docs_df = create_df(
        spark,
        [
            (
                doc_id,
                f"{generate_prose(5000 + doc_id, 30)} {generate_prose(doc_id, 9 + doc_id % 2)}",
            )
            for doc_id in range(200)
        ],
    )
    instrumented_df = docs_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs_df.schema,
    )
    result_df = find_contamination(instrumented_df, benchmark_df, max_bytes=1000)
    assert collect_tuples(result_df.filter("n_hit = 10"), "doc_id", "items") == [
        (doc_id, [str(doc_id)]) for doc_id in range(1, 200, 2)
    ]
    assert rows_read.value == 200 and "text" not in staged_columns
    assert collect_tuples(
        drop_contaminated(docs_df, benchmark_df, max_bytes=1000), "doc_id"
    ) == [(n,) for n in range(0, 200, 2)]
