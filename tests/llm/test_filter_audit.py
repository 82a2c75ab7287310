from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, permutations

from scrubline.llm.filter_audit import audit_filter_orders, evaluate_filters
from scrubline.llm.term_matrix import CsrMatrix, build_term_matrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_strings,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

COLUMNS = ("doc_id", "text", "lang")
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_numbered_words(num_words, num_distinct):
    return " ".join(f"w{i % num_distinct}" for i in range(num_words))


def test_term_matrix_shards_and_dictionary_reproduce_word_counts(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, ["a", "A", "é", " ", "\n", "😀", "\xa0"], 300, 40),
        generate_prose(1, 100_000),
        "so " * 70_000,
    ]
    docs_df = create_df(spark, enumerate([None] * 60 + texts))
    matrix = build_term_matrix(
        docs_df, lambda batch: [batch["doc_id"]], "doc_id bigint", shard_bytes=500
    )
    dictionary = collect_tuples(matrix.dictionary, "term", "word")
    word_by_term = dict(dictionary)
    word_counts_by_doc = {}
    for shard in (shards := matrix.shards.collect()):
        csr = CsrMatrix.of(shard)
        for (doc_id,), (start, end) in zip(
            shard.labels, pairwise(csr.indptr), strict=True
        ):
            assert list(csr.terms[start:end]) == sorted(set(csr.terms[start:end]))
            word_counts_by_doc[doc_id] = dict(
                zip(map(word_by_term.get, csr.terms[start:end]), csr.counts[start:end])
            )
    assert len(shards) > 10 and len(dictionary) == len(word_by_term) == len(
        set(word_by_term.values())
    )
    assert word_counts_by_doc == {
        i: Counter(split_words(text)) for i, text in enumerate([None] * 60 + texts)
    }


def test_filters_handle_thresholds_duplicates_nulls_and_conflicting_columns(spark):
    valid_text = make_numbered_words(200, 100)
    cases = [
        ((1, valid_text, "en"), ""),
        ((1, valid_text, "en"), ""),
        ((2, valid_text, "fr"), "E"),
        ((None, valid_text, None), "E"),
        ((None, f"{valid_text} ", None), ""),
        ((3, make_numbered_words(199, 199), "en"), "A"),
        ((4, make_numbered_words(201, 100), "en"), "B"),
        ((5, "ABC" + "É" * 97, "en"), "A"),
        ((6, "ABC" + "😀" * 96, "en"), "AC"),
        ((7, None, "en"), "A"),
        ((8, "", ""), "AE"),
        ((9, make_numbered_words(400_000, 200_000) + "|", "en"), "D"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [row for row, _ in cases], COLUMNS),
        "label",
        "part",
        "failed",
        "digest",
        "shard",
    )
    actual = Counter(collect_tuples(evaluate_filters(docs_df)))
    assert actual == Counter(
        (doc_id, lang or "", failed) for (doc_id, _, lang), failed in cases
    )


def test_audit_counts_match_applying_filters_in_every_order(spark):
    rng = random.Random(1)
    filter_results = [
        (n, "ab"[n % 2], "".join(x for x in "ABCDE" if rng.random() < 0.3))
        for n in range(300)
    ]
    filter_results += [filter_results[0], (None, "a", "A"), (1000, "spotless", "")]
    labels = [
        (rng.choice([None, *range(200)]), *rng.choices([0, 1, None], k=2))
        for _ in range(300)
    ]
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )

    expected_steps, shapley = [], Counter()
    for part in ("a", "b", "spotless"):
        part_docs = [
            (doc_id, failed)
            for doc_id, doc_part, failed in filter_results
            if doc_part == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, filter_code in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_code in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_code not in failed
                ]
                failures = [failed for _, failed in part_docs if filter_code in failed]
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (high_quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    failures.count(filter_code),
                    *removed_per_label,
                )
                expected_steps.append((part, order, step, *counts))
                shapley[part, filter_code] += len(removed)

    filter_results_df = spark.createDataFrame(
        filter_results, "doc_id bigint, part string, failed string"
    )
    audit_df = audit_filter_orders(
        with_conflicting_columns(filter_results_df, "good"),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "part"),
    )
    assert collect_tuples(audit_df) == sorted(
        (*row, shapley[row[0], row[1][row[2] - 1]]) for row in expected_steps
    )


def test_empty_corpus_produces_empty_audit(spark):
    assert (
        audit_filter_orders(
            evaluate_filters(create_df(spark, [], COLUMNS)),
            spark.createDataFrame([], LABEL_SCHEMA),
        ).count()
        == 0
    )
