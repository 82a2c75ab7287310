"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from scrubline.llm.personal_data import PII_TYPES, BootstrapConfig, find_personal_data
from scrubline.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_input_folder,
    create_df,
    generate_random_strings,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def reference_pii_summary(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = sorted(
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(
        f"{PII_TYPES[type_index]}:{start}:{end}" for start, type_index, end in spans
    )
    return (
        *(sum(span[1] == type_index for span in spans) for type_index in range(4)),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_seed_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "1.",
        "0255.",
        "256",
        "+",
        "+4",
        " ",
        "-",
        "(",
        "4111",
        "1111 ",
        "0",
        "😀",
        "é\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, fragments, 3000, 40),
        "1.2.3.4@a.b",
        "4111111111111111@a.b.c@d.e",
        "1.2.3.999.1.2.3.4",
    ]
    result_df = personal_data_spans(
        spark, write_input_folder(tmp_path, documents=table(enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_pii_summary(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(result_df.drop("spans")) == expected
    assert all(
        sum(row[column_index] for row in expected) > 3 for column_index in (1, 2, 3, 4)
    )


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(
    spark, as_if_large
):
    local_numbers = [f"(030) 555-01{i}0" for i in range(4)]
    texts = [f"Call me at +49 30 5550 1{i:02} today." for i in range(20)]
    texts += [
        f"It is the +1 202 555 01{i:02}." + " It is the law." * 9 for i in range(5)
    ]
    texts += [
        f"Please call me at {number}. Our hotline: {number}" for number in local_numbers
    ]
    texts += [
        "Their Hotline 0800 555 0199 is free.",
        "Painted on a wall: 0800 555 0199",
    ]
    clean_texts = [
        "It is the 20240117 edition.",
        "Call me at 10:30 or on 2024-01-17.",
        "Call me at home.",
        generate_prose(1, 50),
    ]
    docs_df = create_df(spark, enumerate(texts + clean_texts))

    def collect_discovered_pii(result):
        spans = result.documents.selectExpr("doc_id", "inline(added_spans)").collect()
        return sorted(
            (pii_type, (texts + clean_texts)[doc_id][start:end])
            for doc_id, pii_type, start, end in spans
        )

    first_iteration_pii = sorted(("phone", number) for number in local_numbers * 2)
    assert (
        collect_discovered_pii(
            find_personal_data(docs_df, BootstrapConfig(iterations=1))
        )
        == first_iteration_pii
    )
    result = find_personal_data(docs_df)
    assert (
        collect_discovered_pii(result)
        == first_iteration_pii + [("phone", "0800 555 0199")] * 2
    )
    patterns = {pattern for (pattern,) in collect_tuples(result.patterns, "words")}
    assert {"call me at", "hotline"} <= patterns and "the" not in patterns


def test_redaction_handles_duplicate_null_and_long_rows(spark):
    filler = "a" * 500_000 + " " + "7" * 500_000 + " " + "@" * 1000
    rows = [
        (1, "😀 ann@example.org!"),
        (1, "😀 ann@example.org!"),
        (1, "none"),
        (None, "1.2.3.4@a.b"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (3, f"{filler} 10.0.0.1")]),
        "found",
        "row",
        "base_spans",
        "text_hash",
    )
    redacted_df = find_personal_data(docs_df).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_tuples(redacted_df, "doc_id", "text") == [
        (None, "<EMAIL>"),
        (1, "none"),
        *[(1, "😀 <EMAIL>!")] * 2,
        (2, None),
        (3, f"{filler} <IP>"),
    ]


def test_empty_corpus_has_no_pii(spark):
    result = find_personal_data(create_df(spark, []))
    assert result.documents.count() == result.patterns.count() == 0


def test_duplicates_add_no_support_and_ties_resolve_to_last_pii_type(spark):
    texts = [
        f"{context} {value}{n}"
        for n in range(3)
        for context, value in [("mail", "a@b.c"), ("tel", "+49 30 555 010")]
    ]
    texts += ["mail user_77", "tel user_77", "host node_88", *["host 10.0.0.1"] * 9]
    spans_df = find_personal_data(
        create_df(spark, enumerate(texts))
    ).documents.selectExpr("doc_id", "inline(added_spans)")
    assert collect_tuples(spans_df) == [(6, "phone", 5, 12), (7, "phone", 4, 11)]


def test_identifier_length_and_distance_from_pattern_are_unbounded(spark):
    long_identifiers = [
        "u7" * 40,
        "k9" * 50_000,
        " ".join("1234567890" * 4),
        f"{'a' * 70}(at){'b' * 70}{'(dot)c' * 7}",
    ]
    texts = [
        f"Reach me under {'- ' * 200}{identifier} today."
        for identifier in long_identifiers
    ]
    texts += [f"Reach me under n{i}@example.org" for i in range(9)]
    texts += [
        f"(1) {fragment * 100_000}" for fragment in ("a:", ":", "a:@", "a(dot)")
    ] + ["123456，" * 20_000]
    spans_df = find_personal_data(
        create_df(spark, enumerate(texts))
    ).documents.selectExpr("doc_id", "inline(added_spans)")
    assert [
        texts[doc_id][start:end] for doc_id, _, start, end in collect_tuples(spans_df)
    ] == long_identifiers


def test_bootstrapping_matches_reference_graph_iteration(spark):
    rng, config = random.Random(3), BootstrapConfig()
    seeds = [f"n{i}@example.org" for i in range(40)]
    values = seeds + [f"user_{i:03}" for i in range(60)]
    contexts = [
        (f"{rng.choice('xy')} cue{'s' * level}", level)
        for level in rng.choices(range(10), k=500)
    ]
    values_by_level = [
        values[8 * level :][:35] + [None] * (400 if level == 1 else 5)
        for level in range(10)
    ]
    occurrences = [
        (context, rng.choice(values_by_level[level])) for context, level in contexts
    ]

    values_by_pattern = defaultdict(list)
    for context, value in occurrences:
        for pattern in (context, context[2:]):
            values_by_pattern[pattern].append(value)
    candidates = {
        pattern: set(matches) - {None}
        for pattern, matches in values_by_pattern.items()
        if matches.count(None) <= 0.8 * len(matches)
    }
    known_pii = dict.fromkeys(seeds, 1.0)
    for _ in range(config.iterations):
        scores = {
            pattern: sum(known_pii.get(value, 0) for value in matches)
            / (len(matches) + 1)
            for pattern, matches in candidates.items()
        }
        accepted = {
            pattern: score
            for pattern, score in scores.items()
            if score >= 0.5 and len(candidates[pattern] & known_pii.keys()) >= 3
        }
        discovered_pii = {
            value: accepted[pattern]
            for pattern in sorted(accepted, key=accepted.get)
            for value in candidates[pattern]
        }
        known_pii = discovered_pii | dict.fromkeys(seeds, 1.0)

    result = find_personal_data(
        create_df(
            spark,
            enumerate(
                f"{context} {value or 'nothing'}" for context, value in occurrences
            ),
        ),
        config,
    )
    expected = [
        (doc_id,)
        for doc_id, (_, value) in enumerate(occurrences)
        if value in known_pii and value not in seeds
    ]
    assert dict(
        collect_tuples(result.patterns, "words", "confidence")
    ) == pytest.approx(accepted)
    assert (
        expected
        and collect_tuples(result.documents.filter("size(added_spans) = 1"), "doc_id")
        == expected
    )
