from __future__ import annotations

import re
import textwrap
from collections import Counter

from scrubline.llm.quality import assess_quality, clean_documents
from scrubline.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_df,
    generate_random_strings,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference(spark):
    fragments = ["a ", "A ", "é ", "\n", "#", " ", "<😀> ", "\r", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, fragments, 300, 90),
        "so " * 900_000,
        generate_prose(2, 400_000),
    ]
    actual = collect_tuples(
        assess_quality(create_df(spark, enumerate(texts))), "doc_id", *STATISTIC_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_removes_matching_line_and_preserves_prose(spark):
    line_by_rule = {
        "navigation": "Home | Products | About us | Contact",
        "boilerplate": "This site uses cookies. Read our Privacy Policy.",
        "symbol_heavy": "cheap$$$ pills### here%%% now.",
        "shouting": "BUY THE BEST WATCHES TODAY.",
        "unpunctuated": "red shoes blue shoes buy shoes",
    }
    prose_before = generate_prose(1, 40)
    prose_after = generate_prose(2, 40) + " See example.org"
    result_df = assess_quality(
        create_df(
            spark,
            enumerate(
                f"{prose_before}\n{line}\n\n{prose_after}"
                for line in line_by_rule.values()
            ),
        )
    )
    assert collect_tuples(result_df, "failed_rules", "clean_text", "kept") == [
        ([rule], f"{prose_before}\n\n{prose_after}", True)
        for rule in sorted(line_by_rule)
    ]


def test_keeps_hard_wrapped_prose_and_drops_unterminated_lines(spark):
    paragraph = " ".join(
        f"{generate_prose(seed, 45).replace('.', '')}." for seed in range(4)
    )
    wrapped = [textwrap.fill(paragraph, width) for width in (50, 72, 120)]
    keywords = "red shoes blue shoes buy shoes cheap shoes\n" * 2
    texts = [
        *wrapped,
        f"{keywords}\nMenu\n{wrapped[1]}\n{keywords.strip()}",
        f"{keywords}{paragraph}",
    ]
    result_df = assess_quality(create_df(spark, enumerate(texts)))
    assert collect_tuples(result_df, "doc_id", "clean_text") == list(
        enumerate([*wrapped, f"\n{wrapped[1]}", paragraph])
    )


def test_lost_share_threshold_is_inclusive(spark):
    sentence = "One two three four five six seven eight nine ten and twelve"[:58] + "."
    rows_by_id = by_id(
        assess_quality(
            create_df(
                spark,
                [(39, f"{sentence}\n{'x' * 39}"), (40, f"{sentence}\n{'x' * 40}")],
            )
        )
    )
    assert (
        rows_by_id[39].lost_share,
        rows_by_id[39].kept,
        rows_by_id[40].base_failed,
        rows_by_id[40].kept,
    ) == (0.4, True, False, False)


def test_cleaning_preserves_duplicates_null_ids_and_extra_columns(spark):
    text = generate_prose(1, 30)
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, text), (1, text), (None, f"{text}\nMenu"), (2, None)]),
        "KEPT",
        "quality",
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_tuples(cleaned_df, "doc_id", "text", "kept") == [
        (None, text, "theirs"),
        *[(1, text, "theirs")] * 2,
    ]
    assert collect_tuples(assess_quality(docs_df), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert assess_quality(create_df(spark, [])).count() == 0


def test_verdicts_match_labels(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    labeled_verdicts_df = (
        quality_verdicts(spark, str(data_dir / "sf0.01"))
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    keep_rate_by_label = dict(
        labeled_verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
