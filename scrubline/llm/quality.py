"""Line-first quality rules: remove the lines that are not prose, then reject documents that lost too much.

Everything is decided inside a row, so the operator is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    exists,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from scrubline.llm.arrays import Words
from scrubline.llm.columns import let, unique_column_name, text_of, expand_struct
from scrubline.llm.tasks import Columns, apply_text_udf
from scrubline.operators.frames import with_column_evaluated_once

LineRule = Callable[[Column], Column]

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MAX_LOSS_RATIO = 0.4

# The lengths of a line that was broken at a margin.
WRAPPED_LINE_LENGTH_RANGE = (30, 120)

# Phrases of site furniture. They condemn a short line only, as a long one may well be about them.
NAVIGATION_PHRASES = (
    "skip to content",
    "skip to main content",
    "back to top",
    "next page",
    "previous page",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "lorem ipsum",
)

_WORD_CHARACTER = r"[^ \t-\r]"


def navigation(line: Column) -> Column:
    """A menu or breadcrumb trail: three or more short items between separators, or a bare link caption."""
    items = regexp_count(line, lit(r"\s[|>/»›·•]\s")) + 1
    return ((items >= 3) & (length(line) <= 30 * items)) | _is_short_with_phrase(
        line, NAVIGATION_PHRASES, 30
    )


def boilerplate(line: Column) -> Column:
    """A short legal, cookie or advertising notice."""
    return _is_short_with_phrase(line, BOILERPLATE_PHRASES, 160)


def unpunctuated(line: Column) -> Column:
    """No sentence or clause ends anywhere in the line."""
    return ~line.rlike(r"""[.!?…:]["'”’»)\]]*(\s|\z)|[。！？؟।]""")


def symbol_heavy(line: Column) -> Column:
    """Four or more symbols, exclamation marks or question marks, making up over 15% of the line."""
    symbols = regexp_count(line, lit(r"[!#$%&*<=>?@^_{|}~]"))
    return symbols > greatest(lit(3), 0.15 * length(line))


def shouting(line: Column) -> Column:
    """Four or more words in capitals, and not one small letter."""
    return ~line.rlike(r"[\p{Ll}\p{Lo}]") & (
        regexp_count(line, lit(r"\p{Lu}{2,}")) >= 4
    )


LINE_RULES: Mapping[str, LineRule] = {
    rule.__name__: rule
    for rule in (navigation, boilerplate, symbol_heavy, shouting, unpunctuated)
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = MAX_LOSS_RATIO,
) -> DataFrame:
    """Add the cleaned text of every document, its statistics and the verdict.

    Args:
        rules: by name, conditions under which a line goes. Lines without a word always stay, and so do those of
            hard-wrapped prose: lines that are only ``unpunctuated`` because their sentence ends on a later one.
        max_loss: the largest share of its characters that a kept document may lose.

    Returns:
        ``docs`` with these columns, which replace any of the same names:

        - ``clean_text``, ``lost_share`` and ``failed_rules``, the names of the rules that removed a line;
        - of the text as given: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
          equal an earlier one) and ``n_repeat_words`` (words in a run of five that occurs twice or more);
        - ``base_failed``: under ten words, or over 20% of them repeated;
        - ``kept``: neither that nor a loss above ``max_loss``.

        A null text is an empty one: all counts are 0 and it is rejected. Long texts are read whole, a value exactly
        at a limit passes, repeated rows are judged one by one, and an empty table gives an empty table.
    """
    return expand_struct(docs, _build_assessment(text_of(), rules, max_loss))


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = MAX_LOSS_RATIO,
) -> DataFrame:
    """The documents that :func:`assess_quality` keeps, with their cleaned text and all other columns unchanged."""
    name = unique_column_name(docs, "quality")
    judged = with_column_evaluated_once(
        docs, name, _build_assessment(text_of(), rules, max_loss)
    )
    return (
        judged.filter(col(name)["kept"])
        .withColumn("text", col(name)["clean_text"])
        .drop(name)
    )


def _build_assessment(
    text: Column, rules: Mapping[str, LineRule], max_loss: float
) -> Column:
    def judge_line(line: Column) -> Column:
        failed = when(~line.rlike(_WORD_CHARACTER), lit(None).cast("string"))
        for name, rule in rules.items():
            failed = failed.when(rule(line), name)
        return struct(line.alias("text"), failed.alias("failed"))

    def judge_document(document: Column) -> Column:
        lines = document["lines"]
        words = document["words"]
        removed = F.filter(lines, lambda line: line["failed"].isNotNull())
        lost = aggregate(
            removed, lit(0.0), lambda total, line: total + length(line["text"]) + 1
        )
        lost_share = lost / (document["length"] + 1)
        worded = F.filter(lines["text"], lambda line: line.rlike(_WORD_CHARACTER))
        repetitive = (
            100 * words["n_repeat_words"] > MAX_REPEAT_PERCENT * words["n_words"]
        )
        base_failed = (words["n_words"] < MIN_WORDS) | repetitive
        return struct(
            array_join(
                F.filter(lines, lambda line: line["failed"].isNull())["text"], "\n"
            ).alias("clean_text"),
            lost_share.alias("lost_share"),
            sort_array(array_distinct(removed["failed"])).alias("failed_rules"),
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            document["symbols"].cast("bigint").alias("n_symbols"),
            (size(worded) - size(array_distinct(worded)))
            .cast("bigint")
            .alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= max_loss)).alias("kept"),
        )

    measured = struct(
        let(transform(split(text, "\n"), judge_line), _spare_wrapped).alias("lines"),
        apply_text_udf(
            _word_statistics,
            "n_words bigint, word_chars bigint, n_repeat_words bigint",
            text,
        ).alias("words"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
        length(text).alias("length"),
    )
    return let(measured, judge_document)


def _spare_wrapped(lines: Column) -> Column:
    """Acquit each run of unpunctuated lines of ``WRAPPED_LENGTHS`` that leads up to a passing line of no more."""
    shortest, longest = WRAPPED_LINE_LENGTH_RANGE

    def may_run_on(line: Column) -> Column:
        return line["failed"].eqNullSafe(unpunctuated.__name__) & length(
            line["text"]
        ).between(shortest, longest)

    def mark(line: Column) -> Column:
        ends = (
            line["failed"].isNull()
            & (length(line["text"]) <= longest)
            & line["text"].rlike(_WORD_CHARACTER)
        )
        return when(may_run_on(line), "r").when(ends, "e").otherwise("-")

    def acquit(line: Column, verdict: Column) -> Column:
        return line.withField("failed", when(verdict != "e", line["failed"]))

    # Read backwards, an end spreads over the run that follows it.
    backwards = regexp_replace(
        reverse(array_join(transform(lines, mark), "")), r"(?:(?<=e)|\G(?!\A))r", "e"
    )
    spared = zip_with(lines, split(reverse(backwards), ""), acquit)
    return when(exists(lines, may_run_on), spared).otherwise(lines)


def _is_short_with_phrase(
    line: Column, phrases: tuple[str, ...], longest: int
) -> Column:
    return (length(line) <= longest) & line.rlike(f"(?i){'|'.join(phrases)}")


def _word_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    hashes, counts = words.windows(REPEAT_WINDOW)
    repeated = [
        _count_repeated_words(windows)
        for windows in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    return (
        words.counts,
        words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        repeated,
    )


def _count_repeated_words(windows: np.ndarray) -> int:
    """The number of words covered by the windows of one text whose hash occurs more than once."""
    ordered = np.sort(windows)
    repeats = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeats):
        return 0
    starts = np.flatnonzero(
        repeats.take(np.searchsorted(repeats, windows), mode="clip") == windows
    )
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
