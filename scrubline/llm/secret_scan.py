"""Detect credentials by regex pattern and by the names they are assigned to.

Patterns miss passwords that are short, contain unusual characters or are assigned through a constant. Each text is
therefore also lexed into literals and their assignment targets, and each literal is scored by the sensitivity of its
target names. Rows are processed independently, so the operator runs in a single scan with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, transform, when

from scrubline.llm.assignments import find_assigned_literals
from scrubline.llm.columns import let, text_of, expand_struct
from scrubline.llm.spans import SPANS_TYPE, Span, build_coverage_mask
from scrubline.llm.tasks import apply_text_udf

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)

# Secret kind -> (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal")

# Name suffix regex -> confidence that the name holds a credential. Names are converted to snake case before matching.
SENSITIVE_NAME_WEIGHTS = {
    "pass(word|wd|phrase|code)|secret|(api|access|secret|private|signing|encryption|master|auth)_?key": 1.0,
    "(^|_)(pass|pwd|pw|token|credentials?|authorization|bearer|psk)": 0.9,
    "(^|_)(key|auth|salt|pin|dsn|cookie|session_id|connection_string)": 0.55,
}
MIN_SECRET_LENGTH = 6

# Matches placeholder values and references to where a credential is stored.
PLACEHOLDER_PATTERN = (
    r"[x*.#_-]+|<.*>|%\w+%|%(\(\w+\))?[a-z]|(your|enter|insert)[ _-].*|change_?me|example|placeholder|redacted|todo"
    r"|none|null|nil|true|false|undefined|required|optional|(os|process|self|this|env|config|settings)\.[\w.]+"
    r"|(~|\.\.?|/(dev|etc|home|mnt|opt|path|root|run|srv|tmp|usr|var))/[\w./-]*|/[\w./-]*\.[a-z]+|https?://[^@]*"
)

_LITERAL_TYPE = "struct<start: bigint, value: string, quoted: boolean, shaped: boolean, target: string, weight: double>"
_LEXER_SCHEMA = f"base_spans {SPANS_TYPE}, literals array<{_LITERAL_TYPE}>"


def find_secrets(
    docs_df: DataFrame,
    name_weights: Mapping[str, float] = SENSITIVE_NAME_WEIGHTS,
    min_score: float = 0.5,
) -> DataFrame:
    """Annotate each document with the spans of detected credentials.

    A literal's score is the weight of its most sensitive target name multiplied by its own plausibility as a
    credential. A target counts only if the full assigned value has at least ``MIN_SECRET_LENGTH`` characters.

    Args:
        name_weights: mapping from a Python regex for a name suffix to the weight of matching names.
        min_score: minimum score for a literal to be reported.

    Returns:
        ``docs_df`` with these columns added or replaced: ``base_spans``, the leftmost matches of each of the
        ``SECRET_PATTERNS`` that meet its minimum length; ``literals``, with ``start``, ``end``, ``target``, ``score``
        and ``shaped`` (true if covered by base spans); and ``added_spans``, the spans of the remaining literals.

        Ties between targets resolve to the alphabetically last name. Null and empty texts have no spans, long texts
        are not truncated, duplicate rows are scanned independently, and empty input produces empty output.
    """

    def score_literal(literal: Column) -> Column:
        return struct(
            literal["start"].alias("start"),
            (literal["start"] + length(literal["value"])).alias("end"),
            literal["target"].alias("target"),
            (literal["weight"] * _score_plausibility(literal)).alias("score"),
            literal["shaped"].alias("shaped"),
        )

    def score_and_filter_literals(lexed: Column) -> Column:
        literals = transform(lexed["literals"], score_literal)
        return lexed.withField(
            "literals",
            F.filter(literals, lambda literal: literal["score"] >= min_score),
        )

    suffix_weights = {
        re.compile(f"({suffix})_?[0-9]*$", re.ASCII): float(weight)
        for suffix, weight in name_weights.items()
    }
    lexed = apply_text_udf(
        lambda texts: zip(*(_lex(text, suffix_weights) for text in texts.to_pylist())),
        _LEXER_SCHEMA,
        text_of(),
    )
    return expand_struct(
        docs_df, let(let(lexed, score_and_filter_literals), _with_added_spans)
    )


def _with_added_spans(found: Column) -> Column:
    def to_span(literal: Column) -> Column:
        return struct(
            F.lit("literal").alias("kind"),
            literal["start"].alias("start"),
            literal["end"].alias("end"),
        )

    uncovered_literals = F.filter(found["literals"], lambda literal: ~literal["shaped"])
    return found.withField("added_spans", transform(uncovered_literals, to_span))


def _get_name_weight(name: str, suffix_weights: Mapping[re.Pattern, float]) -> float:
    snake_case = re.sub("(?<=[a-z0-9])(?=[A-Z])|[.:-]", "_", name).lower()
    return max(
        (
            weight
            for pattern, weight in suffix_weights.items()
            if pattern.search(snake_case)
        ),
        default=0.0,
    )


def _score_plausibility(literal: Column) -> Column:
    """Score how closely a literal resembles a credential, from 0 (placeholder) to 1 (long mix of letters and digits).

    Unquoted words score low because they are usually code or prose.
    """
    value = literal["value"]
    has_letters_and_digits = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (
        when(value.rlike(rf"(?is)\A({PLACEHOLDER_PATTERN})\z"), 0.0)
        .when(has_letters_and_digits & (length(value) >= 16), 1.0)
        .when(literal["quoted"], 0.8)
        .when(value.rlike("[0-9!@#%^]"), 0.7)
        .otherwise(0.3)
    )


def _lex(
    text: str, suffix_weights: Mapping[re.Pattern, float]
) -> tuple[list[Span], list[tuple]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    coverage_mask = build_coverage_mask(text, spans)
    return spans, [
        (
            lit.start,
            lit.value,
            lit.quoted,
            coverage_mask.find(0, lit.start, lit.end) < 0,
            lit.target,
            lit.weight,
        )
        for lit in find_assigned_literals(
            text, lambda name: _get_name_weight(name, suffix_weights), MIN_SECRET_LENGTH
        )
    ]
