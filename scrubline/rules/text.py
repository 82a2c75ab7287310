"""Cleaning rules for names, categories and other free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, ifnull, lit, lower, when

from scrubline.functions import names
from scrubline.functions.text import (
    is_blank,
    lookup_key,
    quoted,
    title_case,
    trim,
    trim_to_null,
)
from scrubline.labels import UNKNOWN
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.joins import even_join


def look_up(work: CleaningPlan, field: str, aliases: DataFrame) -> CleaningPlan:
    """Add ``<field>_alias``: the canonical value from the alias lookup table, or null if there is no match."""
    join_key = lookup_key(field).alias("_spelling")
    grouped_aliases = aliases.filter(f"field_name = {quoted(field)}").groupBy(
        expr("spelling AS _spelling")
    )
    lookup_df = grouped_aliases.agg(expr(f"min(canonical) AS {field}_alias"))
    joined_df = even_join(
        work.rows.select("*", join_key),
        lookup_df,
        ["_spelling"],
        census=work.raw.select(join_key),
    )
    return work.with_rows(joined_df.drop("_spelling"))


def category(
    work: CleaningPlan,
    field: str,
    aliases: DataFrame,
    action: str,
    into: str | None = None,
) -> CleaningPlan:
    """Map values to their canonical form. Unmapped values are only trimmed; blanks become "unknown".

    If ``into`` is given, write the result to that column and leave the source field unchanged.
    """
    normalized_value = coalesce(f"{field}_alias", trim_to_null(field), lit(UNKNOWN))
    return (
        work.apply(look_up, field, aliases)
        .set({into or field: normalized_value})
        .log_change(action, field, new=into)
    )


def person_name(
    work: CleaningPlan, field: str, aliases: DataFrame | None = None
) -> CleaningPlan:
    """Convert a name to title case. A match in ``aliases`` takes precedence, restoring accents for known names."""
    alias_cols = [] if aliases is None else [f"{field}_alias"]
    work = work if aliases is None else work.apply(look_up, field, aliases)
    return work.set(
        {field: coalesce(*alias_cols, title_case(field), lit(UNKNOWN))}
    ).log_change("NAME_NORMALIZED", field)


def company_name(work: CleaningPlan, field: str) -> CleaningPlan:
    """Standardize the case, shorthand and abbreviations of a company name."""
    return work.set({field: names.company_name(field)}).log_change(
        "NAME_NORMALIZED", field
    )


def keyword_class(
    work: CleaningPlan, field: str, classes: Mapping[str, Sequence[str]], code: str
) -> CleaningPlan:
    """Replace free text with the first class that has a matching keyword, and flag unmatched text.

    Changes are logged as ``<code>_NORMALIZED`` and unmatched values are flagged as ``<code>_UNKNOWN``.
    """
    when_clauses = " ".join(
        f"WHEN contains({field}_lower, {quoted(keyword)}) THEN {quoted(label)}"
        for label, keywords in classes.items()
        for keyword in keywords
    )
    return (
        work.set({f"{field}_lower": lower(field)})
        .set({f"{field}_class": f"CASE {when_clauses} END"})
        .set({field: ifnull(f"{field}_class", trim(field))})
        .log_change(f"{code}_NORMALIZED", field)
        .flag(f"{code}_UNKNOWN", field, f"{field}_class IS NULL", value=field)
    )


def truth_label(
    work: CleaningPlan,
    field: str,
    true_words: Sequence[str],
    yes: str,
    no: str,
    action: str,
) -> CleaningPlan:
    """Normalize a boolean-like field to ``yes`` for values in ``true_words`` and ``no`` otherwise."""
    label = when(lookup_key(field).isin(*true_words), yes).otherwise(no)
    return work.set({field: label}).log_change(action, field)


def fill_blank(work: CleaningPlan, field: str, action: str) -> CleaningPlan:
    """Fill null or blank values with "unknown". Other values are not trimmed."""
    return work.set(
        {field: when(is_blank(field), UNKNOWN).otherwise(col(field))}
    ).log_change(action, field)


def fill_null(work: CleaningPlan, field: str, filler: str) -> CleaningPlan:
    """Fill null values with ``filler``."""
    return work.set({field: f"ifnull({field}, {quoted(filler)})"}).log_change(
        "FILLED_NULL", field
    )
