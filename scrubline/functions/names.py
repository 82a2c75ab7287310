"""Company name normalization for display and matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    ifnull,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_element_at,
)

from scrubline.functions.text import ColumnOrName, fold_accents, quoted_list, title_case
from scrubline.labels import UNKNOWN_COMPANY

# Shorthand to expand, and abbreviations to uppercase.
EXPANSIONS = {"cty": "Công Ty", "ncc": "Nhà Cung Cấp"}
ABBREVIATIONS = ("TNHH", "CP", "MTV", "XD", "TM", "DV", "SX", "XNK", "ABC")

# Legal and trade terms that do not distinguish companies, longest first.
LEGAL_FORM_TERMS = ("nha phan phoi", "phan phoi", "cong ty", "tnhh", "nha", "cty", "cp")


def company_name(cell: ColumnOrName) -> Column:
    """Convert a company name to title case, expanding shorthand and uppercasing abbreviations."""
    replacements = {**EXPANSIONS, **{word: word for word in ABBREVIATIONS}}
    entries = quoted_list(
        text
        for word, replacement in replacements.items()
        for text in (word.capitalize(), replacement)
    )
    lookup_map = expr(f"map({entries})")
    words = transform(
        split(title_case(cell), " "),
        lambda word: ifnull(try_element_at(lookup_map, word), word),
    )
    return ifnull(array_join(words, " "), lit(UNKNOWN_COMPANY))


def match_form(
    name: ColumnOrName, legal_terms: Sequence[str] = LEGAL_FORM_TERMS
) -> Column:
    """Build a lowercase match key without accents, punctuation or legal terms. The result may be empty."""
    normalized, space = fold_accents(name), lit(" ")
    for term in legal_terms:
        normalized = replace(normalized, lit(term), space)
    return trim(regexp_replace(normalized, "[^a-z0-9]+", " "))
