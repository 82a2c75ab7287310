"""Parsing and normalization of email addresses and Vietnamese mobile numbers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    from_json,
    get,
    ifnull,
    instr,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    transform,
    when,
)

from scrubline.functions.text import WHITESPACE_PATTERN, ColumnOrName

# A mobile number without its leading zero: the network digit followed by eight digits.
SUBSCRIBER_NUMBER_PATTERN = "[35789][0-9]{8}"
COUNTRY_CODE = "84"


def extract_local_part(email: ColumnOrName, domains: Sequence[str] | Column) -> Column:
    """Extract the text before the first ``@``, falling back to the first of ``domains`` with a non-empty prefix.

    Returns null if neither is found. If ``domains`` is a column, it must be an array of lowercase strings.
    """
    if not isinstance(domains, Column):
        domains = from_json(
            lit(json.dumps([domain.lower() for domain in domains])), "array<string>"
        )
    positions = F.filter(
        transform(domains, lambda domain: instr(lowercase_email(email), domain)),
        lambda pos: pos > 1,
    )
    before_domain = left(email, get(positions, 0) - 1)
    return when(contains(email, lit("@")), substring_index(email, "@", 1)).otherwise(
        before_domain
    )


def lowercase_email(email: ColumnOrName) -> Column:
    """Lowercase an email address, preserving character positions."""
    return lower(
        replace(email, lit("İ"), lit("i"))
    )  # Only U+0130 gets longer when lowercased.


def strip_phone_separators(cell: ColumnOrName) -> Column:
    """Remove whitespace, hyphens and dots."""
    return regexp_replace(cell, f"[{WHITESPACE_PATTERN}.-]+", "")


def national_phone(cell: ColumnOrName) -> Column:
    """Normalize to national format: strip separators, then replace the country code with 0 or restore a missing 0."""
    prefix_pattern = (
        rf"(?s)\A(?:\+?{COUNTRY_CODE}(?=.{{9}}\z)|(?={SUBSCRIBER_NUMBER_PATTERN}\z))"
    )
    return regexp_replace(strip_phone_separators(cell), prefix_pattern, "0")


def is_valid_phone(phone: ColumnOrName) -> Column:
    """Check whether a national number is a ten-digit mobile number. Returns false for null."""
    return ifnull(rlike(phone, lit(rf"\A0{SUBSCRIBER_NUMBER_PATTERN}\z")), lit(False))


def is_missing_leading_zero(cell: ColumnOrName) -> Column:
    """Check whether the value is a mobile number that lost its leading zero by being stored as a numeric type."""
    return rlike(strip_phone_separators(cell), lit(rf"\A{SUBSCRIBER_NUMBER_PATTERN}\z"))
