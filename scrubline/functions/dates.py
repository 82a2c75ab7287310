"""Parsing of dates entered in mixed formats."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    rlike,
    substring,
    try_to_date,
    when,
)

from scrubline.functions.text import WHITESPACE_PATTERN, ColumnOrName, as_column

# Two-digit years above 50 map to 19yy, and all others to 20yy.
TWO_DIGIT_YEARS = range(1951, 2051)


@dataclass(frozen=True)
class DateFormats:
    """Date formats a source uses in addition to ``yyyy-MM-dd``. Day-first always takes precedence over month-first.

    Attributes:
        padded: whether days and months must have two digits.
        month_first: whether to fall back to month-first when a value cannot be parsed day-first.
        short_year_separators: separators accepted with a two-digit year; empty to reject two-digit years.
        years: the range of valid years.
    """

    padded: bool = False
    month_first: bool = True
    short_year_separators: str = "/-"
    years: range = range(1678, 2262)

    def parse(self, cell: ColumnOrName) -> Column:
        """Parse a string as a date, returning null if it is invalid.

        Regexes detect the format and rewrite the value as year-month-day, so only one cast is needed. Trying each
        date format in turn would cost a JVM exception for every failed attempt.
        """
        iso_pattern = rf"\A(?:{self._year})-[0-9]{{2}}-[0-9]{{2}}\z"
        normalized = when(rlike(cell, lit(iso_pattern)), as_column(cell))
        for pattern, replacement in self._rewrites():
            normalized = normalized.when(
                rlike(cell, lit(pattern)), regexp_replace(cell, pattern, replacement)
            )
        return try_to_date(normalized)

    def action(self, raw_col: str, parsed_col: str) -> Column:
        """Return the audit code for parsing ``raw_col`` into ``parsed_col``, or null if there is nothing to log."""
        is_inferred = (
            rlike(raw_col, lit(self._month_first_pattern()))
            if self.month_first
            else lit(False)
        )
        is_changed = expr(f"{raw_col} <> CAST({parsed_col} AS STRING)")
        return when(
            is_changed,
            when(is_inferred, "DATE_FORMAT_INFERRED").otherwise("DATE_NORMALIZED"),
        )

    def _rewrites(self) -> list[tuple[str, str]]:
        """Return mutually exclusive patterns with their year-month-day replacements, most common first."""
        rewrites = [
            (_build_date_pattern("/-", self._day, self._month, self._year), "$3-$2-$1")
        ]
        if self.month_first:
            rewrites.append((self._month_first_pattern(), "$3-$1-$2"))
        if self.short_year_separators:
            for century, suffix_pattern in _year_patterns_by_century(
                year for year in TWO_DIGIT_YEARS if year in self.years
            ).items():
                pattern = _build_date_pattern(
                    self.short_year_separators, self._day, self._month, suffix_pattern
                )
                rewrites.append((pattern, f"{century}$3-$2-$1"))
        return [
            *rewrites,
            (_build_date_pattern("-", self._year, "[0-9]{2}", "[0-9]{2}"), "$1-$2-$3"),
        ]

    def _month_first_pattern(self) -> str:
        # If the middle field is 12 or less, the value is also a valid day-first date, which takes precedence.
        return _build_date_pattern("/-", self._month, "1[3-9]|2[0-9]|3[01]", self._year)

    @property
    def _month(self) -> str:
        return ("0" if self.padded else "0?") + "[1-9]|1[0-2]"

    @property
    def _day(self) -> str:
        return ("0" if self.padded else "0?") + "[1-9]|[12][0-9]|3[01]"

    @property
    def _year(self) -> str:
        return "|".join(
            f"{century:02}(?:{suffix_pattern})"
            for century, suffix_pattern in _year_patterns_by_century(self.years).items()
        )


def _build_date_pattern(separators: str, *parts: str) -> str:
    """Build a regex that matches an entire value, with one capture group for each of ``parts``."""
    body = f"[{separators}]".join(f"({part})" for part in parts)
    return rf"\A{WHITESPACE_PATTERN}*+{body}{WHITESPACE_PATTERN}*+\z"


def _year_patterns_by_century(years: Iterable[int]) -> dict[int, str]:
    """Map each century to a regex for the last two digits of its years. ``years`` must be in ascending order."""
    patterns = {}
    for century, group in groupby(years, key=lambda year: year // 100):
        suffixes = [f"{year % 100:02}" for year in group]
        patterns[century] = "[0-9]{2}" if len(suffixes) == 100 else "|".join(suffixes)
    return patterns


def year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)
