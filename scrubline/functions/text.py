"""Column functions for normalizing whitespace, case and accents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    ifnull,
    lit,
    lower,
    nullif,
    overlay,
    rlike,
    split,
    substring,
    transform,
    translate,
    upper,
)

ColumnOrName = Column | str

# Unicode whitespace, as a character set and as a regex. Spark's built-in trim only strips the ASCII space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Precomposed lowercase Vietnamese letters, keyed by base letter.
ACCENTED_LETTERS = {
    "a": "àáảãạăằắẳẵặâầấẩẫậ",
    "d": "đ",
    "e": "èéẻẽẹêềếểễệ",
    "i": "ìíỉĩị",
    "o": "òóỏõọôồốổỗộơờớởỡợ",
    "u": "ùúủũụưừứửữự",
    "y": "ỳýỷỹỵ",
}
ACCENTED_CHARS = "".join(ACCENTED_LETTERS.values())
UNACCENTED_CHARS = "".join(
    base * len(letters) for base, letters in ACCENTED_LETTERS.items()
)


def as_column(cell: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(cell) if isinstance(cell, str) else cell


def trim(cell: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(cell, lit(WHITESPACE_CHARS))


def trim_to_null(cell: ColumnOrName) -> Column:
    """Trim the value, returning null if the result is empty."""
    return nullif(trim(cell), lit(""))


def is_blank(cell: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only values. The result is never null."""
    starts_with_visible_ascii = as_column(cell).between(
        "!", "~"
    )  # Fast path: skips the regex for most values.
    return ifnull(
        ~starts_with_visible_ascii & rlike(cell, lit(rf"\A{WHITESPACE_PATTERN}*+\z")),
        lit(True),
    )


def lookup_key(cell: ColumnOrName) -> Column:
    """Trim and lowercase the value to build the key used for alias lookups."""
    return lower(trim(cell))


def fold_accents(cell: ColumnOrName) -> Column:
    """Lowercase the value and map Vietnamese letters to their base letters. Combining accents are preserved."""
    return translate(lower(cell), ACCENTED_CHARS, UNACCENTED_CHARS)


def title_case(cell: ColumnOrName) -> Column:
    """Capitalize each word and collapse whitespace to single spaces. Blank values become null."""
    words = split(lower(trim_to_null(cell)), f"{WHITESPACE_PATTERN}+")
    # Spark's initcap uses Unicode title case, which differs from uppercase for letters such as ß and ǆ.
    return array_join(
        transform(
            words, lambda word: overlay(word, upper(substring(word, 1, 1)), 1, 1)
        ),
        " ",
    )


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quoted, values))
