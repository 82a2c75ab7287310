"""Substring matching against a lookup table that is too large to embed in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, length, sha2, struct, unhex

from scrubline.operators.joins import even_join
from scrubline.sources.storage import stage

_DIGEST_COL = "_text_digest"


def with_first_infix_match(
    df: DataFrame, text: Column, entries: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the lowest-``rank`` entry that is a substring, but not a prefix, of ``text``.

    Each distinct text is exploded into character n-grams for every entry length, and these are joined to ``entries``.
    The cost per text therefore depends on its length, not on the number of entries. Null texts are not matched.

    Args:
        df: a DataFrame with a ``row_original`` column.
        entries: a lookup table with ``rank`` and ``entry`` columns.
    """
    keyed = df.withColumn(_DIGEST_COL, unhex(sha2(text, 256)))
    distinct_texts = stage(
        keyed.select(_DIGEST_COL, text.alias("text"))
        .filter("text IS NOT NULL")
        .distinct(),
        "texts",
    )
    # Having n distinct entry lengths takes about n * n / 2 characters, so this array stays small for any table.
    entry_lengths = entries.agg(collect_set(length("entry"))).scalar()
    ngrams = (
        distinct_texts.withColumn("lengths", entry_lengths)
        .selectExpr(_DIGEST_COL, "text", "explode(lengths) AS width")
        .filter("width BETWEEN 1 AND length(text) - 1")
        .selectExpr(
            "*",
            "explode(regexp_extract_all(text, concat('(?s).(?=(.{', width, '}))'), 1)) AS entry",
        )
        .filter("NOT startswith(text, entry)")
        .select(_DIGEST_COL, "entry")
    )
    matches = even_join(ngrams, entries, ["entry"], "inner", spread_by=[_DIGEST_COL])
    first_matches = stage(
        matches.groupBy(_DIGEST_COL).agg(
            F.min(struct("rank", "entry"))["entry"].alias(output_col)
        ),
        "entries",
    )
    return even_join(keyed, first_matches, [_DIGEST_COL]).drop(_DIGEST_COL)
