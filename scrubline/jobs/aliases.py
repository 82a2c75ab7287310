"""Suggest canonical values for spellings that are missing from the alias table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    pandas_udf,
    regexp_replace,
    translate,
)

from scrubline.functions.text import (
    WHITESPACE_PATTERN,
    ColumnOrName,
    is_blank,
    lookup_key,
    title_case,
)
from scrubline.operators.frames import union_all
from scrubline.operators.joins import even_join
from scrubline.sources.dictionaries import ALIAS_TABLE
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import stage
from scrubline.sources.tables import CUSTOMERS, EMPLOYEES, MOVEMENTS, SALES, Table

UNMAPPED_SPELLINGS_TABLE = "unlisted_spellings"
SUGGESTED_ALIASES_TABLE = f"{ALIAS_TABLE}_suggested"

# Field containing person names, whose accents can be inferred from other rows.
NAME_FIELD = "salesperson"

ALIAS_FIELDS = {
    SALES: ("region", NAME_FIELD),
    EMPLOYEES: ("gender", "education"),
    CUSTOMERS: ("membership_tier",),
    MOVEMENTS: ("movement_type",),
}

_MATCH_KEY = ["field_name", "bare"]


def run_suggestions(inputs: InputFolder, outputs: OutputFolder) -> DataFrame:
    """Write and return the unmapped spellings in the raw tables, and write their suggestions as alias rows.

    The active alias table is not modified: suggestions need manual review before they are added to it.
    """
    outputs.protect(inputs)
    with inputs.for_one_job():
        spellings_df = count_spellings(inputs.raw_tables(ALIAS_FIELDS))
        unmapped_df = outputs.write(
            UNMAPPED_SPELLINGS_TABLE, suggest_aliases(spellings_df, inputs.aliases)
        )
    suggestions_df = unmapped_df.where("suggestion IS NOT NULL")
    outputs.write(
        SUGGESTED_ALIASES_TABLE,
        suggestions_df.selectExpr("field_name", "spelling", "suggestion AS canonical"),
    )
    return unmapped_df


def count_spellings(raw_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count occurrences (``cells``) of each alias lookup key (``spelling``) per ``field_name``."""
    unpivoted_df = union_all(
        df.unpivot([], ALIAS_FIELDS[table], "field_name", "cell")
        for table, df in raw_tables.items()
    )
    value_counts_df = (
        unpivoted_df.groupBy("field_name", "cell").count().where(~is_blank("cell"))
    )
    return value_counts_df.groupBy(
        "field_name", lookup_key("cell").alias("spelling")
    ).agg(F.sum("count").alias("cells"))


def suggest_aliases(spellings_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the rows of ``spellings_df`` missing from ``aliases_df``, each with a ``suggestion`` and its ``basis``.

    Matching ignores case, accents and spacing. If exactly one of the field's canonical values matches, the basis
    is ``dictionary``; if several match, it is ``ambiguous`` and nothing is suggested. Otherwise, person names get
    their most frequent accented form in the data (``usage``), and all remaining spellings have the basis ``none``.
    """
    spellings_df = stage(
        spellings_df.withColumn("bare", normalize_spelling("spelling")), "spellings"
    )
    known_spellings_df = aliases_df.selectExpr(
        "field_name", "canonical", "explode(array(spelling, canonical)) AS text"
    )
    canonical_df = known_spellings_df.groupBy(
        "field_name", normalize_spelling("text").alias("bare")
    ).agg(
        expr("min(canonical) AS standard"),
        expr("min(canonical) < max(canonical) AS ambiguous"),
    )
    unmapped_df = spellings_df.join(aliases_df, ["field_name", "spelling"], "left_anti")
    for lookup_df in (
        canonical_df,
        _most_common_accented_names(
            spellings_df.where(col("field_name") == NAME_FIELD)
        ),
    ):
        unmapped_df = even_join(
            unmapped_df,
            lookup_df,
            _MATCH_KEY,
            spread_by=["spelling"],
            census=spellings_df,
        )
    basis = """CASE WHEN ambiguous THEN 'ambiguous' WHEN NOT ambiguous THEN 'dictionary'
                    WHEN usual IS NOT NULL THEN 'usage' ELSE 'none' END AS basis"""
    suggestion = "IF(ambiguous, NULL, ifnull(standard, usual)) AS suggestion"
    return unmapped_df.selectExpr("field_name", "spelling", "cells", suggestion, basis)


def normalize_spelling(column: ColumnOrName) -> Column:
    """Lowercase the value, strip precomposed and combining accents, and collapse whitespace to single spaces."""
    unaccented = regexp_replace(_normalize_unicode(lower(column), "NFD"), r"\p{Mn}", "")
    return regexp_replace(
        translate(unaccented, "đ", "d"), f"{WHITESPACE_PATTERN}+", " "
    )


def _most_common_accented_names(spellings_df: DataFrame) -> DataFrame:
    """Return the most frequent non-ASCII, title-cased name for each match key in the ``usual`` column."""
    name_counts_df = spellings_df.groupBy(
        *_MATCH_KEY, _normalize_unicode(title_case("spelling"), "NFC").alias("name")
    ).agg(F.sum("cells").alias("cells"))
    accented_df = name_counts_df.where("octet_length(name) > length(name)")
    return accented_df.groupBy(*_MATCH_KEY).agg(
        expr("min(struct(-cells, name)).name AS usual")
    )


def _normalize_unicode(column: Column, form: str) -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in equivalent.

    The UDF only processes distinct spellings, in Arrow batches.
    """
    return pandas_udf(lambda series: series.str.normalize(form), "string")(column)
