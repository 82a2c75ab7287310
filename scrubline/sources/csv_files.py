"""Splittable CSV reader that rejects malformed files instead of silently dropping fields or rows.

Spark's built-in reader cannot split a file in multiline mode, and it does not detect unclosed quotes in either mode.
This module reads files as lines and uses the preceding quotes to determine whether a line continues a record.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    rtrim,
    sort_array,
    struct,
    when,
)

from scrubline.operators.joins import even_join
from scrubline.operators.running import with_global_row_number
from scrubline.sources.csv_records import FRAGMENT_SCHEMA, join_lines
from scrubline.sources.storage import stage, stage_compressed
from scrubline.sources.tables import ROW_NUMBER_COL

# As in a spreadsheet, the header is row 1.
FIRST_DATA_ROW = 2

# All repetitions use possessive quantifiers, so stack usage does not grow with line length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_COMPLETE_RECORD = rf"(?:{_CELL},)*+{_CELL}\r?\z"
_UNTERMINATED_RECORD = rf'(?:{_CELL},)*+"{_QUOTED_TEXT}\z'
_CONTINUATION = (
    rf'{_QUOTED_TEXT}(?:\z|"\r?\z|",(?:{_COMPLETE_RECORD}|{_UNTERMINATED_RECORD}))'
)

_NOT_EMPTY = r"text NOT IN ('', '\r')"
# Fast path: these lines are valid both inside and outside a quoted field, so no regex match is needed.
_IS_PLAIN_LINE = r"""NOT contains(text, '"') AND NOT contains(text, '\r')"""
_BAD_QUOTES_MESSAGE = (
    "a quote is not closed, or a quote or carriage return is out of place"
)


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously. The message identifies the file and row."""


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the named columns of UTF-8 CSV files with the same header as strings. Missing and empty fields are null.

    Unless the files have a ``row_original`` column, rows are numbered by file name and position in the file.

    Raises:
        MalformedCsvError: If quoting is invalid, a row has more fields than the header, or the headers differ.
    """
    lines_df = read_lines(spark, path)
    records_df = _records(lines_df)
    header_row = records_df.filter("place = 1").orderBy("file").first()
    header = next(csv.reader([header_row.text])) if header_row else []
    schema = ", ".join(f"cell_{index} string" for index in range(len(header) or 1))

    def parse_record(text: Column) -> Column:
        return from_csv(text, schema, {"escape": '"'})

    header_mismatch = (col("place") == 1) & (
        parse_record(col("text"))
        != parse_record(lit(header_row.text if header_row else ""))
    )
    _raise_if_malformed(
        records_df,
        when(header_mismatch, "the header does not conform to that of the first file")
        .when(~_matches_prefix(_COMPLETE_RECORD), _BAD_QUOTES_MESSAGE)
        .when(
            _matches_prefix(f"(?:{_CELL},){{{len(header)}}}+"),
            f"there are more than {len(header)} cells",
        ),
    )

    data_df = records_df.filter("place > 1").withColumn(ROW_NUMBER_COL, col("place"))
    if ROW_NUMBER_COL not in header and len(lines_df.inputFiles()) > 1:
        data_df = with_global_row_number(
            data_df, ["file"], "place", ROW_NUMBER_COL, FIRST_DATA_ROW
        )
    named_cols = [
        col(f"cells.cell_{header.index(name)}").alias(name)
        for name in dict.fromkeys(header)
        if name
    ]
    return data_df.withColumn("cells", parse_record(col("text"))).select(
        *([] if ROW_NUMBER_COL in header else [ROW_NUMBER_COL]), *named_cols
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record of one or more UTF-8 files as ``text``, with its ``file`` and 1-based position (``place``).

    Raises:
        MalformedCsvError: If quoting is invalid.
    """
    return _records(read_lines(spark, path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``text``, with its ``file`` and split ``offset``. Byte order marks are skipped."""
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "value AS text",
    )


def _records(lines_df: DataFrame) -> DataFrame:
    all_single_line = lines_df.filter(
        ~(expr(_IS_PLAIN_LINE) | _matches_prefix(_COMPLETE_RECORD))
    ).isEmpty()
    records_df = (
        _number_single_line_records(lines_df)
        if all_single_line
        else _assemble_multiline_records(lines_df)
    )
    return records_df.withColumn("text", rtrim("text", lit("\r")))


def _number_single_line_records(lines_df: DataFrame) -> DataFrame:
    """Return each non-empty line's ``text`` and position (``place``) in its ``file``, without sorting the lines."""
    # A task reads a file split in order, so lines within a split get consecutive IDs.
    indexed_df = stage_compressed(
        lines_df.filter(_NOT_EMPTY).withColumn("tick", monotonically_increasing_id()),
        "lines",
    )
    return with_global_row_number(
        indexed_df, ["offset"], "tick", "place", 1, within=["file"]
    ).select("file", "place", "text")


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Like :func:`_number_single_line_records`, but for multiline records. Only incomplete fragments are shuffled."""
    fragments_df = build_record_fragments(lines_df)
    record_text = array_join(
        sort_array(collect_list(struct("offset", "line", "text")))["text"], "\n"
    )
    merged_df = stage(
        fragments_df.filter("NOT whole")
        .groupBy("file", "place")
        .agg(record_text.alias("text")),
        "records",
    )
    return (
        fragments_df.filter(f"whole AND {_NOT_EMPTY}")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def build_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Merge each task's lines into fragments with a record number (``place``) and a completeness flag (``whole``).

    Invalid quoting is rejected here because an unclosed quote would turn the rest of the file into one record.
    """
    is_plain = expr(_IS_PLAIN_LINE)
    has_odd_quotes = expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1"""
    )
    line_flags = {
        "empty": ~expr(_NOT_EMPTY),
        "turn": has_odd_quotes
        & _matches_prefix(f"{_UNTERMINATED_RECORD}|{_CONTINUATION}"),
        "fits_outside": is_plain
        | _matches_prefix(f"{_COMPLETE_RECORD}|{_UNTERMINATED_RECORD}"),
        "fits_inside": is_plain | _matches_prefix(_CONTINUATION),
    }
    fragments_df = stage_compressed(
        lines_df.withColumns(line_flags).mapInArrow(join_lines, FRAGMENT_SCHEMA),
        "pieces",
    )
    splits_df = _resolve_split_states(fragments_df)
    _raise_if_malformed(
        splits_df.selectExpr("file", "earlier + broken AS place"),
        when(isnotnull("place"), _BAD_QUOTES_MESSAGE),
    )
    split_states_df = splits_df.select("file", "offset", "begins_inside", "earlier")
    return even_join(
        fragments_df, split_states_df, ["file", "offset"], "inner", spread_by=["line"]
    ).selectExpr(
        "file",
        "offset",
        "line",
        "text",
        "earlier + IF(begins_inside, place_1, place_0) AS place",
        "odd = begins_inside AND NOT turn AS whole",
    )


def _resolve_split_states(fragments_df: DataFrame) -> DataFrame:
    """Return each split's quote state, preceding record count (``earlier``) and first malformed record (``broken``).

    A split starts inside a quoted field (``begins_inside``) if the file's preceding splits toggle the quote state an
    odd number of times. The window functions process only one row per split.
    """
    splits_df = fragments_df.groupBy("file", "offset").agg(
        expr("count_if(turn) AS turns"),
        *(
            expr(f"max(place_{start_state}) AS records_{start_state}")
            for start_state in (0, 1)
        ),
        *(
            expr(
                f"min(place_{start_state}) FILTER (WHERE broken_{start_state}) AS misfit_{start_state}"
            )
            for start_state in (0, 1)
        ),
    )
    window_sql = "OVER (PARTITION BY file ORDER BY offset)"
    resolved_df = splits_df.selectExpr(
        "*",
        f"(sum(turns) {window_sql} - turns) % 2 = 1 AS begins_inside",
        f"sum(turns) {window_sql} % 2 = 1 AND lead(offset) {window_sql} IS NULL AS ends_open",
    ).selectExpr("*", "IF(begins_inside, records_1, records_0) AS records")
    first_malformed_sql = "coalesce(IF(begins_inside, misfit_1, misfit_0), IF(ends_open, records, NULL)) AS broken"
    preceding_count_sql = f"sum(records) {window_sql} - records AS earlier"
    return stage(
        resolved_df.selectExpr(
            "file", "offset", "begins_inside", preceding_count_sql, first_malformed_sql
        ),
        "splits",
    )


def _matches_prefix(pattern: str) -> Column:
    return col("text").rlike(rf"\A(?:{pattern})")


def _raise_if_malformed(records_df: DataFrame, error_message: Column) -> None:
    errors_df = records_df.select("file", "place", error_message.alias("fault")).filter(
        "fault IS NOT NULL"
    )
    if first_error := errors_df.orderBy("file", "place").first():
        raise MalformedCsvError(
            f"{first_error.file}, row {first_error.place}: {first_error.fault}"
        )
