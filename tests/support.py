"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from scrubline.sources.tables import ROW_NUMBER_COL, Table

Record = Mapping[str, object]


def create_arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    """Build a raw Arrow table with nulls for omitted fields. Row numbers default to a sequence starting at 2."""
    schema = pa.schema(
        {ROW_NUMBER_COL: pa.int64(), **dict.fromkeys(table.fields, pa.string())}
    )
    return pa.Table.from_pylist(
        [
            {ROW_NUMBER_COL: row_number, **record}
            for row_number, record in enumerate(records, start=2)
        ],
        schema,
    )


def create_raw_df(spark: SparkSession, table: Table, *records: Record) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, records))


def write_tables(output_dir: Path, tables: Mapping[Table, Iterable[Record]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, records in tables.items():
        pq.write_table(
            create_arrow_table(table, records), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def apply_column_function(
    spark: SparkSession, function: Callable[[str], Column], values: Sequence[str | None]
) -> list:
    """Apply a column function to string values and collect the results."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(function("cell")).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_sql(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    columns, expected = run_sql(input_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)
