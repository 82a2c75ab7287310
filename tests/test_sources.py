"""Tests for input readers, output writers and scratch storage."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scrubline.sources.csv_files import MalformedCsvError, read_csv
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import (
    CHECKPOINT_SETTING,
    Location,
    scratch,
    short_lived_scratch,
)
from scrubline.sources.tables import MOVEMENTS, ORDERS, PRODUCTS, ROW_NUMBER_COL, SALES
from tests.support import settings, collect_tuples


def test_csv_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path):
    header = (
        "remark,date,"
        + ",".join(field for field in SALES.fields if field != "sale_date")
        + ",,,remark"
    )
    content = f'\ufeff{header}\r\nx,1/2/24,007,,"a ""b""\nc\\"\r\ny,, 8 \r\n'
    (tmp_path / "till.csv").write_text(content, encoding="utf-8")
    raw_df = InputFolder(
        spark, str(tmp_path), {SALES.name: str(tmp_path / "till.csv")}
    ).raw(SALES)
    assert raw_df.columns == [ROW_NUMBER_COL, *SALES.fields]
    expected = [(2, "007", "1/2/24", 'a "b"\nc\\'), (3, " 8 ", None, None)]
    assert (
        collect_tuples(raw_df, ROW_NUMBER_COL, "order_id", "sale_date", "product")
        == expected
    )


def test_rows_are_numbered_across_files_and_splits(spark, tmp_path, as_if_large):
    table_dir = tmp_path / f"{PRODUCTS.name}.csv"
    table_dir.mkdir()
    for filename, product_ids in [
        ("a.csv", range(0, 300)),
        ("b.csv", range(300, 2000)),
    ]:
        (table_dir / filename).write_text(
            "\n".join([",".join(PRODUCTS.fields), *(f"{n},,,,,," for n in product_ids)])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = InputFolder(spark, str(tmp_path)).raw(PRODUCTS)
        assert collect_tuples(raw_df, ROW_NUMBER_COL, "product_id") == [
            (n + 2, str(n)) for n in range(2000)
        ]


def test_multiline_csv_is_read_correctly_across_splits(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    fragments = ["", "a", " ", ",", '"', "\n", "\n\n", "\r\n", "\\", "ạ", '",']
    records = [
        ["".join(rng.choices(fragments, k=3)) for _ in range(3)] for _ in range(1500)
    ]
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["a", "b", "c"], *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_tuples(read_csv(spark, str(tmp_path / "t.csv")))
    assert actual == [
        (row_number, *(cell or None for cell in record))
        for row_number, record in enumerate(records, start=2)
    ]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ('1,5" nail\n2,"open\n3,c\n4,d\n', "row 3: a quote is not closed"),
        ('1,"two\nlines"\n\n2,"open\n3,"c"\n', "row 3: a quote is not closed"),
        ('1,"a,b"\n2,b\n3,14,02\n', "row 4: there are more than 2 cells"),
    ],
)
def test_malformed_csv_raises_with_filename_and_row_number(
    spark, tmp_path, rows, complaint
):
    # The malformed rows are synthetic.
    (tmp_path / "t.csv").write_text(f"id,text\n{rows}")
    with pytest.raises(MalformedCsvError, match=f"t.csv, {complaint}"):
        read_csv(spark, str(tmp_path / "t.csv"))


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    table_dir = tmp_path / f"{PRODUCTS.name}.csv"
    table_dir.mkdir()
    for filename, header in [
        ("a.csv", PRODUCTS.fields),
        ("b.csv", reversed(PRODUCTS.fields)),
    ]:
        (table_dir / filename).write_text(",".join(header) + "\n1,2,3,4,5,6,7\n")
    with pytest.raises(Exception, match="header does not conform"):
        InputFolder(spark, str(tmp_path)).raw(PRODUCTS)


def test_errors_list_all_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / f"{PRODUCTS.name}.csv").write_text(
        "product_id,category,price_vnd,stock_qty,status\n"
    )
    inputs = InputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="one, two$"):
        inputs.require(["one", PRODUCTS.name, "two"])
    with pytest.raises(ValueError, match="product_name, weight_kg$"):
        inputs.raw(PRODUCTS)


def test_clean_spreadsheet_tables_are_cast_to_their_schema(spark, tmp_path):
    content = (
        ",".join(MOVEMENTS.fields)
        + "\nM1,I,IN,2.50,2024-01-02,,,,\nM2,I,IN,NaN,45213,,,,\n"
    )
    (tmp_path / f"{MOVEMENTS.clean_name}.csv").write_text(content)
    movements_df = InputFolder(spark, str(tmp_path)).clean(MOVEMENTS)
    assert movements_df.dtypes == list(MOVEMENTS.clean_types.items())
    assert collect_tuples(
        movements_df, ROW_NUMBER_COL, "quantity", "movement_date"
    ) == [(2, 2.5, date(2024, 1, 2)), (3, None, None)]


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi", twice',
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
        "Đặng",
        "#",
        "x" * 100_000,
        None,
    ]
    records = [(n, text, date(1678, 1, 1), 10**18) for n, text in enumerate(texts)]
    df = spark.createDataFrame(
        [*records, (99, "", None, None)], "n int, text string, day date, amount bigint"
    )
    outputs = OutputFolder(spark, str(tmp_path / "new"), "csv")
    outputs.write("t", df.limit(1))
    assert collect_tuples(outputs.write("t", df.coalesce(1))) == [
        *records,
        (99, None, None, None),
    ]
    (part_file,) = (tmp_path / "new" / "t.csv").glob("*.csv")
    content = part_file.read_text(encoding="utf-8")
    assert content.startswith(
        f"n,text,day,amount\n0, padded ,1678-01-01,{10**18}\n"
    ) and content.endswith("\n99,,,\n")


def test_output_cannot_overwrite_input(spark, tmp_path):
    inputs = InputFolder(spark, str(tmp_path / "raw"))
    for target in (tmp_path / "raw", tmp_path):
        with pytest.raises(ValueError, match="holds the input"):
            OutputFolder.beside(inputs, str(target))
    OutputFolder.beside(inputs, str(tmp_path / "raw_clean"))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_dirs(spark):
    unscoped_dir = scratch(spark, "test")
    with short_lived_scratch():
        scoped_dir = scratch(spark, "test")
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Location(spark, checkpoint_dir).contains(unscoped_dir)


def test_scratch_requires_shared_warehouse_without_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": tmp_path.as_uri()}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Location(spark, str(tmp_path)).contains(scratch(spark, "test"))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch(spark, "test")
