"""Tests for reading multiline CSV files across many input splits. The malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from itertools import accumulate

import pytest

from scrubline.sources.csv_files import (
    MalformedCsvError,
    read_csv,
    read_lines,
    read_records,
    build_record_fragments,
)
from tests.support import settings, collect_tuples

SPLIT_BYTES = 3000


@pytest.fixture(autouse=True)
def small_splits(spark):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(
        spark, {**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield


def written(cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(cells)
    return buffer.getvalue()


def test_only_records_spanning_splits_are_fragmented(spark, tmp_path):
    records = [
        "id,note\n",
        *(written([str(n), "line\n" * (n % 5) + "end"]) for n in range(3000)),
    ]
    (tmp_path / "t.csv").write_text("".join(records))

    def get_split_index(line_offset: int) -> int:
        return max(line_offset - 1, 0) // SPLIT_BYTES

    spanning_records = [
        (record_number,)
        for record_number, (offset, record) in enumerate(
            zip(accumulate(map(len, records), initial=0), records), start=1
        )
        if get_split_index(offset)
        != get_split_index(offset + record.rfind("\n", 0, -1) + 1)
    ]
    fragments_df = build_record_fragments(read_lines(spark, str(tmp_path)))
    assert (
        spanning_records
        and collect_tuples(fragments_df.filter("NOT whole").select("place").distinct())
        == spanning_records
    )


def test_complete_records_are_read_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "t.csv").write_text("id,note\n" + '1,"two\nlines"\n' * 2000)
    read_csv(spark, str(tmp_path)).explain()
    assert "partitioning" not in capsys.readouterr().out


def test_ambiguous_quote_state_is_resolved_from_preceding_splits(spark, tmp_path):
    rng = random.Random(1)
    embedded_csv = "\n".join(f"{n},plain" for n in range(1500))
    files = {
        "a": [
            ["id", "note"],
            *([str(n), "plain"] for n in range(1500)),
            ["x", embedded_csv],
            ["y", "z"],
        ],
        "b": [
            ["id", "note"],
            *(["\n" * rng.randint(1, 3), ",\n,"] for _ in range(1500)),
        ],
        **{f"c{n}": [["id", "note"], [str(n), "a\n\nb"]] for n in range(5)},
    }
    for name, records in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(map(written, records)))
    actual_df = read_records(spark, str(tmp_path)).selectExpr(
        "substring_index(file, '/', -1)", "place", "text"
    )
    assert collect_tuples(actual_df) == [
        (f"{name}.csv", record_number, written(record)[:-1])
        for name, records in files.items()
        for record_number, record in enumerate(records, start=1)
    ]


@pytest.mark.parametrize(
    ("broken", "afterwards"),
    [
        ('x,"open\n', "2,plain\n"),
        ('x,"open\n', '2,"quoted"\n'),
        ('x,"a"b\n', '2,"two\nlines"\n'),
        ('x,"a\nb"c\n', ""),
    ],
)
def test_malformed_quoting_in_later_split_reports_row_number(
    spark, tmp_path, broken, afterwards
):
    (tmp_path / "t.csv").write_text(
        "id,note\n" + '1,"two\nlines"\n\n' * 1000 + broken + afterwards * 1000
    )
    with pytest.raises(MalformedCsvError, match="t.csv, row 1002: a quote"):
        read_csv(spark, str(tmp_path))
