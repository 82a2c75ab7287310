from __future__ import annotations

from scrubline.jobs.trail_check import _nullify_unchanged_text, changed_cells
from scrubline.sources.tables import ROW_NUMBER_COL, Table
from tests.support import create_raw_df, collect_tuples

NOTES = Table("notes", ("id", "note"), "notes_clean", "id string, note string")


def test_detects_all_changes_without_joining_unchanged_text(spark, shuffles):
    records = [
        {ROW_NUMBER_COL: n, "id": f"N{n}", "note": f"note {n}" if n != 9 else None}
        for n in range(3000)
    ]
    edits = {5: "note 6", 6: "note 5", 7: None, 9: ""}
    raw_df = create_raw_df(spark, NOTES, *records)
    clean_df = create_raw_df(
        spark,
        NOTES,
        *(
            {**row, "note": edits.get(row[ROW_NUMBER_COL], row["note"])}
            for row in records[:-1]
        ),
    )
    audit_log_df = spark.sql(
        f"VALUES (5L, 'note'), (5L, NULL), (6L, 'id') AS log({ROW_NUMBER_COL}, field)"
    )
    assert collect_tuples(changed_cells(NOTES, raw_df, clean_df, audit_log_df)) == [
        (row_number, "note", records[row_number]["note"], value, row_number == 5)
        for row_number, value in edits.items()
    ]
    for join_input_df in _nullify_unchanged_text(NOTES, raw_df, clean_df):
        assert collect_tuples(
            join_input_df.selectExpr(
                "count(id)", f"count_if(note IS NOT NULL AND {ROW_NUMBER_COL} >= 1024)"
            )
        ) == [(0, 0)]
