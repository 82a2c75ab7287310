"""End-to-end tests of the corpus queries on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from scrubline.llm import queries, sql
from tests.llm.support import EDGE_CASE_TEXTS, write_input_folder, generate_prose, table
from tests.support import assert_matches_sql

EXPECTED_COLUMNS = {
    "personal_data_spans": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "benchmark_contamination": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "shared_lines": "doc_id n_lines n_dropped kept_sha256 keep_bitmap",
    "secret_spans": "doc_id n_assign n_access n_hex base_sha256 spans",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept lost_share",
    "language_model_scores": "doc_id held_out n_tokens n_known train_tokens base_score score bits_per_byte",
    "near_duplicates": "doc_id n_shingles component_id kept",
    "jaccard_components": "doc_id n_shingles component_id",
    "source_mix": "doc_id size source_size target taken source copies",
    "url_verdicts": "page_id host path rule verdict",
    "token_index": "doc_id start n_tokens ids_crc32",
}

EDGE_CASE_ROWS = [
    (row_id, text, text) for row_id, text in enumerate(EDGE_CASE_TEXTS, start=-3)
]
EDGE_CASE_ROWS += [
    (None, None, None),
    (None, generate_prose(1, 50), "a"),
    (2**63 - 1, "http://a.net/es/", "a"),
] * 2


def write_query_inputs(path, rows):
    """Write the three input tables, with extra columns that conflict with every query output column name."""
    tables = {
        "documents": table(rows, ("doc_id", "text", "source")),
        "benchmark": table(rows, ("item_id", "text")),
        "pages": table(rows, ("page_id", "url")),
    }
    extra_columns = dict.fromkeys(
        " ".join(EXPECTED_COLUMNS.values()).split(),
        pa.array([[0.5]] * len(rows), pa.list_(pa.float64())),
    )
    wide_tables = {
        name: pa.table(extra_columns | dict(zip(tbl.column_names, tbl.columns)))
        for name, tbl in tables.items()
    }
    return write_input_folder(path, **wide_tables)


@pytest.fixture(scope="module")
def outputs(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single small query cannot saturate the cores."""
    input_dirs = [
        write_query_inputs(tmp_path_factory.mktemp("corpus"), rows)
        for rows in (EDGE_CASE_ROWS, [])
    ]

    def run_query(name):
        return [
            getattr(queries, name)(spark, input_dir).toArrow()
            for input_dir in input_dirs
        ]

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outputs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_returns_complete_result_for_each_edge_case_row(name, outputs):
    edge_case_result, empty_result = outputs[name].result()
    assert (
        edge_case_result.column_names
        == empty_result.column_names
        == EXPECTED_COLUMNS[name].split()
    )
    assert (edge_case_result.num_rows, empty_result.num_rows) == (
        len(EDGE_CASE_ROWS),
        0,
    )
    columns_with_nulls = {
        column
        for column in edge_case_result.column_names
        if edge_case_result[column].null_count
    }
    assert columns_with_nulls <= {"doc_id", "page_id", "component_id", "source", "rule"}


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if hasattr(sql, name.upper())]
)
def test_query_matches_sql(spark, data_dir, name):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir), input_dir, getattr(sql, name.upper())
    )
