"""Compare every query that has a reference SQL implementation against its DuckDB result."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from scrubline.cli import get_named_queries
from scrubline.sources.tables import ALL_TABLES
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, assert_same_rows

QUERIES = get_named_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Append the smallest sample dataset to the edge-case tables, so that a single run covers both."""
    merged_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(merged_dir)
    for name in [*(table.name for table in ALL_TABLES), "mail_domains"]:
        edge_cases = pq.read_table(merged_dir / f"{name}.parquet")
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        order_col = edge_cases.column_names[0]
        sample = sample.set_column(
            0, order_col, pc.add(sample[order_col], 1_000_000)
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), merged_dir / f"{name}.parquet"
        )
    return str(merged_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since a single small query cannot keep all cores busy."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder), folder, get_reference_sql(name)
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, comparisons):
    comparisons[name].result()


@pytest.mark.parametrize(
    "wrong", [[(1, 2.0)], [(1, 2.0), (1, 2.00001)], [(1, 2.0), (None, 2.0)]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, 2.0), (1, 2.0)])
