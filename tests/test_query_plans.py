"""Test the physical plan properties that queries need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest

from scrubline.cli import get_named_queries
from scrubline.operators import cleaning
from scrubline.operators.joins import fits_broadcast
from scrubline.plans.catalog import plan_with_foreign_key_checks
from scrubline.plans.shop import clean_orders
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import ALL_TABLES, INVENTORY, ORDERS
from scrubline.streaming.arrivals import Inbox
from tests.support import settings, collect_tuples, write_tables


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        get_named_queries()[query_name](spark, str(data_dir / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["supply_chain_audit_log", "ecommerce_flags", "month_end_stock", "id_conflicts"],
)
def test_cleaning_avoids_python_udfs_windows_and_cartesian_joins(plan_of, name):
    assert not re.search("Python|InPandas|Window|Cartesian|NestedLoop", plan_of(name))


def test_row_level_ledger_windows_are_partitioned_by_item_and_slice(plan_of):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        plan_of("ledger_running_balance"),
    )
    row_windows = [window for window in windows if "row_original" in window]
    assert row_windows and all(
        re.match(r"item_id#\d+, _slice#\d+, ", window) for window in row_windows
    )


def test_orphan_census_reads_only_key_columns(plan_of):
    assert all(
        "," not in columns
        for columns in re.findall("ReadSchema: struct<(.*)>", plan_of("orphan_census"))
    )


@pytest.mark.parametrize("table", ALL_TABLES, ids=lambda table: table.name)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, data_dir, capsys, monkeypatch, table
):
    monkeypatch.setattr(cleaning, "stage", lambda df, purpose: df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_with_foreign_key_checks(
            InputFolder(spark, str(data_dir / "sf0.001")), table
        ).staged().rows.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_fits_broadcast_respects_auto_broadcast_threshold(spark, data_dir):
    inventory_df = InputFolder(spark, str(data_dir / "sf0.001")).raw(INVENTORY)
    assert fits_broadcast(inventory_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(inventory_df)


def test_row_level_rules_support_streaming_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", {ORDERS: [{"quantity": "2", "unit_price_vnd": "5"}]}
    )
    stream_df = Inbox(ORDERS, input_dir).stream(spark)
    writer = (
        clean_orders(stream_df, remaining=stream_df)
        .clean()
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")), "total_amount"
    ) == [(10,)]
