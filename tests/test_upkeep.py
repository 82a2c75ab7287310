"""Tests for flag history, alias suggestions and the shop report against hand-calculated results.

All names are synthetic.
"""

from __future__ import annotations

import unicodedata

import pytest

from scrubline.cli import main
from scrubline.jobs.aliases import (
    ALIAS_FIELDS,
    SUGGESTED_ALIASES_TABLE,
    count_spellings,
    suggest_aliases,
)
from scrubline.jobs.analysis import SHOP_REPORT_NAME
from scrubline.labels import UNKNOWN
from scrubline.sources.dictionaries import ALIAS_TYPES, build_alias_table
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, SALES
from tests.support import create_raw_df, collect_tuples, write_tables

# Prices of six products across three runs. Negative prices are flagged.
PRICES = [(-1, -2, -3), (-1, -2, 5), (-1, 5, -3), (5, -2, -2), (5, 5, -3), (-1, 5, 5)]


def test_alias_suggestions_prefer_dictionary_and_fall_back_to_usage(spark):
    names = ["vo thi ha"] * 3 + [
        " VÕ THỊ HÀ",
        unicodedata.normalize("NFD", "võ  thị hà"),
        "Vô Thị Hạ",
    ]
    names += ["Lý Đa", "Lý Đá", "ly da", "Tom", "\t"]
    regions = ["HN", "HÀ  NÔI", "vinh", "Huế", "hue"]
    rows = [{"salesperson": name} for name in names] + [
        {"region": region} for region in regions
    ]
    aliases = build_alias_table(
        spark,
        {
            "region": {
                "Hà Nội": ["hn"],
                "Vĩnh": ["v"],
                "Nghệ An": ["vịnh"],
                "Tom": ["t"],
            }
        },
    )
    suggestions_df = suggest_aliases(
        count_spellings({SALES: create_raw_df(spark, SALES, *rows)}), aliases
    )
    assert set(collect_tuples(suggestions_df.drop("field_name"))) == {
        ("hà  nôi", 1, "Hà Nội", "dictionary"),
        ("vinh", 1, None, "ambiguous"),
        *((spelling, 1, None, "none") for spelling in ("huế", "hue", "tom")),
        ("vo thi ha", 3, "Võ Thị Hà", "usage"),
        *((name.strip().lower(), 1, "Võ Thị Hà", "usage") for name in names[3:6]),
        *((name.lower(), 1, "Lý Đa", "usage") for name in names[6:9]),
    }


def test_aliases_job_extends_built_in_dictionary_by_default(spark, tmp_path):
    sales = [
        {"salesperson": name} for name in ("le minh cuong", "Lê minh cuong", "Tom")
    ]
    source = write_tables(
        tmp_path / "in", {**dict.fromkeys(ALIAS_FIELDS, ()), SALES: sales}
    )
    assert (
        main(
            [
                "aliases",
                "--source",
                source,
                "--target",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    suggestions_df = InputFolder(spark, str(tmp_path / "out")).read(
        SUGGESTED_ALIASES_TABLE, ALIAS_TYPES
    )
    assert collect_tuples(suggestions_df) == [
        ("salesperson", "lê minh cuong", "Lê Minh Cường")
    ]


def test_shop_report_reads_persisted_tables_and_separates_suspect_amounts(
    spark, tmp_path, capsys
):
    fields = ("customer_id", "product_id", "order_date", "unit_price_vnd", "currency")
    orders = [
        ("C", "P", "2024-01-05", "1000", "VND"),
        ("C", "P", "2024-02-05", "2000", "USD"),
        ("stranger", "P", "2024-01-06", "200000000", "EUR"),
        (None, "gone", "2024-01-07", "400", "VND"),
    ]
    tables = {
        ORDERS: [{"quantity": "1", **dict(zip(fields, order))} for order in orders],
        PRODUCTS: [
            {"product_id": "P", "category": category} for category in ("old", "*")
        ],
        CUSTOMERS: [{"customer_id": "C", "membership_tier": "gold"}],
    }
    clean_dir = str(tmp_path / "clean")
    reports_dir = str(tmp_path / "reports")
    analyze_args = ["analyze", "shop", "--source", clean_dir, "--target", reports_dir]
    assert main(analyze_args) == 1
    assert (
        "customers_clean, products_clean, orders_clean, ecommerce_flags"
        in capsys.readouterr().err
    )

    source = write_tables(tmp_path / "in", tables)
    assert (
        main(
            [
                "clean",
                "shop",
                "--source",
                source,
                "--target",
                clean_dir,
                "--format",
                "csv",
            ]
        )
        == main(analyze_args)
        == 0
    )
    report_df = InputFolder(spark, reports_dir).scan(SHOP_REPORT_NAME)
    assert collect_tuples(report_df.filter("level IN ('all', 'c', 'mt')")) == [
        ("all", "*", "*", "*", 4, 2, 3400, 1, 200_000_000),
        ("c", "*", "*", "*", 3, 2, 3000, 1, 200_000_000),
        ("c", "*", UNKNOWN, "*", 1, 0, 400, 0, 0),
        ("mt", "2024-01", "*", "Gold", 1, 1, 1000, 0, 0),
        ("mt", "2024-01", "*", UNKNOWN, 2, 1, 400, 1, 200_000_000),
        ("mt", "2024-02", "*", "Gold", 1, 1, 2000, 0, 0),
    ]
