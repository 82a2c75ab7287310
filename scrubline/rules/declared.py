"""Declarative data quality rules for validating typed tables without table-specific code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scrubline.functions.text import quoted
from scrubline.operators.frames import union_all
from scrubline.operators.joins import even_join
from scrubline.session import map_concurrently

Tables = Mapping[str, DataFrame]


class Rule(Protocol):
    """Interface required by :func:`check_rules`. Any object with these three members satisfies it."""

    table: str
    flag_type: str

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return ``row_id`` and ``count`` for rows that violate the rule. ``df`` is the table plus ``row_id``."""


@dataclass(frozen=True)
class PredicateRule:
    """Flag rows where the SQL ``condition`` is true. Null is treated as false."""

    table: str
    flag_type: str
    condition: str

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.filter(self.condition).selectExpr("row_id", "1L AS count")


@dataclass(frozen=True)
class UniqueRule:
    """Flag duplicates on ``columns``, except one row per key with the smallest ``row_id``. Nulls compare as equal."""

    table: str
    flag_type: str
    columns: tuple[str, ...]

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        if df.columns[0] in self.columns:
            return (
                df.groupBy("row_id", *self.columns)
                .agg(expr("count(*) - 1 AS count"))
                .filter("count > 0")
            )
        row_counts_df = df.groupBy("row_id").count()
        retained_df = df.groupBy(*self.columns).agg(F.min("row_id").alias("row_id"))
        return row_counts_df.unionByName(
            retained_df.selectExpr("row_id", "-1L AS count")
        )


@dataclass(frozen=True)
class ForeignKeyRule:
    """Flag rows whose ``key`` is null or has no matching ``parent_key`` in the ``parent`` table."""

    table: str
    flag_type: str
    key: str
    parent: str
    parent_key: str

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent].select(col(self.parent_key).alias(self.key)).distinct()
        )
        key_counts_df = df.groupBy("row_id", self.key).count()
        return even_join(
            key_counts_df,
            parent_keys_df,
            [self.key],
            "left_anti",
            spread_by=["row_id"],
            census=df,
        )


@dataclass(frozen=True)
class ParentPredicateRule:
    """Flag rows where a SQL ``condition`` on their ``columns`` and their parent row's columns is true.

    ``parent_key`` must be unique. Rows without a parent pass.
    """

    table: str
    flag_type: str
    key: str
    parent: str
    parent_key: str
    columns: tuple[str, ...]
    condition: str

    def failures(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_df = tables[self.parent].withColumnRenamed(self.parent_key, self.key)
        key_counts_df = df.groupBy("row_id", self.key, *self.columns).count()
        joined_df = even_join(
            key_counts_df,
            parent_df,
            [self.key],
            "inner",
            spread_by=["row_id", *self.columns],
            census=df,
        )
        return joined_df.filter(self.condition)


def check_rules(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Count the violations of each rule by ``row_id``, the value of the validated table's first column."""

    def evaluate_rule(rule: Rule) -> DataFrame:
        table_df = tables[rule.table]
        failures_df = rule.failures(table_df.withColumn("row_id", table_df[0]), tables)
        return failures_df.selectExpr(
            f"{quoted(rule.table)} AS table_name",
            "row_id",
            f"{quoted(rule.flag_type)} AS flag_type",
            "count",
        )

    failures_df = union_all(map_concurrently(evaluate_rule, rules))
    totals_df = failures_df.groupBy("table_name", "row_id", "flag_type").agg(
        F.sum("count").alias("failed_rows")
    )
    return totals_df.filter("failed_rows > 0")


# Rules for a wholesale order book of customers, orders, line items and parts.
ORDER_BOOK_TABLES = ("lineitem", "orders", "customer", "part")
ORDER_BOOK_RULES = (
    ForeignKeyRule("lineitem", "ORPHAN_ORDER", "l_orderkey", "orders", "o_orderkey"),
    ForeignKeyRule("lineitem", "ORPHAN_PART", "l_partkey", "part", "p_partkey"),
    ParentPredicateRule(
        "lineitem",
        "SHIP_BEFORE_ORDER",
        "l_orderkey",
        "orders",
        "o_orderkey",
        columns=("l_shipdate",),
        condition="l_shipdate < o_orderdate",
    ),
    UniqueRule("lineitem", "DUPLICATE_KEY", ("l_orderkey", "l_linenumber")),
    ForeignKeyRule("orders", "ORPHAN_CUSTOMER", "o_custkey", "customer", "c_custkey"),
    PredicateRule(
        "orders", "STATUS_UNKNOWN", "(o_orderstatus IN ('O', 'F', 'P')) IS NOT TRUE"
    ),
    PredicateRule(
        "orders",
        "PRICE_INVALID",
        "o_totalprice IS NULL OR isnan(o_totalprice) OR o_totalprice <= 0",
    ),
    PredicateRule("customer", "BALANCE_NEGATIVE", "c_acctbal < 0"),
)
