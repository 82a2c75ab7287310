"""The exact profiles restated in DuckDB SQL, for the tests to compare with."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from scrubline.functions.sql import (
    ACCENTED_CHARS,
    WHITESPACE_PATTERN,
    blank,
    date,
    number,
    round_ratio_half_even,
    trimmed,
    union,
)
from scrubline.profiling.queries import CATEGORY_COLUMNS
from scrubline.sources.tables import ALL_TABLES, FOREIGN_KEYS, Table


def _unpivot_sql(choose: Callable[[Table], Iterable[str]]) -> str:
    return union(
        f"""SELECT '{table.name}' AS table_name, '{field}' AS column_name, {table.fields.index(field) + 1} AS column_no,
                   {len(table.fields)} AS column_count, row_original, {table.id} AS row_id, {field} AS cell
            FROM {table.name}"""
        for table in ALL_TABLES
        for field in choose(table)
    )


_ALL_CELLS_SQL = _unpivot_sql(lambda table: table.fields)

PROFILE_OVERVIEW = f"""
SELECT table_name, column_name, column_no, column_count, count(*) AS row_count,
       CASE WHEN bool_and(is_blank) THEN 'empty' WHEN bool_or(NOT is_blank AND value IS NULL) THEN 'text'
            WHEN bool_and(value = trunc(value)) THEN 'integer' ELSE 'decimal' END AS inferred_type,
       list(cell ORDER BY row_original)[1] AS cell_1, list(cell ORDER BY row_original)[2] AS cell_2,
       list(cell ORDER BY row_original)[3] AS cell_3
FROM (SELECT *, {blank("cell")} AS is_blank, {number("cell")} AS value FROM ({_ALL_CELLS_SQL})) GROUP BY ALL"""

PROFILE_MISSING = f"""
SELECT table_name, column_name, count(*) - count(cell) AS null_cells,
       count(cell) FILTER ({blank("cell")}) AS blank_cells,
       {round_ratio_half_even("100 * null_cells", "count(*)", 2)} AS null_pct
FROM ({_ALL_CELLS_SQL}) GROUP BY table_name, column_name HAVING null_cells + blank_cells > 0"""

PROFILE_NUMBERS = f"""
SELECT table_name, column_name, count(value) AS number_cells, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM (SELECT *, {number("cell")} AS value FROM ({_unpivot_sql(lambda table: table.numbers)})) GROUP BY ALL"""

PROFILE_TEXT = f"""
SELECT table_name, column_name, sum(cells)::BIGINT AS filled_cells, count(cell) AS distinct_values,
       first(cell ORDER BY cells DESC, first_row) AS top_value, max(cells) AS top_count
FROM (SELECT table_name, column_name, cell, count(cell) AS cells, min(row_original) AS first_row
      FROM ({_ALL_CELLS_SQL}) GROUP BY ALL) GROUP BY ALL"""

PROFILE_DATE_FORMATS = rf"""
SELECT table_name, column_name,
       CASE regexp_replace(coalesce(cell, ''), '\d', '9', 'g')
            WHEN '' THEN 'missing' WHEN '99/99/9999' THEN 'DD/MM/YYYY' WHEN '9999-99-99' THEN 'YYYY-MM-DD'
            WHEN '99-99-9999' THEN 'DD-MM-YYYY' WHEN '99/99/99' THEN 'DD/MM/YY' ELSE 'other' END AS shape,
       count(*) AS cells, first(cell ORDER BY row_original) AS example
FROM ({_unpivot_sql(lambda table: table.dates)}) GROUP BY ALL"""

PROFILE_SPELLINGS = f"""
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, min(row_original)) AS place,
       cell AS spelling, count(*) AS cells, canonical
FROM ({_unpivot_sql(lambda table: CATEGORY_COLUMNS.get(table, ()))})
LEFT JOIN value_aliases AS known ON field_name = column_name AND known.spelling = lower({trimmed("cell")})
GROUP BY table_name, column_name, cell, canonical"""

PROFILE_UNREADABLE_CELLS = union(
    f"""SELECT '{table.name}' AS table_name, '{field}' AS column_name, {field} AS cell, count(*) AS cells,
               min(row_original) AS first_row
        FROM {table.name}
        WHERE NOT {blank(field)} AND {date(field, table.name) if field in table.dates else number(field)} IS NULL
        GROUP BY ALL"""
    for table in ALL_TABLES
    for field in table.numbers + table.dates
)

_IS_NOT_RETURNED = "coalesce(status, '') <> 'returned'"
_IS_SMALL_AMOUNT = f"{number('amount')} > 0 AND {number('amount')} < 100000"
_STRIPPED_PHONE = f"regexp_replace(phone, '{WHITESPACE_PATTERN}|[.-]', '', 'g')"

PROFILE_ISSUE_COUNTS = union(
    f"SELECT '{table}' AS table_name, '{issue}' AS issue, count(*) AS issue_rows FROM {table} WHERE {condition}"
    for table, issue, condition in [
        (
            "store_sales",
            "negative_not_returned",
            f"{number('amount')} < 0 AND {_IS_NOT_RETURNED}",
        ),
        (
            "store_sales",
            "positive_returned",
            f"{number('amount')} > 0 AND status = 'returned'",
        ),
        (
            "store_sales",
            "small_not_returned",
            f"{_IS_SMALL_AMOUNT} AND {_IS_NOT_RETURNED}",
        ),
        (
            "employees",
            "age_invalid",
            f"coalesce({number('age')}, 0) NOT BETWEEN 18 AND 65",
        ),
        (
            "employees",
            "score_invalid",
            f"coalesce({number('perf_score')}, 0) NOT BETWEEN 1 AND 5",
        ),
        ("employees", "salary_negative", f"{number('salary_k_vnd')} < 0"),
        ("employees", "salary_high", f"{number('salary_k_vnd')} > 1e7"),
        ("employees", "email_no_at", "email NOT LIKE '%@%'"),
        ("employees", "email_accented", f"regexp_matches(email, '[{ACCENTED_CHARS}]')"),
        ("shop_customers", "email_no_at", "email NOT LIKE '%@%'"),
        (
            "shop_customers",
            "phone_nine_digits",
            f"regexp_full_match({_STRIPPED_PHONE}, '[35789][0-9]{{8}}')",
        ),
        ("shop_products", "price_not_positive", f"{number('price_vnd')} <= 0"),
        ("shop_products", "stock_negative", f"{number('stock_qty')} < 0"),
        ("shop_orders", "currency_usd", "currency = 'USD'"),
        (
            "shop_orders",
            "address_empty",
            "shipping_address IS NULL OR shipping_address = ''",
        ),
        (
            "shop_orders",
            "address_unclosed",
            f"shipping_address <> '' AND {trimmed('shipping_address')} NOT LIKE '%}}'",
        ),
        ("shop_orders", "discount_null", "discount_pct IS NULL"),
        ("inventory", "stock_negative", f"{number('stock_qty')} < 0"),
        (
            "inventory",
            "stock_above_max",
            f"{number('stock_qty')} > {number('max_stock')}",
        ),
        (
            "inventory",
            "reorder_at_least_max",
            f"{number('reorder_point')} >= {number('max_stock')}",
        ),
        ("inventory", "cost_not_positive", f"{number('unit_cost_vnd')} <= 0"),
        ("purchase_orders", "currency_usd", "currency = 'USD'"),
        ("stock_movements", "quantity_negative", f"{number('quantity')} < 0"),
    ]
)

DUPLICATE_CENSUS = union(
    f"""SELECT '{table.name}' AS table_name, count(*) AS total_rows,
               count(*) - count(DISTINCT [{", ".join(table.fields)}]) AS repeated_rows,
               count(*) - count(DISTINCT [{table.id}]) AS repeated_id_rows,
               count(DISTINCT [{table.id}]) FILTER (id_rows > 1) AS repeated_ids
        FROM (SELECT *, count(*) OVER (PARTITION BY {table.id}) AS id_rows FROM {table.name})"""
    for table in ALL_TABLES
)

ID_CONFLICTS = f"""
SELECT table_name, row_id, column_name AS field, count(DISTINCT [cell]) AS distinct_values,
       arg_min_null(cell, row_original) AS first_cell, arg_max_null(cell, row_original) AS last_cell
FROM ({_ALL_CELLS_SQL}) WHERE row_id IS NOT NULL GROUP BY table_name, row_id, column_name HAVING distinct_values > 1"""

ORPHAN_CENSUS = union(
    f"""SELECT '{link.child.name}' AS child_table, '{link.column}' AS child_column, count(*) AS checked_rows,
               count(*) FILTER ((key IN (SELECT {link.parent.id} FROM {link.parent.name})) IS NOT TRUE) AS orphan_rows
        FROM (SELECT {link.column} AS key FROM {link.child.name}) WHERE key <> '' OR {link.column != "reference_po"}"""
    for link in FOREIGN_KEYS
)

ORPHAN_KEYS = union(
    f"""WITH parent AS (SELECT {link.parent.id} AS id FROM {link.parent.name})
        SELECT *, (SELECT min(id) FROM parent WHERE upper({trimmed("id")}) = upper({trimmed("missing_key")})) AS near_id
        FROM (SELECT '{link.child.name}' AS child_table, '{link.column}' AS child_column, {link.column} AS missing_key,
                     count(*) AS child_rows, min(row_original) AS first_row
              FROM {link.child.name} ANTI JOIN parent ON id = {link.column}
              WHERE NOT {blank(link.column)} GROUP BY ALL)""" for link in FOREIGN_KEYS
)
