"""DuckDB reference queries that the tests compare job results against."""

from __future__ import annotations

from collections.abc import Iterable

from scrubline.flag_notes import FLAG_NOTES, SALARY_NOTES
from scrubline.functions.sql import (
    WHITESPACE_PATTERN,
    blank,
    round_half_even,
    number,
    plain,
    to_title_case,
    trimmed,
    union,
)
from scrubline.jobs.aliases import ALIAS_FIELDS
from scrubline.ledger.sql import LEDGER_MOVEMENTS, EXACT_BALANCES, moved
from scrubline.matching.sql import SUPPLIER_FUZZY_FLAGS
from scrubline.plans.sql import AUDITED_SQL_BY_TABLE, clean, duplicate_rank_sql, latest
from scrubline.reports.sql import (
    MONTHLY_PO_VALUE,
    PURCHASES_WITH_LEAD_TIME,
    TOP_SUPPLIERS,
    INVENTORY_WITH_VALUE,
)
from scrubline.sources.tables import (
    ALL_TABLES,
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SHOP_TABLES,
    SUPPLIERS,
    SUPPLY_CHAIN_TABLES,
    Table,
)

_FLAG_NOTES_MAP = (
    "MAP {"
    + ", ".join(f"'{flag_type}': '{note}'" for flag_type, note in FLAG_NOTES.items())
    + "}"
)
_FLAG_NOTE_EXPR = f"""CASE WHEN flag_type <> 'SALARY_ISSUE' THEN ({_FLAG_NOTES_MAP})[flag_type]
                 WHEN {number("value")} < 0 THEN '{SALARY_NOTES["negative"]}'
                 WHEN {number("value")} > 0 THEN '{SALARY_NOTES["too_high"]}'
                 ELSE '{SALARY_NOTES["missing"]}' END"""

_CROSS_ROW_FLAGS = {
    SUPPLIERS: f"""
        UNION ALL SELECT 'supplier_master', row_original, supplier_id, 'FUZZY_DUPLICATE',
                         'supplier_name', supplier_name,
                         '{FLAG_NOTES["FUZZY_DUPLICATE"]} ' || other_supplier_id || ', ' || other_name
                         || ' (similarity ' || score || ')'
                  FROM ({SUPPLIER_FUZZY_FLAGS})""",
    MOVEMENTS: f"""
        UNION ALL SELECT 'stock_movements', row_original, movement_id, 'NEGATIVE_BALANCE', 'running_balance',
                         {plain(round_half_even("balance * 100") + " * 0.01")}, '{FLAG_NOTES["NEGATIVE_BALANCE"]}'
                         || ' (opening balance ' || {plain("opening::VARCHAR::DOUBLE")} || ')'
                  FROM ({EXACT_BALANCES}) WHERE balance < 0""",
}


def _log(tables: Iterable[Table]) -> str:
    return union(
        f"""SELECT '{table.name}' AS table_name, row_original, row_id, entry[2] AS field, entry[3] AS old_value,
                   entry[4] AS new_value, entry[1] AS action
            FROM (SELECT row_original, {table.id} AS row_id, unnest(log) AS entry FROM ({AUDITED_SQL_BY_TABLE[table]}))
            WHERE entry IS NOT NULL
            UNION ALL SELECT '{table.name}', row_original, {table.id}, '{table.id}', {table.id},
                             NULL, 'DROPPED_DUPLICATE'
                      FROM {table.name} QUALIFY {duplicate_rank_sql(table)} > 1"""
        for table in tables
    )


def _flags(tables: Iterable[Table]) -> str:
    return union(
        f"""SELECT '{table.name}' AS table_name, row_original, row_id, entry[1] AS flag_type, entry[2] AS field,
                   entry[3] AS value, {_FLAG_NOTE_EXPR} AS note
            FROM (SELECT row_original, {table.id} AS row_id, unnest(flags) AS entry FROM ({AUDITED_SQL_BY_TABLE[table]}))
            WHERE entry IS NOT NULL {_CROSS_ROW_FLAGS.get(table, "")}"""
        for table in tables
    )


def _raw_row_counts(tables: Iterable[Table]) -> str:
    return union(
        f"SELECT '{table.name}' AS table_name, count(*) AS raw_rows FROM {table.name}"
        for table in tables
    )


def _counts(tables: Iterable[Table]) -> str:
    return union(f"""WITH log AS ({_log([table])}), flags AS ({_flags([table])})
            SELECT *, (SELECT count(*) FROM ({clean(table)})) AS clean_rows,
                   (SELECT count(*) FROM log WHERE action = 'DROPPED_DUPLICATE') AS dropped_rows,
                   (SELECT count(*) FROM log) AS log_entries, (SELECT count(*) FROM flags) AS flag_entries,
                   (SELECT count(DISTINCT row_original) FROM flags) AS flagged_rows
            FROM ({_raw_row_counts([table])})""" for table in tables)


SALES_CLEAN = clean(SALES)
HR_CLEAN = clean(EMPLOYEES)
CUSTOMERS_CLEAN = clean(CUSTOMERS)
PRODUCTS_CLEAN = clean(PRODUCTS)
ORDERS_CLEAN = clean(ORDERS)
SUPPLIERS_CLEAN = clean(SUPPLIERS)
INVENTORY_CLEAN = clean(INVENTORY)
PURCHASE_ORDERS_CLEAN = clean(PURCHASES)
MOVEMENTS_CLEAN = clean(MOVEMENTS)

SALES_AUDIT_LOG = f"SELECT * EXCLUDE (table_name) FROM ({_log([SALES])})"
HR_AUDIT_LOG = f"SELECT * EXCLUDE (table_name) FROM ({_log([EMPLOYEES])})"
ECOMMERCE_AUDIT_LOG = _log(SHOP_TABLES)
SUPPLY_CHAIN_AUDIT_LOG = _log(SUPPLY_CHAIN_TABLES)

HR_FLAGS = f"""
SELECT row_original, emp_id, full_name, flag_type, field, value, note
FROM ({_flags([EMPLOYEES])}) JOIN ({HR_CLEAN}) USING (row_original)"""
ECOMMERCE_FLAGS = _flags(SHOP_TABLES)
PROCUREMENT_FLAGS = _flags([SUPPLIERS, INVENTORY, PURCHASES])
MOVEMENT_FLAGS = _flags([MOVEMENTS])
ALL_FLAGS = _flags([EMPLOYEES, *SHOP_TABLES, *SUPPLY_CHAIN_TABLES])

ECOMMERCE_RUN = _counts(SHOP_TABLES)
SUPPLY_CHAIN_RUN = _counts(SUPPLY_CHAIN_TABLES)

SUPPLY_CHAIN_RESUME = f"""
SELECT list_position({[table.name for table in SUPPLY_CHAIN_TABLES]}, table_name)::INT AS stage, table_name,
       stage <= 2 AS reused, clean_rows, log_entries, flag_entries
FROM ({SUPPLY_CHAIN_RUN})"""

AUDIT_SUMMARY = f"""
SELECT table_name, kind, code, count(*) AS entries, count(DISTINCT row_original) AS affected_rows,
       100 * affected_rows / min(raw_rows) AS affected_pct
FROM (SELECT table_name, 'log' AS kind, action AS code, row_original FROM ({_log(ALL_TABLES)})
      UNION ALL SELECT table_name, 'flag', flag_type, row_original FROM ({_flags(ALL_TABLES)}))
JOIN ({_raw_row_counts(ALL_TABLES)}) USING (table_name) GROUP BY table_name, kind, code"""


def _in_canonical_values(field: str) -> str:
    return f"IN (SELECT canonical FROM value_aliases WHERE field_name = '{field}' UNION SELECT 'Không xác định')"


# Each entry is (table, check name, column, SQL condition that valid values satisfy).
_CHECKS = [
    (SALES, "not_null", "sale_date", "IS NOT NULL"),
    (SALES, "not_null", "clean_region", "IS NOT NULL"),
    (ORDERS, "not_null", "discount_pct", "IS NOT NULL"),
    (SALES, "range", "discount_pct", "BETWEEN 0 AND 100"),
    (SALES, "range", "month", "BETWEEN 1 AND 12"),
    (SALES, "range", "quarter", "BETWEEN 1 AND 4"),
    (EMPLOYEES, "range", "age", "BETWEEN 18 AND 65"),
    (EMPLOYEES, "range", "perf_score", "BETWEEN 1 AND 5"),
    (EMPLOYEES, "range", "leave_days", "BETWEEN 0 AND 30"),
    (EMPLOYEES, "range", "salary_vnd", ">= 0"),
    (PRODUCTS, "range", "stock_qty", ">= 0"),
    (INVENTORY, "range", "stock_qty", ">= 0"),
    (EMPLOYEES, "allowed", "gender", _in_canonical_values("gender")),
    (CUSTOMERS, "allowed", "membership_tier", _in_canonical_values("membership_tier")),
    (PRODUCTS, "allowed", "status", "IN ('active', 'inactive', 'unknown')"),
    (ORDERS, "allowed", "currency", "= 'VND'"),
    (PURCHASES, "allowed", "currency", "= 'VND'"),
    (SUPPLIERS, "allowed", "is_active", "IN ('Hoạt động', 'Không hoạt động')"),
    (SUPPLIERS, "allowed", "payment_terms", "IN ('NET30', 'NET60', 'COD')"),
]
_VALUE_CHECKS = [
    f"""SELECT '{table.name}', '{check}', '{column}', count(*),
               count(*) FILTER (NOT coalesce({column} {condition}, {check == "range"})) FROM ({clean(table)})"""
    for table, check, column, condition in _CHECKS
]
_UNIQUE_CHECKS = [
    f"""SELECT '{table.name}', 'unique', '*', count(*), count(*) - count(DISTINCT content)
        FROM (SELECT * EXCLUDE (row_original) FROM ({clean(table)})) AS content"""
    for table in ALL_TABLES
]

EXPECTATION_REPORT = f"""
SELECT *, failed_rows = 0 AS passed, column_name = 'payment_terms' AS advisory
FROM ({union(_VALUE_CHECKS + _UNIQUE_CHECKS)})
     AS checks(table_name, check_name, column_name, checked_rows, failed_rows)"""

SUPPLY_CHAIN_ANALYSIS_RUN = f"""
SELECT * FROM (
    SELECT count(*) AS po_rows, try_cast(coalesce(sum(total_amount), 0) AS BIGINT) AS po_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           (SELECT arg_max(cumulative_pct, place) FROM ({TOP_SUPPLIERS}) WHERE place <= 3) AS top3_pct,
           100 * count(*) FILTER (status = 'cancelled') / nullif(count(*), 0) AS cancelled_pct,
           (SELECT min(mean_monthly_value) FROM ({MONTHLY_PO_VALUE})) AS mean_monthly_value
    FROM ({PURCHASES_WITH_LEAD_TIME}))
POSITIONAL JOIN (
    SELECT avg(lead_time_days) AS mean_lead_days, median(lead_time_days) AS median_lead_days,
           100 * count(*) FILTER (lead_time_days > 21) / nullif(count(*), 0) AS long_lead_pct
    FROM ({PURCHASES_WITH_LEAD_TIME}) WHERE lead_time_days BETWEEN 1 AND 59)
POSITIONAL JOIN (
    SELECT count(*) FILTER (needs_reorder = 'Có') AS reorder_items,
           100 * reorder_items / nullif(count(*), 0) AS reorder_pct,
           try_cast(coalesce(sum(worth), 0) AS BIGINT) AS inventory_value
    FROM ({INVENTORY_WITH_VALUE}))
POSITIONAL JOIN (
    SELECT {moved("IN")}::DOUBLE AS in_qty, {moved("OUT")}::DOUBLE AS out_qty,
           ({moved("IN")} - {moved("OUT")})::DOUBLE AS net_qty,
           100 * {moved("RETURN")} / nullif(in_qty, 0) AS return_pct
    FROM ({LEDGER_MOVEMENTS}))"""

_EMPTY_TO_NULL_COLUMNS = [
    f"nullif({name}, '') AS {name}"
    for name, dtype in PURCHASES.clean_types.items()
    if dtype == "string"
]
CLEAN_CSV_EXPORT = f"SELECT * REPLACE ({', '.join(_EMPTY_TO_NULL_COLUMNS)}) FROM ({PURCHASE_ORDERS_CLEAN})"

DEDUPE_BY_ID = """
SELECT *, count(*) OVER (PARTITION BY movement_id) - 1 AS dropped_rows FROM stock_movements
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY row_original) = 1"""

ALL_TABLES_PUBLISH = union(
    f"""SELECT '{table.name}' AS table_name, row_original, nullif({table.id}, '') AS row_id,
               1 + row_number() OVER (ORDER BY row_original) AS export_row FROM ({clean(table)})"""
    for table in ALL_TABLES
)


def _is_changed(table: Table, field: str) -> str:
    raw_col = f"typed.{field}"
    clean_col = "tidy." + {"region": "clean_region", "salary_k_vnd": "salary_vnd"}.get(
        field, field
    )
    if field not in table.numbers:
        return f"{clean_col}::VARCHAR IS DISTINCT FROM {raw_col}"
    return f"""CASE WHEN {number(raw_col)} IS NULL THEN NOT ({blank(raw_col)} AND {clean_col} IS NULL)
                    ELSE {clean_col}::DOUBLE IS DISTINCT FROM {number(raw_col)} END"""


def _audit_check_sql(table: Table) -> str:
    return f"""
SELECT '{table.name}' AS table_name, field AS column_name, count(*) FILTER (changed) AS changed_cells,
       count(*) FILTER (changed AND logged) AS logged_cells, changed_cells - logged_cells AS unlogged_cells,
       min(row_original) FILTER (changed AND logged IS NULL) AS first_unlogged_row
FROM (SELECT unnest({list(table.fields)}) AS field)
LEFT JOIN (SELECT row_original, unnest({list(table.fields)}) AS field,
                  unnest([{", ".join(_is_changed(table, field) for field in table.fields)}]) AS changed
           FROM {table.name} AS typed JOIN ({clean(table)}) AS tidy USING (row_original)) USING (field)
LEFT JOIN (SELECT DISTINCT row_original, field, true AS logged FROM ({_log([table])})) USING (row_original, field)
GROUP BY field"""


AUDIT_TRAIL_CHECK = union(map(_audit_check_sql, ALL_TABLES))

REVIEW_WORKLIST = f"""
SELECT * EXCLUDE (note), note
FROM (SELECT table_name, row_original, row_id, count(*) AS flag_count,
             string_agg(DISTINCT flag_type, ',' ORDER BY flag_type) AS flag_types,
             max(CASE sign({number("value")}) WHEN -1 THEN 'negative' WHEN 1 THEN 'too_high' ELSE 'missing' END)
                 FILTER (flag_type = 'SALARY_ISSUE') AS salary_cause,
             string_agg(told, ' | ' ORDER BY told) AS note
      FROM (SELECT *, flag_type || ', ' || field || ' = ' || coalesce(value, '(empty)') || ': ' || note AS told
            FROM ({_flags([EMPLOYEES, *SHOP_TABLES, *SUPPLY_CHAIN_TABLES])}))
      GROUP BY table_name, row_original, row_id)
LEFT JOIN (SELECT 'supplier_master' AS table_name, row_original, other_supplier_id, other_name, score
           FROM ({SUPPLIER_FUZZY_FLAGS})) USING (table_name, row_original)
LEFT JOIN (SELECT 'stock_movements' AS table_name, row_original, {round_half_even("opening * 100")} / 100 AS opening_balance,
                  {round_half_even("balance * 100")} / 100 AS running_balance
           FROM ({EXACT_BALANCES}) WHERE balance < 0) USING (table_name, row_original)"""

SHOP_ANALYSIS_RUN = f"""
WITH facts AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'Không xác định') AS m, coalesce(category, 'Không xác định') AS c,
           coalesce(membership_tier, 'Không xác định') AS t, o.customer_id, amount_after_discount AS amount,
           o.row_original IN (SELECT row_original FROM ({_flags([ORDERS])})
                              WHERE flag_type IN ('PRICE_INVALID', 'PRICE_OUTLIER', 'CURRENCY_UNKNOWN')) AS doubtful
    FROM ({ORDERS_CLEAN}) o LEFT JOIN ({latest(PRODUCTS)}) USING (product_id)
    LEFT JOIN ({latest(CUSTOMERS)}) USING (customer_id)
)
SELECT ['mct', 'mc', 'mt', 'm', 'ct', 'c', 't', 'all'][grouping(m, c, t) + 1] AS level, coalesce(m, '*') AS order_ym,
       coalesce(c, '*') AS category, coalesce(t, '*') AS membership_tier, count(*) AS order_rows,
       count(DISTINCT customer_id) AS buyers,
       try_cast(coalesce(sum(amount) FILTER (NOT doubtful), 0) AS BIGINT) AS revenue,
       count(*) FILTER (doubtful) AS doubtful_rows,
       try_cast(coalesce(sum(amount) FILTER (doubtful), 0) AS BIGINT) AS doubtful_amount
FROM facts GROUP BY CUBE (m, c, t) HAVING count(*) > 0"""


def _normalize_spelling(text: str) -> str:
    return f"regexp_replace(replace(strip_accents(lower({text})), 'đ', 'd'), '{WHITESPACE_PATTERN}+', ' ', 'g')"


_RAW_SPELLINGS = union(
    f"""SELECT '{field}' AS field_name, lower({trimmed(field)}) AS spelling, {_normalize_spelling("spelling")} AS bare,
               nfc_normalize({to_title_case(field)}) AS name
        FROM {table.name} WHERE NOT {blank(field)}"""
    for table, fields in ALIAS_FIELDS.items()
    for field in fields
)

VALUE_ALIASES_SUGGEST = f"""
WITH spelled AS ({_RAW_SPELLINGS}), unlisted AS (
    SELECT field_name, spelling, bare, count(*) AS cells
    FROM spelled ANTI JOIN value_aliases USING (field_name, spelling) GROUP BY ALL
), judged AS (
    SELECT *, (SELECT list(DISTINCT canonical) FROM value_aliases a WHERE a.field_name = u.field_name
               AND u.bare IN ({_normalize_spelling("a.spelling")}, {_normalize_spelling("a.canonical")})) AS standards,
           (SELECT name FROM spelled s WHERE s.field_name = 'salesperson' AND s.field_name = u.field_name
            AND s.bare = u.bare AND strlen(name) > length(name)
            GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS usual
    FROM unlisted u
)
SELECT field_name, spelling, cells, if(len(standards) > 1, NULL, coalesce(standards[1], usual)) AS suggestion,
       CASE WHEN len(standards) > 1 THEN 'ambiguous' WHEN len(standards) = 1 THEN 'dictionary'
            WHEN usual IS NOT NULL THEN 'usage' ELSE 'none' END AS basis
FROM judged"""
