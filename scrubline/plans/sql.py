"""DuckDB SQL reference implementations of the cleaning plans, used for comparison in tests.

Each query returns the deduplicated rows, with raw values under their original column names, cleaned values as
``new_<column>``, and per-row ``log`` and ``flags`` lists in which inapplicable entries are null.
"""

from __future__ import annotations

import re

from scrubline.functions.sql import (
    alias,
    blank,
    category,
    date,
    date_action,
    to_exact_decimal,
    round_half_even,
    number,
    plain,
    to_title_case,
    trimmed,
)
from scrubline.rules.sql import (
    ADDRESSES_EXTRACT,
    COMPANY_NAMES_STANDARDIZE,
    EMAILS_REPAIR,
    PHONES_NORMALIZE,
)
from scrubline.sources.tables import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Table,
)


def duplicate_rank_sql(table: Table) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(table.fields)} ORDER BY row_original)"


def _deduplicate_sql(table: Table) -> str:
    return f"(SELECT * FROM {table.name} QUALIFY {duplicate_rank_sql(table)} = 1)"


def _entry(condition: str, code: str, field: str, *values: str) -> str:
    values_sql = ", ".join(f"({value})::VARCHAR" for value in values)
    return f"CASE WHEN {condition} THEN [{code}, '{field}', {values_sql}] END"


def _log(action: str, field: str, condition: str = "", new: str = "") -> str:
    new = new or f"new_{field}"
    return _entry(
        condition or f"{new} IS DISTINCT FROM {field}", f"'{action}'", field, field, new
    )


def _flag_sql(flag_type: str, field: str, condition: str, value: str = "") -> str:
    return _entry(condition, f"'{flag_type}'", field, value or field)


def is_orphan_sql(column: str, parent: Table) -> str:
    return f"({column} IN (SELECT parent.{parent.id} FROM {parent.name} AS parent)) IS NOT TRUE"


def _join_emails_sql(table: Table) -> str:
    return f"""JOIN (SELECT row_original, clean_email AS new_email, action AS email_action, valid AS email_valid
                     FROM ({EMAILS_REPAIR}) WHERE table_name = '{table.name}') USING (row_original)"""


def _join_phones_sql(table: Table) -> str:
    return f"""JOIN (SELECT row_original, clean_phone AS new_phone, valid AS phone_valid
                     FROM ({PHONES_NORMALIZE}) WHERE table_name = '{table.name}') USING (row_original)"""


def _parse_dates_sql(table: Table) -> str:
    return ", ".join(
        f"{date(field, table.name)} AS new_{field}" for field in table.dates
    )


def _cast_numbers_sql(table: Table) -> str:
    return ", ".join(
        f"{to_exact_decimal(field)} AS typed_{field}" for field in table.numbers
    )


_EMAIL_LOG = _entry(
    "email_action IS NOT NULL", "email_action", "email", "email", "new_email"
)
_EMAIL_FLAG = _flag_sql("EMAIL_INVALID", "email", "NOT email_valid", "new_email")
_PHONE_FLAG = _flag_sql("PHONE_INVALID", "phone", "NOT phone_valid", "new_phone")
_CURRENCY_COLUMNS = f"""upper({trimmed("currency")}) AS code, if(code IN ('USD', 'VND'), 'VND', currency) AS new_currency"""
_CURRENCY_LOG = _log("CURRENCY_FIXED", "currency", "code = 'USD'")
_CURRENCY_FLAG = _flag_sql(
    "CURRENCY_UNKNOWN", "currency", "new_currency IS DISTINCT FROM 'VND'"
)
_COST_FLAGS = f"""{_flag_sql("COST_NEGATIVE", "unit_cost_vnd", "new_unit_cost_vnd < 0", "new_unit_cost_vnd")},
                  {_flag_sql("COST_ZERO", "unit_cost_vnd", "new_unit_cost_vnd = 0", "new_unit_cost_vnd")}"""
_DISCOUNT_COLUMN = f"coalesce({number('discount_pct')}, 0) AS new_discount_pct"
_DISCOUNT_LOG = _log("FILLED_NULL", "discount_pct", "typed_discount_pct IS NULL", "0")

AUDITED_SALES = f"""
SELECT *, coalesce(lower(status) = 'returned', false) AS returned,
       {round_half_even("typed_amount")} AS rounded,
       if(rounded > 0 AND rounded < 100000 AND NOT returned, rounded * 1000, rounded) AS new_amount,
       trunc(typed_quantity)::BIGINT AS new_quantity,
       month(new_sale_date)::INT AS new_month, quarter(new_sale_date)::INT AS new_quarter,
       try(new_amount * (100 - coalesce(typed_discount_pct, 0)) * 0.01) AS discounted,
       {round_half_even("discounted")} AS new_amount_after_discount,
       if(new_sale_date IS NULL, [{_log("DROPPED_ROW", "sale_date", "true", "'PARSE_ERROR'")}], [
           {_log("DATE_FORMAT_INFERRED", "sale_date", "date_action = 'DATE_FORMAT_INFERRED'")},
           {_log("REGION_NORMALIZED", "region", new="new_clean_region")},
           {_log("NAME_NORMALIZED", "salesperson")},
           {_log("FILLED_NULL", "customer_id")},
           {_DISCOUNT_LOG},
           {_log("AMOUNT_STATUS_CONFLICT", "amount", "rounded < 0 AND NOT returned")},
           {_log("AMOUNT_NEGATIVE_RETURNED", "amount", "rounded < 0 AND returned")},
           {_log("AMOUNT_POSITIVE_RETURNED", "amount", "rounded > 0 AND returned")},
           {_log("AMOUNT_UNIT_FIXED", "amount", "new_amount <> rounded")}]) AS log,
       []::VARCHAR[][] AS flags
FROM (SELECT *, {_parse_dates_sql(SALES)}, {date_action("sale_date", "new_sale_date", SALES.name)} AS date_action,
             {_cast_numbers_sql(SALES)}, {_DISCOUNT_COLUMN}, coalesce(customer_id, 'UNKNOWN') AS new_customer_id,
             {category("region")} AS new_clean_region,
             coalesce({alias("salesperson")}, {to_title_case("salesperson")}) AS new_salesperson
      FROM {_deduplicate_sql(SALES)})"""

_HIRE_BEFORE_BIRTH_RULE = (
    "hired <= new_birth_year",
    "'HIRE_BEFORE_BIRTH'",
    "hire_date × birth_year",
)

AUDITED_EMPLOYEES = f"""
SELECT *, trunc(typed_birth_year)::BIGINT AS new_birth_year, year(new_hire_date) AS hired,
       coalesce(typed_age BETWEEN 18 AND 65, false) AS age_valid,
       if(age_valid, trunc(typed_age)::BIGINT, 2024 - new_birth_year) AS new_age,
       if(typed_leave_days BETWEEN 0 AND 30, trunc(typed_leave_days)::BIGINT, 0) AS new_leave_days,
       coalesce(valid_score, median(valid_score) OVER (), 3)::DOUBLE AS new_perf_score,
       if(salary >= 0, salary, NULL) AS new_salary_vnd,
       round((DATE '2024-01-01' - new_hire_date) / 365, 1) + 0 AS new_tenure_years,
       [{_log("NAME_NORMALIZED", "full_name")}, {_log("GENDER_NORMALIZED", "gender")},
        {_log("EDU_NORMALIZED", "education")}, {_log("AGE_RECALCULATED", "age", "NOT age_valid")},
        {_log("PERF_FILLED_MEDIAN", "perf_score", "valid_score IS NULL", plain("new_perf_score"))},
        {_log("SALARY_NEGATIVE_NULLED", "salary_k_vnd", "salary < 0", "NULL")},
        {_log("SALARY_NULL_KEPT", "salary_k_vnd", "salary IS NULL", "NULL")},
        {_log("LEAVE_DAYS_CAPPED", "leave_days", "typed_leave_days NOT BETWEEN 0 AND 30")},
        {_log("FILLED_NULL", "leave_days", "typed_leave_days IS NULL")},
        {_entry("date_action IS NOT NULL", "date_action", "hire_date", "hire_date", "new_hire_date")}, {_EMAIL_LOG},
        {_entry(*_HIRE_BEFORE_BIRTH_RULE, "'hire_year=' || hired", "'birth_year=' || new_birth_year")}] AS log,
       [{_flag_sql("AGE_RECALCULATED", "age", "NOT age_valid")}, {_EMAIL_FLAG},
        {_flag_sql("SALARY_ISSUE", "salary_vnd", "salary IS NULL OR salary < 0 OR salary > 10000000", "salary_k_vnd")},
        {_entry(*_HIRE_BEFORE_BIRTH_RULE, "'hire=' || hired || ', born=' || new_birth_year")}] AS flags
FROM (SELECT *, {_parse_dates_sql(EMPLOYEES)}, {date_action("hire_date", "new_hire_date", EMPLOYEES.name)} AS date_action,
             {_cast_numbers_sql(EMPLOYEES)}, {number("salary_k_vnd")} AS salary,
             if(typed_perf_score BETWEEN 1 AND 5, typed_perf_score, NULL) AS valid_score,
             {to_title_case("full_name")} AS new_full_name, {category("gender")} AS new_gender,
             {category("education")} AS new_education
      FROM {_deduplicate_sql(EMPLOYEES)} {_join_emails_sql(EMPLOYEES)})"""

AUDITED_CUSTOMERS = f"""
SELECT *, [{_log("NAME_NORMALIZED", "full_name")}, {_log("PHONE_NORMALIZED", "phone")},
           {_log("TIER_NORMALIZED", "membership_tier")}, {_EMAIL_LOG}] AS log,
       [{_EMAIL_FLAG}, {_PHONE_FLAG}] AS flags
FROM (SELECT *, {_parse_dates_sql(CUSTOMERS)}, {to_title_case("full_name")} AS new_full_name,
             {category("membership_tier")} AS new_membership_tier
      FROM {_deduplicate_sql(CUSTOMERS)} {_join_emails_sql(CUSTOMERS)} {_join_phones_sql(CUSTOMERS)})"""

AUDITED_PRODUCTS = f"""
SELECT *, if({blank("status")}, 'unknown', lower({trimmed("status")})) AS new_status,
       {round_half_even("typed_price_vnd")} AS new_price_vnd,
       if(typed_stock_qty > 0, trunc(typed_stock_qty)::BIGINT, 0) AS new_stock_qty,
       ({round_half_even("weight * 100")} * 0.01)::VARCHAR::DOUBLE AS new_weight_kg,
       [{_log("STATUS_NORMALIZED", "status")},
        {_log("STOCK_NEGATIVE_ZEROED", "stock_qty", "typed_stock_qty < 0")}] AS log,
       [{_flag_sql("PRICE_NEGATIVE", "price_vnd", "typed_price_vnd < 0")},
        {_flag_sql("PRICE_ZERO", "price_vnd", "typed_price_vnd = 0")},
        {_flag_sql("STOCK_NEGATIVE", "stock_qty", "typed_stock_qty < 0")},
        {_flag_sql("WEIGHT_UNPARSEABLE", "weight_kg", "weight_kg IS NOT NULL AND weight IS NULL")},
        {_flag_sql("WEIGHT_INVALID", "weight_kg", "weight <= 0")}] AS flags
FROM (SELECT *, {_cast_numbers_sql(PRODUCTS)}, {to_exact_decimal("replace(weight_kg, ',', '.')")} AS weight FROM {_deduplicate_sql(PRODUCTS)})"""

_SHIPPING_DATES_DETAIL = "'ship=' || new_ship_date || ', order=' || new_order_date"

AUDITED_ORDERS = f"""
SELECT *, try(new_total_amount * (100 - coalesce(typed_discount_pct, 0)) * 0.0001) AS hundreds,
       try({round_half_even("hundreds")} * 100) AS new_amount_after_discount,
       [{_CURRENCY_LOG}, {_log("TOTAL_RECALCULATED", "total_amount", "replaced")}, {_DISCOUNT_LOG},
        {_log("TOTAL_WILL_RECALCULATE", "total_amount", "code = 'USD'", "'(tính lại từ unit_price × qty)'")},
        {_log("ADDRESS_FIXED", "shipping_address", "outcome = 'ADDRESS_FIXED'", "shipping_address || '}'")}] AS log,
       [{_flag_sql("ORPHAN_ORDER", "customer_id", is_orphan_sql("customer_id", CUSTOMERS))},
        {_flag_sql("ORPHAN_ORDER", "product_id", is_orphan_sql("product_id", PRODUCTS))},
        {_flag_sql("PRICE_INVALID", "unit_price_vnd", "coalesce(typed_unit_price_vnd, 0) <= 0")},
        {_flag_sql("PRICE_OUTLIER", "unit_price_vnd", "typed_unit_price_vnd > 100000000")}, {_CURRENCY_FLAG},
        {_flag_sql("ADDRESS_MISSING", "shipping_address", "outcome = 'ADDRESS_MISSING'")},
        {_flag_sql("ADDRESS_INVALID", "shipping_address", "outcome = 'ADDRESS_INVALID'")},
        {_flag_sql("SHIP_BEFORE_ORDER", "ship_date × order_date", "new_ship_date < new_order_date", _SHIPPING_DATES_DETAIL)}
       ] AS flags
FROM (SELECT *, trunc(typed_quantity)::BIGINT AS new_quantity, try(typed_unit_price_vnd * new_quantity) AS due,
             typed_unit_price_vnd > 0 AND new_quantity > 0
                 AND coalesce(try(abs(typed_total_amount - due) * 100) > due, true) AS replaced,
             if(replaced, due, coalesce(typed_total_amount, 0)) AS total, {round_half_even("total")} AS new_total_amount,
             coalesce({round_half_even("typed_unit_price_vnd")}, 0) AS new_unit_price_vnd
      FROM (SELECT *, {_parse_dates_sql(ORDERS)}, {_cast_numbers_sql(ORDERS)}, {_CURRENCY_COLUMNS}, {_DISCOUNT_COLUMN}
            FROM {_deduplicate_sql(ORDERS)} JOIN ({ADDRESSES_EXTRACT}) USING (row_original)))"""

_HAS_UNKNOWN_PAYMENT_TERMS = (
    "coalesce(new_payment_terms, '') NOT IN ('NET30', 'NET60', 'COD')"
)

AUDITED_SUPPLIERS = f"""
SELECT *, clean_name AS new_supplier_name,
       CASE WHEN payment_terms LIKE '%30%' THEN 'NET30' WHEN payment_terms LIKE '%60%' THEN 'NET60'
            WHEN regexp_matches(lower(payment_terms), 'cod|cash|tra ngay|trả ngay') THEN 'COD'
            ELSE {trimmed("payment_terms")} END AS new_payment_terms,
       if(lower({trimmed("is_active")}) IN ('true', '1', 'hoạt động'), 'Hoạt động', 'Không hoạt động') AS new_is_active,
       [{_log("NAME_NORMALIZED", "supplier_name")}, {_log("PHONE_NORMALIZED", "phone")}, {_EMAIL_LOG},
        {_log("PAYMENT_TERMS_NORMALIZED", "payment_terms")}, {_log("IS_ACTIVE_NORMALIZED", "is_active")}] AS log,
       [{_EMAIL_FLAG}, {_PHONE_FLAG},
        {_flag_sql("PAYMENT_TERMS_UNKNOWN", "payment_terms", _HAS_UNKNOWN_PAYMENT_TERMS, "new_payment_terms")}] AS flags
FROM {_deduplicate_sql(SUPPLIERS)} {_join_emails_sql(SUPPLIERS)} {_join_phones_sql(SUPPLIERS)}
JOIN ({COMPANY_NAMES_STANDARDIZE}) USING (row_original)"""

_ROUNDED_STOCK_COLUMNS = ", ".join(
    f"coalesce({round_half_even(f'typed_{field}')}, 0) AS new_{field}"
    for field in INVENTORY.numbers
)
_OVERSTOCK_DETAIL = "'stock=' || new_stock_qty || ' > max=' || new_max_stock"
_REORDER_POINT_DETAIL = "'reorder=' || new_reorder_point || ' >= max=' || new_max_stock"

AUDITED_INVENTORY = f"""
SELECT *, if(new_stock_qty <= new_reorder_point AND new_reorder_point > 0, 'Có', 'Không') AS new_needs_reorder,
       if({blank("warehouse_location")}, 'Không xác định', warehouse_location) AS new_warehouse_location,
       [{_log("STOCK_NEGATIVE_ZEROED", "stock_qty", "typed_stock_qty < 0")},
        {_log("LOCATION_FILLED", "warehouse_location")}] AS log,
       [{_flag_sql("ORPHAN_ITEM", "supplier_id", is_orphan_sql("supplier_id", SUPPLIERS))},
        {_flag_sql("STOCK_NEGATIVE", "stock_qty", "typed_stock_qty < 0")},
        {_flag_sql("STOCK_EXCEED_MAX", "stock_qty", "new_stock_qty > new_max_stock", _OVERSTOCK_DETAIL)},
        {_flag_sql("REORDER_GT_MAX", "reorder_point × max_stock", "new_reorder_point >= new_max_stock", _REORDER_POINT_DETAIL)},
        {_COST_FLAGS}] AS flags
FROM (SELECT * REPLACE (greatest(new_stock_qty, 0) AS new_stock_qty)
      FROM (SELECT *, {_ROUNDED_STOCK_COLUMNS} FROM (SELECT *, {_parse_dates_sql(INVENTORY)}, {_cast_numbers_sql(INVENTORY)}
                                           FROM {_deduplicate_sql(INVENTORY)})))"""

_DELIVERY_DATES_DETAIL = (
    "'order=' || new_order_date || ', expected=' || new_expected_date"
)
_IS_EXPECTED_BEFORE_ORDER = "new_expected_date < new_order_date"

AUDITED_PURCHASES = f"""
SELECT *, try(new_unit_cost_vnd::DECIMAL(38,8) * new_quantity) AS due, coalesce(typed_total_amount, 0) AS stated,
       new_unit_cost_vnd > 0 AND new_quantity > 0 AND coalesce(try(abs(stated - due) * 100) > due, true) AS replaced,
       {round_half_even("if(replaced, due, stated)")} AS new_total_amount,
       [{_CURRENCY_LOG}, {_log("TOTAL_RECALCULATED", "total_amount", "replaced")}] AS log,
       [{_flag_sql("ORPHAN_PO", "supplier_id", is_orphan_sql("supplier_id", SUPPLIERS))},
        {_flag_sql("ORPHAN_PO", "item_id", is_orphan_sql("item_id", INVENTORY))}, {_CURRENCY_FLAG}, {_COST_FLAGS},
        {_flag_sql("EXPECTED_BEFORE_ORDER", "expected_date × order_date", _IS_EXPECTED_BEFORE_ORDER, _DELIVERY_DATES_DETAIL)}] AS flags
FROM (SELECT *, coalesce(trunc(typed_quantity)::BIGINT, 0) AS new_quantity, lower({trimmed("status")}) AS new_status,
             coalesce({round_half_even("typed_unit_cost_vnd")}, 0) AS new_unit_cost_vnd
      FROM (SELECT *, {_parse_dates_sql(PURCHASES)}, {_cast_numbers_sql(PURCHASES)}, {_CURRENCY_COLUMNS} FROM {_deduplicate_sql(PURCHASES)}))"""


def audited_movements_sql(source_sql: str) -> str:
    return f"""
SELECT *, coalesce(known_type, movement_type) AS new_movement_type,
       coalesce(typed < 0 AND new_movement_type IS DISTINCT FROM 'ADJUSTMENT', false) AS wrong_sign,
       coalesce(if(wrong_sign, abs(typed), typed), 0) AS new_quantity,
       if({blank("warehouse")}, 'Không xác định', warehouse) AS new_warehouse,
       coalesce(new_movement_type IN ('IN', 'RETURN') AND NOT {blank("reference_po")} AND no_po, false) AS orphan_po,
       [{_log("TYPE_NORMALIZED", "movement_type")}, {_log("WAREHOUSE_FILLED", "warehouse")},
        {_log("QTY_SIGN_FIXED", "quantity", "wrong_sign", plain("new_quantity"))},
        {_log("QTY_NEGATIVE_ADJUSTMENT_VALID", "quantity", "new_quantity < 0", plain("new_quantity"))}] AS log,
       [{_flag_sql("TYPE_UNKNOWN", "movement_type", "known_type IS NULL")},
        {_flag_sql("ORPHAN_MOVEMENT", "item_id", "orphan_item")}, {_flag_sql("ORPHAN_REF_PO", "reference_po", "orphan_po")},
        {_flag_sql("QTY_NEGATIVE", "quantity", "wrong_sign")}] AS flags
FROM (SELECT *, {_parse_dates_sql(MOVEMENTS)}, {number("quantity")} AS typed, {alias("movement_type")} AS known_type,
             {is_orphan_sql("item_id", INVENTORY)} AS orphan_item, {is_orphan_sql("reference_po", PURCHASES)} AS no_po
      FROM {source_sql})"""


AUDITED_MOVEMENTS = audited_movements_sql(_deduplicate_sql(MOVEMENTS))

AUDITED_SQL_BY_TABLE = {
    SALES: AUDITED_SALES,
    EMPLOYEES: AUDITED_EMPLOYEES,
    CUSTOMERS: AUDITED_CUSTOMERS,
    PRODUCTS: AUDITED_PRODUCTS,
    ORDERS: AUDITED_ORDERS,
    SUPPLIERS: AUDITED_SUPPLIERS,
    INVENTORY: AUDITED_INVENTORY,
    PURCHASES: AUDITED_PURCHASES,
    MOVEMENTS: AUDITED_MOVEMENTS,
}


def clean(table: Table, *extra_columns: str) -> str:
    """Return SQL for the cleaned table, selecting ``new_<column>`` where defined and the raw column otherwise."""
    audited_sql = AUDITED_SQL_BY_TABLE[table]
    cleaned_columns = re.findall(r"AS new_(\w+)", audited_sql)
    columns = [
        f"new_{name} AS {name}" if name in cleaned_columns else name
        for name in table.clean_types
    ]
    where_clause = "WHERE new_sale_date IS NOT NULL" if table == SALES else ""
    return f"SELECT {', '.join([*columns, *extra_columns])} FROM ({audited_sql}) {where_clause}"


def latest(table: Table) -> str:
    """Return SQL that selects the latest cleaned row for each non-null id."""
    return f"""SELECT * FROM ({clean(table)}) WHERE {table.id} IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY {table.id} ORDER BY row_original DESC) = 1"""
