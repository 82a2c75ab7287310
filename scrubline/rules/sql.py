"""DuckDB SQL reference implementations of the individual rules, used to compute expected results in tests."""

from scrubline.functions.sql import (
    WHITESPACE_PATTERN,
    alias,
    blank,
    category,
    date,
    date_action,
    fold_case_and_accents,
    number,
    to_title_case,
    trimmed,
    union,
    words,
)
from scrubline.sources.tables import ALL_TABLES, INVENTORY, MOVEMENTS, PURCHASES

DATES_NORMALIZE = union(
    f"""SELECT '{table.name}' AS table_name, row_original, '{field}' AS field, {date(field, table.name)} AS clean_date,
               {date_action(field, "clean_date", table.name)} AS action
        FROM {table.name}"""
    for table in ALL_TABLES
    for field in table.dates
)

NUMBERS_COERCE = union(
    f"""SELECT '{table.name}' AS table_name, row_original, '{field}' AS field, {number(field)} AS clean_number,
               CASE WHEN clean_number IS NOT NULL THEN 'ok' WHEN {blank(field)} THEN 'missing' ELSE 'bad' END AS outcome
        FROM {table.name}"""
    for table in (INVENTORY, PURCHASES, MOVEMENTS)
    for field in table.numbers
)

CATEGORIES_NORMALIZE = union(
    f"""SELECT '{table}' AS table_name, row_original, '{field}' AS field, {category(field)} AS clean_value,
               CASE WHEN {blank(field)} THEN 'filled' WHEN {alias(field)} IS NULL THEN 'unmapped' ELSE 'mapped'
               END AS outcome,
               {category(field)} IS DISTINCT FROM {field} AS changed
        FROM {table}"""
    for table, field in [
        ("store_sales", "region"),
        ("employees", "gender"),
        ("employees", "education"),
        ("shop_customers", "membership_tier"),
    ]
)

PERSON_NAMES_NORMALIZE = union(
    f"""SELECT '{table}' AS table_name, row_original, {name} AS clean_name, {name} IS DISTINCT FROM {field} AS changed
        FROM {table}"""
    for table, field, name in [
        (
            "store_sales",
            "salesperson",
            f"coalesce({alias('salesperson')}, {to_title_case('salesperson')})",
        ),
        ("employees", "full_name", to_title_case("full_name")),
        ("shop_customers", "full_name", to_title_case("full_name")),
    ]
)

COMPANY_NAMES_STANDARDIZE = f"""
WITH named AS (
    SELECT row_original, if({blank("supplier_name")}, 'Không Xác Định', array_to_string([
               CASE WHEN w = 'cty' THEN 'Công Ty' WHEN w = 'ncc' THEN 'Nhà Cung Cấp'
                    WHEN w IN ('tnhh', 'cp', 'mtv', 'xd', 'tm', 'dv', 'sx', 'xnk', 'abc') THEN upper(w)
                    ELSE upper(w[1]) || w[2:] END FOR w IN {words("supplier_name")}], ' ')) AS clean_name
    FROM supplier_master)
SELECT *, trim(regexp_replace(
           list_reduce([{fold_case_and_accents("clean_name")}, 'nha phan phoi', 'phan phoi', 'cong ty', 'tnhh', 'nha', 'cty', 'cp'],
                       lambda form, word: replace(form, word, ' ')),
           '[^a-z0-9]+', ' ', 'g')) AS match_form
FROM named"""

_EMAIL_ROWS = union(
    f"SELECT '{table}' AS table_name, row_original, email, {trimmed('email')} AS address FROM {table}"
    for table in ("employees", "shop_customers", "supplier_master")
)

EMAILS_REPAIR = f"""
WITH cut AS (
    SELECT *, strpos(address, '@') AS at_sign,
           (SELECT arg_min(strpos(lower(address), mail_domain), try_order) FROM mail_domains
            WHERE strpos(lower(address), mail_domain) > 1) AS domain_at
    FROM ({_EMAIL_ROWS}))
SELECT table_name, row_original,
       CASE WHEN {blank("email")} THEN email
            WHEN at_sign > 0 THEN {fold_case_and_accents("left(address, at_sign - 1)")} || address[at_sign:]
            WHEN domain_at > 0 THEN {fold_case_and_accents("left(address, domain_at - 1)")} || '@' || address[domain_at:]
            ELSE address END AS clean_email,
       CASE WHEN {blank("email")} THEN 'EMAIL_NULL'
            WHEN at_sign > 0 THEN if(clean_email <> address, 'EMAIL_DIACRITIC_REMOVED', NULL)
            WHEN domain_at > 0 THEN 'EMAIL_AT_INSERTED'
            ELSE 'EMAIL_BROKEN' END AS action,
       coalesce(action NOT IN ('EMAIL_NULL', 'EMAIL_BROKEN'), true) AS valid
FROM cut"""

_PHONE_ROWS = union(
    f"""SELECT '{table}' AS table_name, row_original, phone, regexp_replace(phone, '{WHITESPACE_PATTERN}|[.-]', '', 'g') AS bare
        FROM {table}"""
    for table in ("shop_customers", "supplier_master")
)

PHONES_NORMALIZE = rf"""
SELECT table_name, row_original,
       CASE WHEN length(bare) = 12 AND bare LIKE '+84%' THEN '0' || bare[4:]
            WHEN length(bare) = 11 AND bare LIKE '84%' THEN '0' || bare[3:]
            WHEN regexp_full_match(bare, '[35789]\d{{8}}') THEN '0' || bare
            ELSE bare END AS clean_phone,
       coalesce(regexp_full_match(clean_phone, '0[35789]\d{{8}}'), false) AS valid,
       clean_phone IS DISTINCT FROM phone AS changed
FROM ({_PHONE_ROWS})"""

# DuckDB's JSON parser accepts trailing commas and NaN, so check for them explicitly outside string literals.
_HAS_LENIENT_JSON = r"""regexp_matches(regexp_replace(closed, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')"""
_ADDRESS_PARTS = ", ".join(
    f"""if('{part}' IN keys, cells[list_position(keys, '{part}')], 'Không xác định') AS addr_{part}"""
    for part in ("street", "district", "city")
)

ADDRESSES_EXTRACT = f"""
WITH parsed AS (
    SELECT row_original, coalesce({trimmed("shipping_address")}, '') AS address,
           if(address LIKE '%}}', address, address || '}}') AS closed,
           if(address LIKE '{{%' AND json_valid(closed) AND NOT {_HAS_LENIENT_JSON}, closed, NULL) AS object,
           list_reverse(json_keys(object)) AS keys, list_reverse(json_extract_string(object, '$.*')) AS cells
    FROM shop_orders)
SELECT row_original, {_ADDRESS_PARTS},
       CASE WHEN address = '' THEN 'ADDRESS_MISSING' WHEN object IS NULL THEN 'ADDRESS_INVALID'
            WHEN object = address THEN 'OK' ELSE 'ADDRESS_FIXED' END AS outcome
FROM parsed"""

DECLARED_RULES_CHECK = """
SELECT table_name, row_id, flag_type, count(*) AS failed_rows
FROM (SELECT 'lineitem', l_orderkey, 'ORPHAN_ORDER' FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
      UNION ALL SELECT 'lineitem', l_orderkey, 'ORPHAN_PART' FROM lineitem ANTI JOIN part ON l_partkey = p_partkey
      UNION ALL SELECT 'lineitem', l_orderkey, 'SHIP_BEFORE_ORDER' FROM lineitem
                JOIN orders ON l_orderkey = o_orderkey WHERE l_shipdate < o_orderdate
      UNION ALL SELECT 'lineitem', l_orderkey, 'DUPLICATE_KEY' FROM lineitem
                QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber) > 1
      UNION ALL SELECT 'orders', o_orderkey, 'ORPHAN_CUSTOMER' FROM orders ANTI JOIN customer ON o_custkey = c_custkey
      UNION ALL SELECT 'orders', o_orderkey, 'STATUS_UNKNOWN' FROM orders
                WHERE coalesce(o_orderstatus, '') NOT IN ('O', 'F', 'P')
      UNION ALL SELECT 'orders', o_orderkey, 'PRICE_INVALID' FROM orders
                WHERE coalesce(o_totalprice, 0) <= 0 OR isnan(o_totalprice)
      UNION ALL SELECT 'customer', c_custkey, 'BALANCE_NEGATIVE' FROM customer WHERE c_acctbal < 0
     ) AS failures(table_name, row_id, flag_type)
GROUP BY ALL"""
