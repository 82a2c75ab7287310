"""Brute-force DuckDB SQL implementations of the duplicate detection queries, used as test references."""

from scrubline.plans.sql import duplicate_rank_sql
from scrubline.rules.sql import (
    COMPANY_NAMES_STANDARDIZE,
    EMAILS_REPAIR,
    PHONES_NORMALIZE,
)
from scrubline.sources.tables import SUPPLIERS

_SUPPLIER_NAMES_SQL = f"""
SELECT row_original, supplier_id, clean_name, match_form
FROM supplier_master JOIN ({COMPANY_NAMES_STANDARDIZE}) USING (row_original) QUALIFY {duplicate_rank_sql(SUPPLIERS)} = 1"""

SUPPLIER_SAME_NAME_GROUPS = f"""
SELECT match_form, count(*) AS member_rows, count(DISTINCT supplier_id) AS distinct_ids, min(row_original) AS first_row,
       first(supplier_id ORDER BY row_original) AS first_supplier_id, arg_min(clean_name, row_original) AS first_name
FROM ({_SUPPLIER_NAMES_SQL}) WHERE match_form <> '' GROUP BY match_form HAVING count(*) > 1"""

# Longest common subsequence length of a and b, computed as the longest increasing subsequence of match positions.
_LCS_LENGTH_SQL = """len(list_reduce(
    flatten([[[j] FOR j IN range(length(b), 0, -1) IF b[j] = a[i]] FOR i IN range(1, length(a) + 1)]),
    lambda ends, place: [e FOR e IN ends IF e < place[1]] || place || [e FOR e IN ends IF e >= place[1]][2:]))"""

SUPPLIER_FUZZY_PAIRS = f"""
WITH names AS (SELECT * FROM ({_SUPPLIER_NAMES_SQL}) WHERE supplier_id IS NOT NULL AND match_form <> ''),
heads AS (SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY match_form ORDER BY row_original) = 1),
near AS MATERIALIZED (
    SELECT one.match_form AS a, other.match_form AS b FROM heads AS one JOIN heads AS other
    ON levenshtein(one.match_form, other.match_form) <= 0.11 * length(one.match_form || other.match_form)),
scores AS (SELECT a, b, if(a = b, 100, round_even(200 * {_LCS_LENGTH_SQL} / length(a || b), 0))::INT AS score FROM near)
SELECT names.row_original AS later_row, heads.row_original AS earlier_row, names.supplier_id AS later_supplier_id,
       heads.supplier_id AS earlier_supplier_id, score
FROM scores JOIN names ON names.match_form = a JOIN heads ON heads.match_form = b
WHERE score >= 90 AND heads.row_original < names.row_original"""

SUPPLIER_FUZZY_FLAGS = f"""
WITH names AS ({_SUPPLIER_NAMES_SQL}),
sides AS (SELECT *, unnest([later_row, earlier_row]) AS own_row, unnest([earlier_row, later_row]) AS other_row
          FROM ({SUPPLIER_FUZZY_PAIRS}))
SELECT own.supplier_id, own.row_original, own.clean_name AS supplier_name, other_row,
       other.supplier_id AS other_supplier_id, other.clean_name AS other_name, score
FROM sides JOIN names AS own ON own.row_original = own_row JOIN names AS other ON other.row_original = other_row
QUALIFY row_number() OVER (PARTITION BY own.supplier_id ORDER BY later_row, earlier_row, own_row DESC) = 1"""

SUPPLIER_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE names AS ({_SUPPLIER_NAMES_SQL}),
edges AS MATERIALIZED (
    SELECT unnest([later_row, earlier_row]) AS a, unnest([earlier_row, later_row]) AS b FROM ({SUPPLIER_FUZZY_PAIRS})),
reach(node, origin) AS (
    SELECT row_original, row_original FROM names
    UNION SELECT b, origin FROM reach JOIN edges ON a = node WHERE origin < b),
masters AS (SELECT node, min(origin) AS master_row FROM reach GROUP BY node)
SELECT own.row_original, own.supplier_id, master_row, master.supplier_id AS master_supplier_id,
       master.clean_name AS master_name, count(*) OVER (PARTITION BY master_row) AS cluster_size
FROM masters JOIN names AS own ON own.row_original = node JOIN names AS master ON master.row_original = master_row"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS first_owner
    FROM (SELECT table_name, row_original, 'mail ' || lower(clean_email) AS contact FROM ({EMAILS_REPAIR}) WHERE valid
          UNION ALL SELECT table_name, row_original, 'phone ' || clean_phone FROM ({PHONES_NORMALIZE}) WHERE valid)
    JOIN shop_customers USING (row_original) WHERE table_name = 'shop_customers' AND customer_id IS NOT NULL),
edges AS MATERIALIZED (
    SELECT unnest([customer_id, first_owner]) AS a, unnest([first_owner, customer_id]) AS b FROM contacts),
reach(node, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers WHERE customer_id IS NOT NULL
    UNION SELECT b, origin FROM reach JOIN edges ON a = node WHERE origin < b)
SELECT node AS customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY node"""
