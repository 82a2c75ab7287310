"""DuckDB batch queries that compute the expected final state of each stream for the tests."""

from scrubline.ledger.sql import LEDGER_MOVEMENTS, moved
from scrubline.plans.sql import audited_movements_sql, clean
from scrubline.sources.tables import ORDERS

STREAM_ORDERS_CLEAN = f"""
SELECT * EXCLUDE (row_original) FROM ({clean(ORDERS, "list_count(flags)::INT AS flag_entries")})"""

STREAM_ITEM_MONTHLY_FLOW = f"""
SELECT item_id, coalesce(strftime(movement_date, '%Y-%m'), 'unknown') AS movement_ym, count(*) AS movement_rows,
       {moved("IN")}::DOUBLE AS in_qty, {moved("RETURN")}::DOUBLE AS return_qty, {moved("OUT")}::DOUBLE AS out_qty,
       {moved("ADJUSTMENT")}::DOUBLE AS adjustment_qty
FROM ({LEDGER_MOVEMENTS}) WHERE item_id IS NOT NULL GROUP BY ALL"""

STREAM_MOVEMENT_QUALITY = f"""
SELECT new_warehouse AS warehouse, coalesce(strftime(new_movement_date, '%Y-%m'), 'unknown') AS movement_ym,
       count(*) AS raw_rows, count(*) - count(known_type) AS unknown_type, count(*) FILTER (orphan_item) AS orphan_item,
       count(*) FILTER (orphan_po) AS orphan_po, count(*) FILTER (wrong_sign) AS wrong_sign,
       100 * count(*) FILTER (list_count(flags) > 0) / count(*) AS flagged_pct
FROM ({audited_movements_sql("stock_movements")}) GROUP BY ALL"""
