"""The reports restated in DuckDB SQL, for the tests to compare with."""

from scrubline.functions.sql import round_ratio_half_even
from scrubline.ledger.sql import LEDGER_MOVEMENTS, moved
from scrubline.matching.sql import SUPPLIER_DUPLICATE_CLUSTERS
from scrubline.plans.sql import clean, latest
from scrubline.sources.tables import EMPLOYEES, INVENTORY, PURCHASES, SALES, SUPPLIERS

PURCHASES_WITH_LEAD_TIME = f"""
SELECT *, strftime(order_date, '%Y-%m') AS order_ym, (expected_date - order_date)::INT AS lead_time_days
FROM ({clean(PURCHASES)})"""
INVENTORY_WITH_VALUE = (
    f"SELECT *, stock_qty::HUGEINT * unit_cost_vnd AS worth FROM ({clean(INVENTORY)})"
)

_CATEGORIES = f"(SELECT item_id, item_name, category FROM ({latest(INVENTORY)}))"
_PO_VALUE = "try_cast(coalesce(sum(total_amount), 0) AS BIGINT) AS po_value"
_NOT_CANCELLED = "status IS DISTINCT FROM 'cancelled'"
_TOTAL_SPEND = f"(SELECT nullif(sum(total_amount), 0) FROM ({clean(PURCHASES)}))"


def _dense_grid_sql(cells: str, down: str, across: str, measure: str) -> str:
    return f"""
WITH cells AS ({cells})
SELECT {down}, {across}, try_cast(coalesce({measure}, 0) AS BIGINT) AS {measure}
FROM (SELECT DISTINCT {down}, unnest((SELECT list(DISTINCT {across}) FROM cells)) AS {across} FROM cells)
LEFT JOIN cells USING ({down}, {across})"""


PURCHASE_ORDERS_ENRICHED = f"""
SELECT row_original, po_id, supplier_id, item_id, order_date, status, total_amount, order_ym, lead_time_days,
       supplier_name, city, payment_terms, category
FROM ({PURCHASES_WITH_LEAD_TIME})
LEFT JOIN (SELECT supplier_id, supplier_name, city, payment_terms FROM ({latest(SUPPLIERS)})) USING (supplier_id)
LEFT JOIN {_CATEGORIES} USING (item_id)"""

TOP_SUPPLIERS = f"""
SELECT (row_number() OVER best)::INT AS place, supplier_name, {_PO_VALUE},
       100 * sum(coalesce(sum(total_amount), 0)) OVER best / {_TOTAL_SPEND} AS cumulative_pct
FROM ({PURCHASE_ORDERS_ENRICHED}) WHERE supplier_name IS NOT NULL GROUP BY supplier_name
WINDOW best AS (ORDER BY coalesce(sum(total_amount), 0) DESC, supplier_name) QUALIFY place <= 10"""

TOP_SUPPLIER_CANCEL_RATES = f"""
SELECT supplier_name, count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'approved') AS approved,
       count(*) FILTER (status = 'received') AS received, count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) - pending - approved - received - cancelled AS other_status,
       100 * cancelled / count(*) AS cancel_pct, 10 * cancelled > 3 * count(*) AS above_threshold
FROM ({PURCHASE_ORDERS_ENRICHED}) SEMI JOIN ({TOP_SUPPLIERS}) USING (supplier_name)
WHERE status IS NOT NULL GROUP BY supplier_name"""

PAYMENT_TERMS_MIX = f"""
SELECT payment_terms, count(*) AS supplier_rows, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({clean(SUPPLIERS)}) WHERE payment_terms IS NOT NULL GROUP BY payment_terms"""

PO_VALUE_BY_CITY = f"""
SELECT city, {_PO_VALUE}, (row_number() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC, city))::INT AS place
FROM ({PURCHASE_ORDERS_ENRICHED}) WHERE city IS NOT NULL GROUP BY city"""

CONSOLIDATED_SUPPLIER_SPEND = f"""
SELECT master_row, master_name, count(DISTINCT supplier_id) AS supplier_ids, count(*) AS po_rows, {_PO_VALUE},
       100 * coalesce(sum(total_amount), 0) / {_TOTAL_SPEND} AS share_pct
FROM ({clean(PURCHASES)})
JOIN (SELECT * FROM ({SUPPLIER_DUPLICATE_CLUSTERS})
      QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY row_original DESC) = 1) USING (supplier_id)
GROUP BY master_row, master_name"""

MONTHLY_PO_VALUE = f"""
SELECT order_ym, {_PO_VALUE}, avg(coalesce(sum(total_amount), 0)) OVER () AS mean_monthly_value
FROM ({PURCHASES_WITH_LEAD_TIME}) WHERE order_ym IS NOT NULL AND {_NOT_CANCELLED} GROUP BY order_ym"""

MONTHLY_CATEGORY_PO_VALUE = _dense_grid_sql(
    f"""SELECT order_ym, category, sum(total_amount) AS po_value FROM ({PURCHASE_ORDERS_ENRICHED})
        WHERE order_ym IS NOT NULL AND category IS NOT NULL AND {_NOT_CANCELLED} GROUP BY ALL""",
    "order_ym",
    "category",
    "po_value",
)

_LEAD_DAYS = f"SELECT lead_time_days AS days FROM ({PURCHASES_WITH_LEAD_TIME}) WHERE days BETWEEN 1 AND 59 AND {_NOT_CANCELLED}"

LEAD_TIME_HISTOGRAM = f"""
WITH leads AS ({_LEAD_DAYS}),
bins AS (SELECT unnest(range(1, 21)) AS bin_no, min(days) - if(min(days) = max(days), 0.5, 0) AS low,
                greatest(max(days) - min(days), 1) * 0.05 AS width FROM leads HAVING count(*) > 0),
edges AS (SELECT bin_no, low + (bin_no - 1) * width AS low, low + bin_no * width AS high FROM bins)
SELECT bin_no::INT AS bin_no, low::DOUBLE AS lower_days, high::DOUBLE AS upper_days,
       (SELECT count(*) FROM leads WHERE days >= low AND (days < high OR bin_no = 20)) AS po_rows
FROM edges"""

LEAD_TIME_SUMMARY = f"""
SELECT count(*) AS po_rows, avg(days) AS mean_days, median(days) AS median_days,
       100 * count(*) FILTER (days > 21) / nullif(count(*), 0) AS long_lead_pct
FROM ({_LEAD_DAYS})"""

LEAD_TIME_BY_CATEGORY = f"""
SELECT category, count(*) AS po_rows, {round_ratio_half_even("sum(lead_time_days)", "count(*)", 1)} AS mean_days,
       round_even(round(10 * stddev_samp(lead_time_days), 9), 0) / 10 AS std_days
FROM ({PURCHASE_ORDERS_ENRICHED}) WHERE lead_time_days BETWEEN 1 AND 59 AND category IS NOT NULL GROUP BY category"""

PO_RECEIPT_MATCH = f"""
SELECT po_id, status, orders.quantity AS ordered_qty, expected_date,
       count(*) FILTER (movement_type = 'IN') AS receipt_rows, {moved("IN")}::DOUBLE AS received_qty,
       {moved("RETURN")}::DOUBLE AS returned_qty, max(movement_date) FILTER (movement_type = 'IN') AS last_receipt_date,
       (last_receipt_date - expected_date)::INT AS days_late,
       if(receipt_rows = 0, 'none', ['short', 'complete', 'over'][2 + sign({moved("IN")} - ordered_qty)]) AS outcome
FROM ({latest(PURCHASES)}) AS orders LEFT JOIN ({LEDGER_MOVEMENTS}) ON reference_po = po_id
GROUP BY po_id, status, orders.quantity, expected_date"""

INVENTORY_HEALTH_BY_CATEGORY = f"""
SELECT category, try_cast(sum(worth) AS BIGINT) AS total_value, count(item_id) AS item_count,
       count(*) FILTER (needs_reorder = 'Có') AS reorder_count, item_count - reorder_count AS normal_count
FROM ({INVENTORY_WITH_VALUE}) WHERE category IS NOT NULL GROUP BY category"""

TOP_INVENTORY_ITEMS = f"""
SELECT (row_number() OVER (ORDER BY worth DESC, row_original))::INT AS place, item_id, item_name, category, stock_qty,
       unit_cost_vnd, try_cast(worth AS BIGINT) AS inventory_value, needs_reorder = 'Có' AS needs_reorder
FROM ({INVENTORY_WITH_VALUE}) QUALIFY place <= 15"""

QUANTITY_BY_MOVEMENT_TYPE = f"""
SELECT movement_type, count(*) AS movement_rows, sum(qty)::DOUBLE AS total_qty
FROM ({LEDGER_MOVEMENTS}) WHERE movement_type IS NOT NULL GROUP BY movement_type"""

MOVEMENT_TYPE_CATEGORY_COUNTS = _dense_grid_sql(
    f"""SELECT movement_type, category, count(*) AS movement_rows FROM ({LEDGER_MOVEMENTS}) JOIN {_CATEGORIES} USING (item_id)
        WHERE movement_type IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
    "movement_type",
    "category",
    "movement_rows",
)

MONTHLY_NET_FLOW = f"""
SELECT strftime(movement_date, '%Y-%m') AS movement_ym, {moved("IN")}::DOUBLE AS in_qty,
       {moved("OUT")}::DOUBLE AS out_qty, ({moved("IN")} - {moved("OUT")})::DOUBLE AS net_qty
FROM ({LEDGER_MOVEMENTS}) WHERE movement_type IN ('IN', 'OUT') AND movement_date IS NOT NULL GROUP BY movement_ym"""

TOP_OUTBOUND_ITEMS = f"""
SELECT place, item_id, out_qty, item_name, category
FROM (SELECT (row_number() OVER (ORDER BY sum(qty) DESC, item_id))::INT AS place, item_id, sum(qty)::DOUBLE AS out_qty
      FROM ({LEDGER_MOVEMENTS}) WHERE movement_type = 'OUT' AND item_id IS NOT NULL GROUP BY item_id QUALIFY place <= 15)
JOIN {_CATEGORIES} USING (item_id)"""

RETURN_RATE_BY_CATEGORY = f"""
SELECT category, came::DOUBLE AS in_qty, back::DOUBLE AS return_qty,
       {round_ratio_half_even("back * 100000000", "came * 1000000", 1)} AS return_pct
FROM (SELECT category, {moved("IN")} AS came, {moved("RETURN")} AS back
      FROM ({LEDGER_MOVEMENTS}) JOIN {_CATEGORIES} USING (item_id)
      WHERE movement_type IN ('IN', 'RETURN') AND category IS NOT NULL GROUP BY category)"""

SUPPLY_CHAIN_RECOMMENDATIONS = f"""
SELECT topic, category, try_cast(sum(amount) AS BIGINT) AS measure
FROM (SELECT 'stock_value' AS topic, category, worth AS amount FROM ({INVENTORY_WITH_VALUE})
      UNION ALL SELECT 'reorder', category, 1 FROM ({INVENTORY_WITH_VALUE}) WHERE needs_reorder = 'Có'
      UNION ALL SELECT 'long_lead', category, 1 FROM ({PURCHASE_ORDERS_ENRICHED}) WHERE lead_time_days > 21)
WHERE category IS NOT NULL GROUP BY topic, category
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY sum(amount) DESC, category) = 1"""

SALES_REVENUE_BY_REGION = f"""
SELECT clean_region, strftime(sale_date, '%Y-%m') AS sale_ym, count(*) AS sale_rows,
       try_cast(coalesce(sum(amount), 0) AS BIGINT) AS revenue,
       try_cast(coalesce(sum(amount_after_discount), 0) AS BIGINT) AS net_revenue,
       count(*) FILTER (amount < 0) AS conflict_rows
FROM ({clean(SALES)}) WHERE lower(status) = 'completed' GROUP BY ALL"""

SALARY_OUTLIERS = f"""
SELECT row_original, emp_id, department, salary_vnd, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, salary_vnd NOT BETWEEN lower_fence AND upper_fence AS is_outlier,
       least(greatest(salary_vnd, lower_fence), upper_fence) AS capped_salary
FROM (SELECT *, quantile_cont(salary_vnd, 0.25) OVER (PARTITION BY department) AS q1,
             quantile_cont(salary_vnd, 0.75) OVER (PARTITION BY department) AS q3
      FROM ({clean(EMPLOYEES)}) WHERE salary_vnd IS NOT NULL)"""

REORDER_LIST = f"""
SELECT item_id, item_name, category, stock_qty, reorder_point, max_stock, supplier_id, supplier_name,
       is_active = 'Hoạt động' AS supplier_active, coalesce(coming, 0)::BIGINT AS on_order_qty,
       greatest(greatest(max_stock, reorder_point) - stock_qty - on_order_qty, 0) AS suggested_qty
FROM ({latest(INVENTORY)})
LEFT JOIN ({latest(SUPPLIERS)}) USING (supplier_id)
LEFT JOIN (SELECT item_id, sum(quantity) AS coming FROM ({latest(PURCHASES)})
           WHERE status IN ('pending', 'approved') AND quantity > 0 GROUP BY item_id) USING (item_id)
WHERE needs_reorder = 'Có'"""

SUPPLIER_SCORECARD = f"""
SELECT supplier_id, count(*) AS po_count, avg(100 * (status = 'cancelled')::INT) AS cancelled_pct,
       count(*) FILTER (outcome <> 'none') AS delivered_count,
       avg(100 * (outcome <> 'short')::INT) FILTER (outcome <> 'none') AS in_full_pct,
       avg(100 * (days_late <= 0)::INT) AS on_time_pct,
       avg(100 * (returned_qty > 0)::INT) FILTER (outcome <> 'none') AS with_returns_pct
FROM ({PO_RECEIPT_MATCH}) JOIN (SELECT po_id, supplier_id FROM ({latest(PURCHASES)})) USING (po_id)
WHERE supplier_id IS NOT NULL GROUP BY supplier_id"""

ITEM_SUPPLY_RISK = f"""
WITH placed AS (SELECT *, if(lead_time_days BETWEEN 1 AND 59, lead_time_days, NULL) AS lead_days
                FROM ({PURCHASES_WITH_LEAD_TIME}) WHERE {_NOT_CANCELLED}),
bought AS (SELECT item_id, avg(lead_days) AS mean_lead_days, avg(100 * (lead_days > 21)::INT) AS long_lead_pct,
                  count(DISTINCT supplier_id) AS suppliers, sum(total_amount) AS spend
           FROM placed GROUP BY item_id),
leaders AS (SELECT item_id, supplier_id AS top_supplier_id, coalesce(sum(total_amount), 0) AS top_spend
            FROM placed WHERE supplier_id IS NOT NULL GROUP BY item_id, supplier_id
            QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY top_spend DESC, supplier_id) = 1),
issued AS (SELECT item_id, {moved("OUT")}::DOUBLE / 366 AS daily
           FROM ({LEDGER_MOVEMENTS}) WHERE year(movement_date) = 2024 GROUP BY item_id)
SELECT item_id, category, reorder_point, mean_lead_days, long_lead_pct, coalesce(daily, 0) AS daily_out_qty,
       reorder_point / nullif(daily, 0) AS cover_days, coalesce(suppliers, 0) AS supplier_count, top_supplier_id,
       100 * top_spend / nullif(spend, 0) AS top_supplier_pct
FROM ({latest(INVENTORY)})
LEFT JOIN bought USING (item_id) LEFT JOIN leaders USING (item_id) LEFT JOIN issued USING (item_id)"""
