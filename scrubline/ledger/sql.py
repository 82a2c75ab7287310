"""Reference implementation of the stock ledger for tests, written in DuckDB SQL with plain window functions."""

from scrubline.functions.sql import round_half_even
from scrubline.plans.sql import clean, latest
from scrubline.sources.tables import INVENTORY, MOVEMENTS

# Cleaned movements, with the quantity cast to a decimal column named qty.
LEDGER_MOVEMENTS = clean(
    MOVEMENTS, "orphan_po", "new_quantity::VARCHAR::DECIMAL(38,20) AS qty"
)

EXACT_BALANCES = f"""
SELECT *, row_number() OVER ledger AS sequence_no, stock_qty - sum(change) OVER (PARTITION BY item_id) AS opening,
       opening + sum(change) OVER ledger AS balance
FROM (SELECT movements.*, stock_qty,
             CASE WHEN orphan_po THEN 0 WHEN movement_type = 'OUT' THEN -qty
                  WHEN movement_type IN ('IN', 'RETURN', 'ADJUSTMENT') THEN qty ELSE 0 END AS change
      FROM ({LEDGER_MOVEMENTS}) AS movements JOIN ({latest(INVENTORY)}) USING (item_id))
WINDOW ledger AS (PARTITION BY item_id ORDER BY movement_date NULLS LAST, row_original)"""

LEDGER_RUNNING_BALANCE = f"""
SELECT row_original, movement_id, item_id, movement_date, sequence_no, change::DOUBLE AS signed_qty,
       opening::DOUBLE AS opening_balance, balance::DOUBLE AS running_balance, balance < 0 AS is_negative
FROM ({EXACT_BALANCES})"""


def moved(movement_type: str) -> str:
    return f"coalesce(sum(qty) FILTER (movement_type = '{movement_type}'), 0)"


INVENTORY_RECONCILIATION = f"""
WITH totals AS (
    SELECT item_id, {moved("IN")} AS came, {moved("RETURN")} AS back, {moved("OUT")} AS went,
           {moved("ADJUSTMENT")} AS adjusted
    FROM (SELECT item_id, movement_type, qty FROM ({LEDGER_MOVEMENTS}) UNION ALL SELECT item_id, NULL, NULL FROM inventory)
    WHERE item_id IS NOT NULL GROUP BY item_id),
ledger AS (SELECT item_id, min(opening) AS opening, min(balance) AS lowest FROM ({EXACT_BALANCES}) GROUP BY item_id)
SELECT item_id, {round_half_even("opening")} AS opening_balance, trunc(came)::BIGINT AS total_in,
       trunc(back)::BIGINT AS total_return, trunc(went)::BIGINT AS total_out,
       {round_half_even("adjusted")} AS total_adjustment,
       {round_half_even("opening + came + back - went + adjusted")} AS closing_balance, stock_qty AS inventory_qty,
       closing_balance - stock_qty AS difference,
       coalesce(if(difference = 0, '✅ Khớp', '⚠️ Lệch ' || difference), 'N/A') AS match_status,
       if(lowest < 0, '⚠️ Có', '✅ Không') AS has_negative_balance
FROM totals LEFT JOIN ledger USING (item_id) LEFT JOIN ({latest(INVENTORY)}) USING (item_id)"""

RECONCILIATION_SUMMARY = f"""
SELECT count(*) AS item_count, count(*) FILTER (difference = 0) AS matched,
       count(*) FILTER (difference <> 0) AS mismatched, count(*) FILTER (difference IS NULL) AS not_comparable,
       count(*) FILTER (has_negative_balance LIKE '%Có') AS negative_balance,
       count(*) FILTER (opening_balance < 0) AS negative_opening,
       100 * matched / nullif(item_count, 0) AS matched_pct, 100 * mismatched / nullif(item_count, 0) AS mismatched_pct,
       100 * negative_balance / nullif(item_count, 0) AS negative_balance_pct
FROM ({INVENTORY_RECONCILIATION})"""

NEGATIVE_BALANCE_EPISODES = f"""
WITH ledger AS (
    SELECT *, lead(movement_date) OVER (PARTITION BY item_id ORDER BY sequence_no) AS next_date
    FROM ({EXACT_BALANCES})),
short AS (
    SELECT *, sequence_no - row_number() OVER (PARTITION BY item_id ORDER BY sequence_no) AS run
    FROM ledger WHERE balance < 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY run) AS episode_no,
       first(row_original ORDER BY sequence_no) AS first_row, first(movement_date ORDER BY sequence_no) AS start_date,
       last(next_date ORDER BY sequence_no) AS recovered_date, count(*) AS movement_rows,
       min(balance)::DOUBLE AS lowest_balance
FROM short GROUP BY item_id, run"""

MONTH_END_STOCK = f"""
WITH months AS (
    SELECT item_id, stock_qty AS stock, unit_cost_vnd, last_day(make_date(2024, unnest(range(1, 13)), 1)) AS month_end
    FROM ({latest(INVENTORY)})),
levels AS (
    SELECT item_id, month_end, unit_cost_vnd,
           coalesce(min(opening), min(stock)) + coalesce(sum(change) FILTER (movement_date <= month_end), 0) AS level
    FROM months LEFT JOIN ({EXACT_BALANCES}) USING (item_id) GROUP BY ALL)
SELECT item_id, month_end, level::DOUBLE AS balance, level::DOUBLE * unit_cost_vnd + 0 AS stock_value FROM levels"""
