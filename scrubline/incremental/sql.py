"""DuckDB batch queries that give tests the expected state of the incremental tables after the final delivery."""

from scrubline.functions.sql import union
from scrubline.jobs.review import FLAGGED_TABLES
from scrubline.jobs.sql import ALL_FLAGS
from scrubline.ledger.sql import EXACT_BALANCES
from scrubline.plans.sql import clean
from scrubline.sources.tables import PURCHASES

PURCHASE_ORDERS_UPSERT = f"""
SELECT *, count(*) OVER (PARTITION BY po_id) AS versions FROM ({clean(PURCHASES)}) WHERE po_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY row_original DESC) = 1"""

LEDGER_LATE_RESTATEMENT = f"""
SELECT item_id, movement_date, count(*) AS movement_rows, sum(change)::DOUBLE AS net_qty,
       arg_max(balance, sequence_no)::DOUBLE AS closing_balance
FROM ({EXACT_BALANCES}) WHERE movement_date IS NOT NULL GROUP BY ALL"""


def _flags_for_run(run: int) -> str:
    delivered_filter = f"QUALIFY row_number() OVER (ORDER BY row_original) <= ceil(count(*) OVER () * {run} / 3)"
    ctes = ", ".join(
        f"{table.name} AS (SELECT * FROM main.{table.name} {delivered_filter})"
        for table in FLAGGED_TABLES
    )
    return f"WITH {ctes} SELECT {run} AS run, * FROM ({ALL_FLAGS})"


REVIEW_FLAG_HISTORY = f"""
SELECT table_name, row_original, flag_type, field, min(row_id) AS row_id, last(value ORDER BY run) AS value,
       min(run) AS first_run, max(run) AS last_run,
       CASE WHEN last_run < 3 THEN 'resolved' WHEN first_run = 3 THEN 'new'
            WHEN list(run ORDER BY run) = [1, 3] THEN 'reopened' ELSE 'open' END AS state
FROM ({union(map(_flags_for_run, (1, 2, 3)))}) GROUP BY table_name, row_original, flag_type, field"""
