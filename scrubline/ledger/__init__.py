"""Stock ledger: running balances and reconciliation against recorded stock."""
