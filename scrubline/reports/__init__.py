"""Reports on cleaned tables. Transactions are aggregated by key before being joined to a master table."""
