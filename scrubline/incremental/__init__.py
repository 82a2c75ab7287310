"""Incremental tables that merge each new delivery without reprocessing historical data."""
