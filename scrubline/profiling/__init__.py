"""Profiling of raw tables before cleaning: column statistics, duplicates, referential integrity and known defects."""
