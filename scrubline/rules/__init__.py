"""Reusable cleaning rules. Each takes a ``CleaningPlan`` and returns it with steps to repair, log and flag a field."""
