"""Cleaning plans for the business tables, defining which rules apply to each field and in what order."""
