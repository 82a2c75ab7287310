"""Audited cleaning, reconciliation and reporting of manually entered business data on Apache Spark."""

__version__ = "0.2.0"
