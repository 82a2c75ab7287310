"""Duplicate detection and identity resolution queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.matching.customers import build_identity_clusters
from scrubline.matching.suppliers import SupplierMatcher, find_same_name_groups
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import text
from scrubline.sources.inputs import InputFolder
from scrubline.sources.tables import CUSTOMERS, SUPPLIERS


def supplier_same_name_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group suppliers with identical names, ignoring case, accents, punctuation and legal forms."""
    return find_same_name_groups(_load_supplier_names(spark, source))


def supplier_fuzzy_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Pair each supplier row with the first row of every earlier name that is at least 90% similar."""
    return SupplierMatcher(_load_supplier_names(spark, source)).pairs()


def supplier_fuzzy_pairs_approx(spark: SparkSession, source: str) -> DataFrame:
    """Find fuzzy pairs at lower cost for very large supplier lists. May miss 5% of pairs but has no false positives."""
    return SupplierMatcher(_load_supplier_names(spark, source), tolerance=0.05).pairs()


def supplier_fuzzy_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per suspected duplicate supplier, with its first fuzzy match."""
    return SupplierMatcher(_load_supplier_names(spark, source)).suspects()


def supplier_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster suppliers transitively by name similarity, proposing each cluster's first row as its master record."""
    return SupplierMatcher(_load_supplier_names(spark, source)).clusters()


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer accounts transitively by shared email addresses and phone numbers."""
    inputs = InputFolder(spark, source)
    return build_identity_clusters(inputs.raw(CUSTOMERS), inputs.mail_domains)


def _load_supplier_names(spark: SparkSession, source: str) -> DataFrame:
    """Load the rows of the clean supplier table, cleaning only the name since that is all matching needs."""
    raw = InputFolder(spark, source).raw(SUPPLIERS)
    return (
        CleaningPlan.of(SUPPLIERS, raw).apply(text.company_name, "supplier_name").rows
    )
