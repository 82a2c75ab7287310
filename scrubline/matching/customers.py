"""Identity resolution for customer accounts that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.components import connected_components
from scrubline.operators.joins import even_join
from scrubline.rules import contacts
from scrubline.sources.storage import stage
from scrubline.sources.dictionaries import MailDomains
from scrubline.sources.tables import CUSTOMERS


def build_identity_clusters(raw: DataFrame, mail_domains: MailDomains) -> DataFrame:
    """Cluster customers by shared email or phone, and return each customer id with its cluster's minimum id and size.

    Each account is linked only to the lowest customer id sharing its contact rather than to all of them, so a
    placeholder phone number adds just one edge per account.
    """
    customers = raw.filter("customer_id IS NOT NULL")
    cleaned = (
        CleaningPlan.of(CUSTOMERS, customers, remaining=customers)
        .apply(contacts.email, "email", mail_domains)
        .apply(contacts.phone, "phone")
    )
    valid_expr = (
        "array(IF(email_valid, lower(email), NULL), IF(phone_valid, phone, NULL))"
    )
    contacts_df = cleaned.rows.selectExpr(
        "customer_id", f"explode({valid_expr}) AS contact"
    ).filter("contact IS NOT NULL")
    contacts_df = stage(contacts_df.distinct(), "contacts")

    contact_stats = contacts_df.groupBy("contact").agg(
        F.min("customer_id").alias("first_owner"), count("*").alias("owners")
    )
    edges = even_join(
        contacts_df,
        contact_stats.filter("owners > 1"),
        ["contact"],
        "inner",
        spread_by=["customer_id"],
    )
    components = connected_components(edges.select("customer_id", "first_owner")).toDF(
        "customer_id", "cluster_id"
    )

    cluster_sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    assignments = accounts.selectExpr(
        "customer_id", "ifnull(cluster_id, customer_id) AS cluster_id"
    )
    with_sizes = even_join(
        assignments,
        cluster_sizes,
        ["cluster_id"],
        spread_by=["customer_id"],
        census=components,
    )
    return with_sizes.selectExpr(
        "customer_id", "cluster_id", "ifnull(cluster_size, 1) AS cluster_size"
    )
