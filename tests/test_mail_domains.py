"""Test repair of emails missing an ``@`` with domain tables of any size. All addresses and domains are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from scrubline.jobs.cleaning import run_cleaning
from scrubline.plans.catalog import plan
from scrubline.rules.queries import emails_repair
from scrubline.rules.sql import EMAILS_REPAIR
from scrubline.sources import dictionaries
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.tables import CUSTOMERS, ROW_NUMBER_COL
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, collect_tuples, write_tables


def reference_email_repair(address: str, domains: list[str]) -> str:
    lowered = address.lower()
    start = next((start for start in map(lowered.find, domains) if start > 0), None)
    return address if start is None else f"{lowered[:start]}@{address[start:]}"


@pytest.fixture
def always_joined(monkeypatch):
    monkeypatch.setattr(dictionaries, "MAX_LISTED_DOMAINS", 0)


def test_large_domain_table_stays_distributed_and_matches_in_priority_order(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    domains = [f"{n}.{'sub.' * (n % 3)}example" for n in range(100_000)] + [""]
    rng.shuffle(domains)
    addresses = [
        rng.choice(["", "an", "Binh7"])
        + "".join(rng.choices(domains, k=rng.randint(1, 2))).upper()
        for _ in range(300)
    ]
    addresses += ["nobody", "x" * 20_000 + domains[5]]
    raw_emails = [*addresses, *[addresses[0]] * 5000]
    write_tables(
        tmp_path,
        {
            CUSTOMERS: [
                {"customer_id": str(n), "email": email}
                for n, email in enumerate(raw_emails)
            ]
        },
    )
    domain_table = pa.table({"try_order": range(len(domains)), "mail_domain": domains})
    pq.write_table(
        domain_table.sort_by("mail_domain"), tmp_path / "mail_domains.parquet"
    )

    inputs = InputFolder(spark, str(tmp_path))
    expected = {
        address: reference_email_repair(address, domains) for address in addresses
    }
    assert isinstance(inputs.mail_domains, DataFrame)
    assert [
        email
        for _, email in collect_tuples(
            plan(inputs, CUSTOMERS).clean(), ROW_NUMBER_COL, "email"
        )
    ] == [*map(expected.get, raw_emails)]


def test_domain_join_matches_list_based_repair_on_edge_cases(
    spark, tmp_path, always_joined
):
    folder = write_edge_case_tables(tmp_path)
    assert_matches_sql(emails_repair(spark, folder), folder, EMAILS_REPAIR)


def test_csv_domain_table_is_reusable_across_jobs(spark, tmp_path, always_joined):
    inputs = InputFolder(
        spark, write_tables(tmp_path / "in", {CUSTOMERS: [{"email": "anpost.example"}]})
    )
    (tmp_path / "in" / "mail_domains.csv").write_text(
        "try_order,mail_domain\n1,post.example\n"
    )
    outputs = OutputFolder(spark, str(tmp_path / "out"))
    run_cleaning(inputs, outputs, [CUSTOMERS])
    for clean_df in (outputs.read_clean(CUSTOMERS), plan(inputs, CUSTOMERS).clean()):
        assert collect_tuples(clean_df, "email") == [("an@post.example",)]
