"""Cleaning rules for email addresses, phone numbers and postal addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, when

from scrubline.functions import contacts, json_text
from scrubline.functions.text import fold_accents, trim_to_null
from scrubline.labels import UNKNOWN
from scrubline.operators.cleaning import CleaningPlan
from scrubline.operators.substrings import with_first_infix_match
from scrubline.sources.dictionaries import MailDomains

EMAIL_ACTIONS = (
    "EMAIL_NULL",
    "EMAIL_BROKEN",
    "EMAIL_AT_INSERTED",
    "EMAIL_DIACRITIC_REMOVED",
)
ADDRESS_PARTS = ("street", "district", "city")


def email(
    work: CleaningPlan, field: str, domains: MailDomains, flag_blank: bool = True
) -> CleaningPlan:
    """Lowercase the local part, strip its accents, and insert a missing ``@`` before one of ``domains``.

    If ``domains`` is a DataFrame, it is joined to the addresses without an ``@``. Adds ``<field>_action`` and ``<field>_valid``.
    """
    trimmed_col = f"{field}_trimmed"
    local_col = f"{field}_local"
    folded_col = f"{field}_folded"
    has_at = f"contains({trimmed_col}, '@')"
    repaired = f"concat({folded_col}, IF({has_at}, '', '@'), substring({trimmed_col}, length({local_col}) + 1))"
    action = f"""CASE WHEN {trimmed_col} IS NULL THEN 'EMAIL_NULL'
                      WHEN {local_col} IS NULL THEN 'EMAIL_BROKEN'
                      WHEN NOT {has_at} THEN 'EMAIL_AT_INSERTED'
                      WHEN {folded_col} <> {local_col} THEN 'EMAIL_DIACRITIC_REMOVED' END"""
    work = work.set({trimmed_col: trim_to_null(field)})
    if isinstance(domains, DataFrame):
        email_without_at = when(~expr(has_at), contacts.lowercase_email(trimmed_col))
        domain_lookup = domains.selectExpr(
            "try_order AS rank", "lower(mail_domain) AS entry"
        )
        work = work.with_rows(
            with_first_infix_match(
                work.rows, email_without_at, domain_lookup, f"{field}_domain"
            )
        )
        domains = array(f"{field}_domain")
    work = (
        work.set({local_col: contacts.extract_local_part(trimmed_col, domains)})
        .set(
            {
                folded_col: fold_accents(local_col),
                f"{field}_valid": f"{local_col} IS NOT NULL",
            }
        )
        .set(
            {
                field: f"coalesce({repaired}, {trimmed_col}, {field})",
                f"{field}_action": action,
            }
        )
    )
    for code in EMAIL_ACTIONS:
        work = work.log(code, field, f"{field}_action = '{code}'")
    is_invalid = (
        f"NOT {field}_valid" if flag_blank else f"{field}_action = 'EMAIL_BROKEN'"
    )
    return work.flag("EMAIL_INVALID", field, is_invalid, value=field)


def phone(work: CleaningPlan, field: str) -> CleaningPlan:
    """Normalize a phone number to the national ten-digit format and flag it if still invalid. Adds ``<field>_valid``."""
    return (
        work.set({field: contacts.national_phone(field)})
        .set({f"{field}_valid": contacts.is_valid_phone(field)})
        .log_change("PHONE_NORMALIZED", field)
        .flag("PHONE_INVALID", field, f"NOT {field}_valid", value=field)
    )


def unpack_address(work: CleaningPlan, field: str) -> CleaningPlan:
    """Parse a JSON address into ``addr_street``, ``addr_district`` and ``addr_city``, repairing a missing closing brace.

    The source field is left unchanged. Adds ``<field>_outcome``.
    """
    trimmed_col, repaired_col, parsed_col, members_col = (
        f"{field}_{step}" for step in ("trimmed", "closed", "parsed", "members")
    )
    outcome = f"""CASE WHEN {trimmed_col} IS NULL THEN 'ADDRESS_MISSING'
                       WHEN {members_col} IS NULL THEN 'ADDRESS_INVALID'
                       WHEN {repaired_col} <> {trimmed_col} THEN 'ADDRESS_FIXED'
                       ELSE 'OK' END"""
    parts = {
        f"addr_{part}": json_text.member(members_col, part, UNKNOWN)
        for part in ADDRESS_PARTS
    }
    return (
        work.set({trimmed_col: trim_to_null(field)})
        .set(
            {
                repaired_col: f"IF(endswith({trimmed_col}, '}}'), {trimmed_col}, concat({trimmed_col}, '}}'))"
            }
        )
        .set({parsed_col: json_text.parse_with_sentinel(repaired_col)})
        .set({members_col: json_text.extract_json_object(parsed_col, repaired_col)})
        .set({**parts, f"{field}_outcome": outcome})
        .log(
            "ADDRESS_FIXED",
            field,
            f"{field}_outcome = 'ADDRESS_FIXED'",
            new=f"concat({field}, '}}')",
        )
    )


def address(work: CleaningPlan, field: str) -> CleaningPlan:
    """Parse a JSON address and flag it if it is missing or cannot be repaired."""
    return (
        work.apply(unpack_address, field)
        .flag("ADDRESS_MISSING", field, f"{field}_outcome = 'ADDRESS_MISSING'")
        .flag("ADDRESS_INVALID", field, f"{field}_outcome = 'ADDRESS_INVALID'")
    )
