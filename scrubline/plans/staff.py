"""The cleaning plan for employee records. Rows are never dropped for invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scrubline.flag_notes import SALARY_NOTES
from scrubline.operators.cleaning import CleaningPlan
from scrubline.rules import contacts, dates, numbers, text
from scrubline.sources.dictionaries import MailDomains
from scrubline.sources.tables import EMPLOYEES

# The year in which ages were recorded; tenure is calculated as of January 1 of that year.
REFERENCE_YEAR = 2024

# Plausible ranges (inclusive).
AGE_RANGE = (18, 65)
SCORE_RANGE = (1, 5)
LEAVE_DAYS_RANGE = (0, 30)
MAX_PLAUSIBLE_SALARY = 10_000_000

# Fallback for the median when there are no valid scores.
DEFAULT_SCORE = 3

# Flags include the employee's name because reviewers do not look people up by id.
FLAG_LABELS = ("emp_id", "full_name")


def clean_staff(
    raw: DataFrame,
    aliases: DataFrame,
    mail_domains: MailDomains,
    year: int = REFERENCE_YEAR,
) -> CleaningPlan:
    """Clean each record, then impute invalid performance scores with the median across all employees."""
    return (
        repair_records(raw, aliases, mail_domains, year)
        .apply(numbers.read_exact, "perf_score")
        .apply(
            numbers.median_outside,
            "perf_score",
            *SCORE_RANGE,
            DEFAULT_SCORE,
            "PERF_FILLED_MEDIAN",
        )
    )


def repair_records(
    raw: DataFrame,
    aliases: DataFrame,
    mail_domains: MailDomains,
    year: int = REFERENCE_YEAR,
) -> CleaningPlan:
    """Apply the row-level cleaning rules, which produce all of the employee flags."""
    return (
        CleaningPlan.of(EMPLOYEES, raw)
        .apply(text.category, "gender", aliases, "GENDER_NORMALIZED")
        .apply(text.category, "education", aliases, "EDU_NORMALIZED")
        .apply(text.person_name, "full_name")
        .apply(contacts.email, "email", mail_domains)
        .new_section()
        .apply(numbers.read_exact, "birth_year", "age", "leave_days")
        .set(birth_year="bigint(birth_year_read)")
        .apply(_repair_age, year)
        .apply(salary)
        .apply(
            numbers.reset_outside, "leave_days", *LEAVE_DAYS_RANGE, "LEAVE_DAYS_CAPPED"
        )
        .apply(_clean_hire_date, year)
    )


def salary(work: CleaningPlan) -> CleaningPlan:
    """Derive ``salary_vnd``. Unknown salaries are null rather than 0 to avoid biasing averages.

    Despite its name, the raw column is in VND, not thousands. High salaries are flagged but kept for analysis.
    """
    field = "salary_k_vnd"
    raw_col = "raw_salary_k_vnd"
    parsed_col = "salary_k_vnd_read"
    conditions = {
        "negative": "< 0",
        "missing": "IS NULL",
        "too_high": f"> {MAX_PLAUSIBLE_SALARY}",
    }
    work = (
        work.apply(numbers.read, field)
        .set(salary_vnd=f"IF({parsed_col} >= 0, {parsed_col}, NULL)")
        .log("SALARY_NEGATIVE_NULLED", field, f"{parsed_col} < 0", new="NULL")
        .log("SALARY_NULL_KEPT", field, f"{parsed_col} IS NULL", new="NULL")
    )
    for reason, condition in conditions.items():
        work = work.flag(
            "SALARY_ISSUE",
            "salary_vnd",
            f"{parsed_col} {condition}",
            value=raw_col,
            note=SALARY_NOTES[reason],
        )
    return work


def _repair_age(work: CleaningPlan, year: int) -> CleaningPlan:
    """Recalculate missing or out-of-range ages from the birth year."""
    return (
        work.set(
            age_wrong=f"(age_read BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}) IS NOT TRUE"
        )
        .set(age=f"IF(age_wrong, {year} - birth_year, bigint(age_read))")
        .log("AGE_RECALCULATED", "age", "age_wrong")
        .flag("AGE_RECALCULATED", "age", "age_wrong")
    )


def _clean_hire_date(work: CleaningPlan, year: int) -> CleaningPlan:
    """Parse the hire date, derive tenure and flag hires in or before the birth year. Either field could be wrong."""
    fields = "hire_date × birth_year"
    hired_before_birth = "hire_year <= birth_year"
    hire_detail = "concat('hire_year=', hire_year)"
    birth_detail = "concat('birth_year=', birth_year)"
    flag_detail = "concat('hire=', hire_year, ', born=', birth_year)"
    return (
        work.apply(dates.read_all)
        .apply(dates.log_reading, "hire_date")
        .set(
            hire_year="year(hire_date)",
            tenure_years=f"round(datediff(DATE'{year}-01-01', hire_date) / 365, 1)",
        )
        .log(
            "HIRE_BEFORE_BIRTH",
            fields,
            hired_before_birth,
            old=hire_detail,
            new=birth_detail,
        )
        .flag("HIRE_BEFORE_BIRTH", fields, hired_before_birth, value=flag_detail)
    )
