"""Salary outlier analysis. The cleaning step only flags outliers and leaves their values unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.exact import ExactNumber
from scrubline.operators.joins import even_join
from scrubline.operators.quantiles import compute_distribution, interpolation_bounds_sql
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL


def flag_salary_outliers(employees: DataFrame) -> DataFrame:
    """Return each non-null salary with its department's IQR fences, an outlier flag and a value capped to the fences."""
    # Wrap the department in a struct to make the join key null-safe.
    salaries = employees.filter("salary_vnd IS NOT NULL").select(
        ROW_NUMBER_COL, "emp_id", "department", "salary_vnd"
    )
    salaries = stage(salaries, "salaries").selectExpr("*", "struct(department) AS unit")
    return even_join(
        salaries, stage(_compute_iqr_fences(salaries), "fences"), ["unit"]
    ).selectExpr(
        "* EXCEPT (unit)",
        "salary_vnd NOT BETWEEN lower_fence AND upper_fence AS is_outlier",
        "least(greatest(salary_vnd, lower_fence), upper_fence) AS capped_salary",
    )


def _compute_iqr_fences(salaries: DataFrame) -> DataFrame:
    """Compute Tukey's fences per department: Q1 - 1.5 * IQR and Q3 + 1.5 * IQR.

    Quartiles are scaled by 4 and fences by 8 so they can be computed exactly with integer arithmetic. This keeps
    rounding errors from flagging a salary that lies exactly on a fence.
    """

    def compute_scaled_quartile(name: str) -> ExactNumber:
        lower_value = ExactNumber.of(f"{name}.col1")
        upper_value = ExactNumber.of(f"{name}.col2")
        weight = f"4 * {name}.col3"
        return lower_value.times(f"4 - {weight}") + upper_value.times(weight)

    quartiles = {"q1": 0.25, "q3": 0.75}
    bounds_exprs = (
        expr(f"struct({', '.join(interpolation_bounds_sql(probability))}) AS {name}")
        for name, probability in quartiles.items()
    )
    q1, q3 = map(ExactNumber.named, quartiles)
    lower = q1.times("5") - q3.times("3")
    upper = q3.times("5") - q1.times("3")
    return (
        compute_distribution(salaries, ["unit"], "salary_vnd")
        .groupBy("unit")
        .agg(*bounds_exprs)
        .select(
            "unit",
            *compute_scaled_quartile("q1").columns("q1"),
            *compute_scaled_quartile("q3").columns("q3"),
        )
        .select("unit", *lower.columns("lower"), *upper.columns("upper"))
        .selectExpr(
            "unit",
            *(
                f"{ExactNumber.named(side).double} / 8 AS {side}_fence"
                for side in ("lower", "upper")
            ),
        )
    )
