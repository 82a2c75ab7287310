"""Output locations for each table's audit log and flags, and row counts for the stored outputs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scrubline.functions.text import quoted
from scrubline.operators.cleaning import (
    DROPPED_DUPLICATE,
    FLAG_MEMBERS,
    LOG_MEMBERS,
    CleaningPlan,
)
from scrubline.operators.frames import union_all
from scrubline.plans.staff import FLAG_LABELS
from scrubline.session import map_concurrently
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import stage_compressed
from scrubline.sources.tables import (
    EMPLOYEES,
    ROW_NUMBER_COL,
    SALES,
    SHOP_TABLES,
    SUPPLY_CHAIN_TABLES,
    Table,
)


@dataclass(frozen=True)
class AuditTables:
    """The audit log and optional flag table for a source table.

    Attributes:
        shared: whether related tables share one audit log and one flag table, each overwriting its own partition.
        flag_labels: clean columns that identify a flagged row when table name and id are not sufficient.
    """

    log_name: str
    flag_name: str | None = None
    shared: bool = False
    flag_labels: tuple[str, ...] = ()

    def write_log(
        self, outputs: OutputFolder, cleaning_plan: CleaningPlan
    ) -> DataFrame:
        """Overwrite the table's audit log entries and return the stored result."""
        return outputs.write(
            self.log_name,
            cleaning_plan.audit_log().drop("table_name"),
            self._part(cleaning_plan),
        )

    def write_flags(
        self, outputs: OutputFolder, cleaning_plan: CleaningPlan
    ) -> DataFrame:
        """Overwrite the table's flags and return the stored result."""
        flags_df = cleaning_plan.flags(self.flag_labels).drop("table_name")
        if cleaning_plan.findings and outputs.file_format == "csv":
            # Materialize first: the sort for CSV output samples its input, which would compute the findings twice.
            flags_df = stage_compressed(flags_df, "flags")
        return outputs.write(self.flag_name, flags_df, self._part(cleaning_plan))

    def read_log(self, outputs: OutputFolder, table: Table) -> DataFrame:
        """Read the table's stored audit log entries."""
        return outputs.read(
            self.log_name,
            _build_audit_schema(LOG_MEMBERS),
            table.name if self.shared else None,
        )

    def _part(self, cleaning_plan: CleaningPlan) -> str | None:
        return cleaning_plan.table.name if self.shared else None


SHOP_AUDIT_TABLES = AuditTables("ecommerce_audit_log", "ecommerce_flags", shared=True)
SUPPLY_CHAIN_AUDIT_TABLES = AuditTables(
    "supply_chain_audit_log", "supply_chain_flags", shared=True
)
AUDIT_TABLES = {
    SALES: AuditTables("sales_audit_log"),
    EMPLOYEES: AuditTables("hr_audit_log", "hr_flags", flag_labels=FLAG_LABELS),
    **dict.fromkeys(SHOP_TABLES, SHOP_AUDIT_TABLES),
    **dict.fromkeys(SUPPLY_CHAIN_TABLES, SUPPLY_CHAIN_AUDIT_TABLES),
}


def count_outputs(outputs: OutputFolder, tables: Iterable[Table]) -> DataFrame:
    """Count raw rows and stored clean rows, log entries and flags for tables that use shared audit tables."""
    single_row_df = outputs.spark.range(0, 1, numPartitions=1)

    def build_count_rows(table: Table) -> DataFrame:
        audit_tables = AUDIT_TABLES[table]
        log_df = audit_tables.read_log(outputs, table)
        flags_df = outputs.read(
            audit_tables.flag_name, _build_audit_schema(FLAG_MEMBERS), table.name
        )
        count_sources = [
            (
                single_row_df,
                "'raw'",
                outputs.read_report(table.name)["before_cleaning"]["raw_rows"],
            ),
            (outputs.read_clean(table), "'clean'", "1"),
            (log_df, f"IF(action = '{DROPPED_DUPLICATE}', 'dropped', 'changed')", "1"),
            (flags_df.groupBy(ROW_NUMBER_COL).count(), "'flagged'", "count"),
        ]
        return union_all(
            df.selectExpr(
                f"{quoted(table.name)} AS table_name",
                f"{kind_expr} AS kind",
                f"bigint({count_expr}) AS entries",
            )
            for df, kind_expr, count_expr in count_sources
        )

    return (
        union_all(map_concurrently(build_count_rows, tables))
        .groupBy("table_name")
        .agg(
            expr("sum(IF(kind = 'raw', entries, 0)) AS raw_rows"),
            expr("count_if(kind = 'clean') AS clean_rows"),
            expr("count_if(kind = 'dropped') AS dropped_rows"),
            expr("count_if(kind IN ('dropped', 'changed')) AS log_entries"),
            expr("sum(IF(kind = 'flagged', entries, 0)) AS flag_entries"),
            expr("count_if(kind = 'flagged') AS flagged_rows"),
        )
    )


def _build_audit_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(
        [
            f"{ROW_NUMBER_COL} bigint",
            *(f"{column} string" for column in ("row_id", *columns)),
        ]
    )
