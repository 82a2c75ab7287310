"""A cleaning plan that tracks a table's transformations along with their audit trail."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from scrubline.flag_notes import FLAG_NOTES
from scrubline.functions.text import quoted
from scrubline.operators.dedupe import (
    DUPLICATE_COUNT_COL,
    deduplicate_rows,
    fingerprint,
    first_per_key,
)
from scrubline.operators.frames import with_column_evaluated_once, union_all
from scrubline.operators.joins import fits_broadcast
from scrubline.operators.sieve import Bitmap, find_duplicate_candidates
from scrubline.sources.storage import stage_compressed as stage
from scrubline.sources.tables import ROW_NUMBER_COL, Table

DROPPED_DUPLICATE = "DROPPED_DUPLICATE"
LOG_MEMBERS = ("field", "old_value", "new_value", "action")
FLAG_MEMBERS = ("flag_type", "field", "value", "note")

_HASH, _DIGEST = "_hash", "_digest"


@dataclass(frozen=True)
class CleaningPlan:
    """An immutable plan that produces three tables: cleaned rows, an audit log and flags.

    Rules overwrite fields with :meth:`set` and declare entries with :meth:`log` and :meth:`flag`. Conditions and
    values are Spark SQL expressions over the final row, where ``amount`` is the cleaned value and ``raw_amount`` the
    source value. Entries are computed on the row that triggers them, so the log needs no join or extra pass per
    rule.

    Attributes:
        rows: the deduplicated rows, including intermediate columns.
        markers: intermediate columns that :meth:`staged` retains alongside the cleaned ones.
        findings: flags from cross-row checks, with the same schema as :meth:`flags`.
        alike: the deduplication key, if any: the fields on which every removed row matches a retained one.
        suspects: when ``alike`` is set, the duplicate candidates: a subset of ``raw`` containing all removed rows.
    """

    table: Table
    raw: DataFrame
    rows: DataFrame
    kept: str = "true"
    log_entries: tuple[str, ...] = ()
    flag_entries: tuple[str, ...] = ()
    markers: tuple[str, ...] = ()
    findings: tuple[DataFrame, ...] = ()
    alike: tuple[str, ...] = ()
    suspects: DataFrame | None = None

    @classmethod
    def of(
        cls, table: Table, raw: DataFrame, remaining: DataFrame | None = None
    ) -> CleaningPlan:
        """Create a plan from the ``remaining`` rows of ``raw``, logging the rest. By default, drop exact duplicates."""
        if remaining is None:
            return cls._of_firsts(
                table,
                raw,
                table.fields,
                lambda rows: deduplicate_rows(rows, table.fields),
            )
        raw_aliases = (f"{field} AS raw_{field}" for field in table.fields)
        marker_cols = (
            (DUPLICATE_COUNT_COL,) if DUPLICATE_COUNT_COL in remaining.columns else ()
        )
        return cls(
            table, raw, remaining.selectExpr("*", *raw_aliases), markers=marker_cols
        )

    @classmethod
    def by_id(cls, table: Table, raw: DataFrame) -> CleaningPlan:
        """Create a plan deduplicated by id, keeping the first row even if later rows differ."""
        columns = [ROW_NUMBER_COL, *table.fields[1:]]
        return cls._of_firsts(
            table, raw, (table.id,), lambda rows: first_per_key(rows, table.id, columns)
        )

    def apply(
        self, rule: Callable[..., CleaningPlan], *args: Any, **kwargs: Any
    ) -> CleaningPlan:
        """Apply a rule: any function that takes a plan as its first argument and returns a plan."""
        return rule(self, *args, **kwargs)

    def with_rows(self, rows: DataFrame) -> CleaningPlan:
        """Return a plan over ``rows``, which must be the same rows with columns added or replaced."""
        return replace(self, rows=rows)

    def set(
        self,
        columns: dict[str, Column | str] | None = None,
        /,
        **named_columns: Column | str,
    ) -> CleaningPlan:
        """Add or replace columns in a single projection. Strings are parsed as Spark SQL."""
        values = {**(columns or {}), **named_columns}
        expressions = {
            name: expr(value) if isinstance(value, str) else value
            for name, value in values.items()
        }
        return self.with_rows(self.rows.withColumns(expressions))

    def new_section(self) -> CleaningPlan:
        """Start a new method in Spark's generated code without changing the rows.

        The JVM does not JIT-compile methods larger than 8,000 bytes, which halves the speed of a plan with many rules.
        """
        return self.with_rows(
            with_column_evaluated_once(self.rows, "_section", lit(0)).drop("_section")
        )

    def mark(self, name: str, condition: str) -> CleaningPlan:
        """Add a non-null boolean column that remains available after :meth:`staged`."""
        return replace(
            self.set({name: f"({condition}) IS TRUE"}), markers=(*self.markers, name)
        )

    def log(
        self,
        action: str,
        field: str,
        condition: str,
        *,
        old: str | None = None,
        new: str | None = None,
    ) -> CleaningPlan:
        """Log ``action`` for rows matching ``condition``, by default with the field's raw and cleaned values."""
        entry = self._entry(
            condition,
            LOG_MEMBERS,
            [quoted(field), old or f"raw_{field}", new or field, quoted(action)],
        )
        return replace(self, log_entries=(*self.log_entries, entry))

    def log_change(
        self, action: str, field: str, *, new: str | None = None
    ) -> CleaningPlan:
        """Log ``action`` wherever a string field's cleaned value differs from its raw value."""
        return self.log(
            action, field, f"{new or field} IS DISTINCT FROM raw_{field}", new=new
        )

    def flag(
        self,
        flag_type: str,
        field: str,
        condition: str,
        *,
        value: str | None = None,
        note: str = "",
    ) -> CleaningPlan:
        """Flag rows matching ``condition`` for manual review, by default with the raw value and the standard note."""
        note = note or FLAG_NOTES.get(flag_type, "")
        values = [
            quoted(flag_type),
            quoted(field),
            value or f"raw_{field}",
            quoted(note),
        ]
        return replace(
            self,
            flag_entries=(
                *self.flag_entries,
                self._entry(condition, FLAG_MEMBERS, values),
            ),
        )

    def reject(self, field: str, condition: str, reason: str) -> CleaningPlan:
        """Drop and log rows matching ``condition``. Later rules do not log or flag them."""
        logged = self.log("DROPPED_ROW", field, condition, new=quoted(reason))
        return replace(logged, kept=f"{self.kept} AND ({condition}) IS NOT TRUE")

    def with_findings(self, flags: DataFrame) -> CleaningPlan:
        """Add flags from cross-row checks. They must have every column of :meth:`flags` except ``table_name``."""
        return replace(
            self,
            findings=(
                *self.findings,
                flags.withColumn("table_name", lit(self.table.name)),
            ),
        )

    def staged(self, columns: Sequence[str] | None = None) -> CleaningPlan:
        """Run the rules once and materialize the result, for callers that need more than one of the three tables.

        Pass ``columns`` to retain only those cleaned columns in addition to the row number and id.
        """
        # As in new_section, give each of the two arrays its own generated method.
        logged = with_column_evaluated_once(
            self.rows, "_log", expr(_concat_entries(self.log_entries, LOG_MEMBERS))
        )
        flagged = with_column_evaluated_once(
            logged, "_flags", expr(_concat_entries(self.flag_entries, FLAG_MEMBERS))
        )
        columns = (
            self.table.clean_types
            if columns is None
            else [ROW_NUMBER_COL, self.table.id, *columns]
        )
        result = flagged.selectExpr(
            *columns, *self.markers, f"{self.kept} AS _kept", "_log", "_flags"
        )
        rows = stage(result, self.table.name)
        return replace(
            self,
            rows=rows,
            kept="_kept",
            log_entries=("_log",),
            flag_entries=("_flags",),
        )

    def clean(self, count_flags_as: str | None = None) -> DataFrame:
        """Return the cleaned table, optionally with the number of flags the rules raise on each row."""
        columns = list(self.table.clean_types)
        if count_flags_as:
            columns.append(
                f"size({_concat_entries(self.flag_entries, FLAG_MEMBERS)}) AS {count_flags_as}"
            )
        return self.rows.filter(self.kept).selectExpr(*columns)

    def audit_log(self) -> DataFrame:
        """Return one row for each removed duplicate and each log entry."""
        duplicates = self._removed().selectExpr(
            *self._identity(),
            f"{quoted(self.table.id)} AS field",
            f"{self.table.id} AS old_value",
            "CAST(NULL AS STRING) AS new_value",
            f"{quoted(DROPPED_DUPLICATE)} AS action",
        )
        # Reference the duplicate count on both sides of the union so that Spark reuses the deduplication shuffle.
        rows = (
            self.rows.filter(f"{DUPLICATE_COUNT_COL} > 0") if self.alike else self.rows
        )
        entries = rows.selectExpr(
            *self._identity(),
            f"inline({_concat_entries(self.log_entries, LOG_MEMBERS)})",
        )
        return entries.unionByName(duplicates)

    def flags(self, labels: tuple[str, ...] = ()) -> DataFrame:
        """Return one row per flag. If given, the cleaned columns in ``labels`` replace the table name and id."""
        id_cols = (ROW_NUMBER_COL, *labels) if labels else self._identity()
        entries = self.rows.selectExpr(
            *id_cols, f"inline({_concat_entries(self.flag_entries, FLAG_MEMBERS)})"
        )
        return union_all([entries, *self.findings])

    def totals(self) -> DataFrame:
        """Count ``entries`` and ``affected_rows`` per ``kind`` (log or flag) and ``code``.

        Rows are pre-aggregated by their combination of codes, which has low cardinality, to avoid exploding each entry.
        """
        combinations = self.rows.groupBy(
            expr(f"{_concat_entries(self.log_entries, LOG_MEMBERS)}.action AS log"),
            expr(
                f"{_concat_entries(self.flag_entries, FLAG_MEMBERS)}.flag_type AS flag"
            ),
        ).agg(
            expr("count(*) AS kept"), expr(f"sum({DUPLICATE_COUNT_COL} - 1) AS dropped")
        )
        structs_sql = f"""struct('log' AS kind, log AS codes, kept AS affected_rows),
                    struct('log' AS kind, array('{DROPPED_DUPLICATE}') AS codes, dropped AS affected_rows),
                    struct('flag' AS kind, flag AS codes, kept AS affected_rows)"""
        code_counts = (
            combinations.selectExpr(f"inline(array({structs_sql}))")
            .selectExpr("*", "explode(array_distinct(codes)) AS code")
            .selectExpr(
                "kind",
                "code",
                "affected_rows * size(filter(codes, c -> c = code)) AS count",
                "affected_rows",
            )
        )
        finding_exprs = [
            "'flag' AS kind",
            "flag_type AS code",
            "count",
            "1L AS affected_rows",
        ]
        finding_counts = (
            flags.groupBy("flag_type", ROW_NUMBER_COL)
            .count()
            .selectExpr(*finding_exprs)
            for flags in self.findings
        )
        groups = (
            union_all([code_counts, *finding_counts])
            .filter("count > 0")
            .groupBy("kind", "code")
        )
        return groups.agg(
            expr("sum(count) AS entries"), expr("sum(affected_rows) AS affected_rows")
        )

    @classmethod
    def _of_firsts(
        cls,
        table: Table,
        raw: DataFrame,
        alike: tuple[str, ...],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> CleaningPlan:
        """Create a plan deduplicated on ``alike``. For large tables, only duplicate candidates are shuffled."""
        if fits_broadcast(raw):
            return cls.of(table, raw, deduplicate(raw))._with_copies_alike(alike, raw)
        candidates = find_duplicate_candidates(raw, alike)
        candidate_bitmap = Bitmap(candidates, col(ROW_NUMBER_COL))
        if (
            candidate_bitmap.inside(raw, col(ROW_NUMBER_COL)).count()
            != candidates.count()
            or not raw.filter(isnull(ROW_NUMBER_COL)).isEmpty()
        ):
            # Null or non-unique row numbers cannot identify the candidates, so deduplicate the whole table.
            return cls.of(table, raw, deduplicate(raw))._with_copies_alike(
                alike, candidates
            )
        deduplicated = stage(deduplicate(candidates), "firsts")
        unique_rows = (
            candidate_bitmap.outside(raw, col(ROW_NUMBER_COL))
            .withColumn(DUPLICATE_COUNT_COL, expr("1L"))
            .select(*deduplicated.columns)
        )
        return cls.of(table, raw, unique_rows.union(deduplicated))._with_copies_alike(
            alike, candidates
        )

    def _with_copies_alike(
        self, fields: tuple[str, ...], suspects: DataFrame
    ) -> CleaningPlan:
        digests = {_HASH: xxhash64(*fields), _DIGEST: fingerprint(fields)}
        hashed_plan = self.set(
            {
                name: when(col(DUPLICATE_COUNT_COL) > 1, digest)
                for name, digest in digests.items()
            }
        ).new_section()
        return replace(
            hashed_plan,
            markers=(*self.markers, *digests),
            alike=fields,
            suspects=suspects,
        )

    def _removed(self) -> DataFrame:
        """Return the raw rows removed by deduplication, joining only against rows with duplicates where possible."""
        if not self.alike:
            # Force a sort-merge join: Spark underestimates one column of a wide table and would broadcast millions of rows.
            return self.raw.join(
                self.rows.select(ROW_NUMBER_COL).hint("merge"),
                ROW_NUMBER_COL,
                "left_anti",
            )
        first_occurrences = self.rows.filter(f"{DUPLICATE_COUNT_COL} > 1").selectExpr(
            _HASH, _DIGEST, f"{ROW_NUMBER_COL} AS _first"
        )
        # Neither side is grouped by the hash, so adaptive query execution can split a skewed group of duplicates.
        hash_matches = (
            self.suspects.withColumn(_HASH, xxhash64(*self.alike))
            .join(first_occurrences, _HASH)
            .filter(f"{ROW_NUMBER_COL} <> _first")
        )
        return with_column_evaluated_once(
            hash_matches, "_own_digest", fingerprint(self.alike)
        ).filter(f"_own_digest = {_DIGEST}")

    def _identity(self) -> tuple[str, ...]:
        return (
            f"{quoted(self.table.name)} AS table_name",
            ROW_NUMBER_COL,
            f"{self.table.id} AS row_id",
        )

    def _entry(
        self, condition: str, struct_fields: tuple[str, ...], values: list[str]
    ) -> str:
        entry = ", ".join(
            f"CAST({value} AS STRING) AS {field}"
            for field, value in zip(struct_fields, values)
        )
        return f"IF({self.kept} AND ({condition}), array(struct({entry})), array())"


def _concat_entries(entries: tuple[str, ...], struct_fields: tuple[str, ...]) -> str:
    if not entries:
        return f"CAST(array() AS ARRAY<STRUCT<{', '.join(f'{field}: STRING' for field in struct_fields)}>>)"
    return f"concat({', '.join(entries)})"
