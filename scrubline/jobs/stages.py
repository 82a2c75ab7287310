"""The supply chain job as four checkpointed stages that can run separately and resume after a failure."""

from __future__ import annotations

import json
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame

from scrubline.jobs.cleaning import profile_and_validate, publish
from scrubline.jobs.layout import SUPPLY_CHAIN_AUDIT_TABLES
from scrubline.operators.expectations import enforce
from scrubline.plans.catalog import plan_with_foreign_key_checks
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import Location
from scrubline.sources.tables import SUPPLY_CHAIN_TABLES, Table, get_foreign_keys


class UnfinishedStageError(Exception):
    """Raised for a stage whose parent stages have not finished."""


class StagedRun:
    """Cleans one supply chain table at a time, reading parent ids and stock from the persisted clean tables.

    Each finished stage checkpoints its own version and the parent versions it was validated against. Rerunning a
    stage therefore invalidates its downstream stages.
    """

    def __init__(
        self, inputs: InputFolder, outputs: OutputFolder, strict: bool = False
    ) -> None:
        outputs.protect(inputs)
        self.inputs = inputs
        self.outputs = outputs
        self.strict = strict

    def is_finished(self, table: Table) -> bool:
        """Return whether a stage's outputs are complete and up to date with its parents."""
        return self._version(table) is not None

    def run_stage(self, table: Table) -> None:
        """Run one stage, overwriting any output from a previous attempt."""
        parent_versions = self._parent_versions(table)
        unfinished_parents = [
            name for name, version in parent_versions.items() if version is None
        ]
        if unfinished_parents:
            raise UnfinishedStageError(
                f"{table.name} has to wait for {', '.join(unfinished_parents)}"
            )

        parent_dfs = {
            fk.parent: self.outputs.read_clean(fk.parent)
            for fk in get_foreign_keys(table)
        }
        with self.inputs.for_one_job():
            assessment = profile_and_validate(
                self.inputs,
                plan_with_foreign_key_checks(self.inputs, table, parent_dfs).staged(),
                parent_dfs,
            )
            if self.strict:
                enforce(assessment.validation)
            self._record(table).write_json(
                {"version": None, "parents": parent_versions}
            )
            publish(self.outputs, assessment)
        self._record(table).write_json(
            {"version": uuid.uuid4().hex, "parents": parent_versions}
        )

    def run_remaining(self) -> list[Table]:
        """Run the unfinished stages in order and return their tables."""
        processed_tables = []
        for table in SUPPLY_CHAIN_TABLES:
            if not self.is_finished(table):
                self.run_stage(table)
                processed_tables.append(table)
        return processed_tables

    def _record(self, table: Table) -> Location:
        return (
            self.outputs.root
            / "_stages"
            / f"{table.name}.{self.outputs.file_format}.json"
        )

    def _parent_versions(self, table: Table) -> dict[str, str | None]:
        return {
            fk.parent.name: self._version(fk.parent) for fk in get_foreign_keys(table)
        }

    def _version(self, table: Table) -> str | None:
        if not self._record(table).exists():
            return None
        try:
            checkpoint = self._record(table).read_json()
        except json.JSONDecodeError:
            return None  # The run was interrupted while writing the checkpoint.
        return (
            checkpoint["version"]
            if checkpoint["parents"] == self._parent_versions(table)
            else None
        )


class SimulatedFailure(Exception):
    """Raised to interrupt a run during a recovery drill."""


class _FailingOutputFolder(OutputFolder):
    """An output folder that fails when writing the given table's flags and writes other outputs normally."""

    def __init__(self, outputs: OutputFolder, table: Table) -> None:
        super().__init__(outputs.spark, outputs.root.uri, outputs.file_format)
        self._stop_at = (SUPPLY_CHAIN_AUDIT_TABLES.flag_name, table.name)

    def write(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        if (name, partition) == self._stop_at:
            raise SimulatedFailure(f"Stopped before writing the flags of {partition}")
        return super().write(name, df, partition)


def run_recovery_drill(
    inputs: InputFolder, outputs: OutputFolder, stop_in: Table
) -> list[Table]:
    """Simulate a partial write in the ``stop_in`` stage, restart, and return the tables processed on restart."""
    with suppress(SimulatedFailure):
        StagedRun(inputs, _FailingOutputFolder(outputs, stop_in)).run_remaining()
    return StagedRun(inputs, outputs).run_remaining()
