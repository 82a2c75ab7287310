"""Write output tables idempotently without overwriting the input."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrubline.sources.inputs import FILE_FORMATS, InputFolder
from scrubline.sources.storage import Location, scratch
from scrubline.sources.tables import ROW_NUMBER_COL, Table

CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# By default, Spark's CSV writer trims whitespace and writes empty strings as "".
_LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_DIALECT,
        **_LOSSLESS_CSV_OPTIONS,
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "lineSep": "\n", "multiLine": True, "mode": "FAILFAST"},
}


class OutputFolder:
    """An output directory that stores each table in a subdirectory named ``<name>.parquet`` or ``<name>.csv``.

    Tables shared by multiple jobs, such as the audit log, have one partition per ``part``, so each job
    overwrites only its own rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.root = Location(spark, root)
        self.file_format = file_format

    @classmethod
    def beside(
        cls, inputs: InputFolder, root: str | None = None, file_format: str = "parquet"
    ) -> OutputFolder:
        """Create the ``OutputFolder`` for a run that reads ``inputs``.

        If ``root`` is omitted, output goes to shared scratch space and is deleted when the application exits.
        """
        outputs = cls(
            inputs.spark, root or scratch(inputs.spark, "output").uri, file_format
        )
        outputs.protect(inputs)
        return outputs

    def location(self, name: str, part: str | None = None) -> Location:
        """Return the location of a table or one of its partitions."""
        table_dir = self.root / f"{name}.{self.file_format}"
        return table_dir / f"table_name={part}" if part else table_dir

    def write(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Overwrite a table, or its ``table_name=<part>`` partition, and return the data read back from storage.

        CSV output is meant to be human-readable, so source row order is preserved within and across files.
        """
        if self.file_format == "csv" and ROW_NUMBER_COL in df.columns:
            df = df.orderBy(ROW_NUMBER_COL)
        options = _WRITE_OPTIONS[self.file_format]
        df.write.save(
            self.location(name, part).uri, self.file_format, mode="overwrite", **options
        )
        return self.read(name, df.schema, part)

    def read(
        self, name: str, schema: StructType | str, part: str | None = None
    ) -> DataFrame:
        """Read an output table, or a single partition without the ``table_name`` column."""
        options = _READ_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.location(name, part).uri, self.file_format, schema, **options
        )

    def read_clean(self, table: Table) -> DataFrame:
        """Read a clean table using its declared schema."""
        return self.read(
            table.clean_name, f"{ROW_NUMBER_COL} bigint, {table.clean_schema}"
        )

    def write_report(self, name: str, content: Any) -> None:
        """Write a small run report to ``_reports/<name>.json``."""
        (self.root / "_reports" / f"{name}.json").write_json(content)

    def read_report(self, name: str) -> Any:
        """Read a report written by :meth:`write_report`."""
        return (self.root / "_reports" / f"{name}.json").read_json()

    def protect(self, inputs: InputFolder) -> None:
        """Refuse to write into a folder that holds the input, where an output could replace it."""
        for location in (inputs.root, *inputs.locations.values()):
            if self.root.contains(location):
                raise ValueError(
                    f"The output folder {self.root} holds the input {location}; choose another one"
                )
