"""Read CSV or Parquet tables by column name and assign stable row numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from scrubline.functions.dates import DateFormats
from scrubline.functions.numbers import to_double
from scrubline.operators.running import with_global_row_number
from scrubline.session import map_concurrently
from scrubline.sources import dictionaries
from scrubline.sources.csv_files import FIRST_DATA_ROW, read_csv
from scrubline.sources.storage import Location, short_lived_scratch, stage
from scrubline.sources.tables import ROW_NUMBER_COL, Table

FILE_FORMATS = ("parquet", "csv")


class InputFolder:
    """An input directory that stores each table as a file or directory named ``<name>.parquet`` or ``<name>.csv``.

    Args:
        root: path of the input directory.
        locations: path overrides by table name, for tables stored elsewhere or under a different name.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.locations = {
            name: Location(spark, path) for name, path in (locations or {}).items()
        }
        self._raw: dict[Table, DataFrame] = {}

    @contextmanager
    def for_one_job(self) -> Iterator[None]:
        """On exit, free all scratch space allocated in this context and evict the tables loaded in it."""
        saved_state = {**vars(self), "_raw": dict(self._raw)}
        try:
            with short_lived_scratch():
                yield
        finally:
            self.__dict__ = saved_state

    def with_raw(self, overrides: Mapping[Table, DataFrame]) -> InputFolder:
        """Return a copy of this instance with the given raw tables overridden."""
        clone = copy(self)
        clone._raw = {**self._raw, **overrides}
        return clone

    def find(self, name: str) -> Location | None:
        """Return a table's location, or None if it does not exist."""
        candidates = [
            self.root / f"{name}.{file_format}" for file_format in FILE_FORMATS
        ]
        if name in self.locations:
            candidates = [self.locations[name]]
        return next((location for location in candidates if location.exists()), None)

    def require(self, names: Iterable[str]) -> list[Location]:
        """Return the tables' locations, or raise ``FileNotFoundError`` listing all missing tables."""
        locations = {name: self.find(name) for name in names}
        missing = [name for name, location in locations.items() if location is None]
        if missing:
            raise FileNotFoundError(
                f"Tables missing from {self.root}: {', '.join(missing)}"
            )
        return list(locations.values())

    def scan(self, name: str, part: str | None = None) -> DataFrame:
        """Read a table, or partition ``part`` of a shared table, with its source schema. CSV columns are strings."""
        (location,) = self.require([name])
        path = (location / f"table_name={part}" if part else location).uri
        if ".csv" not in location.uri.rstrip("/").rpartition("/")[2].lower():
            return self.spark.read.parquet(path)
        return read_csv(self.spark, path)

    def read(
        self,
        name: str,
        types: Mapping[str, str],
        header_aliases: Iterable[tuple[str, str]] = (),
        part: str | None = None,
    ) -> DataFrame:
        """Read a table's declared columns and cast them to their declared types. Other columns are ignored."""
        df = self.scan(name, part)
        source_types = dict(df.dtypes)
        headers = {
            column: header
            for header, column in header_aliases
            if header in source_types
        }
        headers.update({column: column for column in types if column in source_types})
        missing = [
            column
            for column in types
            if column not in headers and column != ROW_NUMBER_COL
        ]
        if missing:
            raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")
        select_exprs = [
            f"`{headers[column]}` AS {column}" for column in types if column in headers
        ]
        df = (
            _with_row_numbers(df, select_exprs)
            if ROW_NUMBER_COL in types and ROW_NUMBER_COL not in headers
            else df.selectExpr(*select_exprs)
        )
        mismatched_types = {
            column: source_types[header]
            for column, header in headers.items()
            if source_types[header] != types[column]
        }
        return df.withColumns(
            {
                column: _cast_to_declared_type(column, dtype, types[column])
                for column, dtype in mismatched_types.items()
            }
        )

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table as ``row_original`` plus string fields, generating row numbers if the source has none."""
        if table not in self._raw:
            types = {ROW_NUMBER_COL: "bigint", **dict.fromkeys(table.fields, "string")}
            self._raw[table] = self.read(table.name, types, table.other_headers)
        return self._raw[table]

    def raw_tables(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read multiple raw tables concurrently."""
        tables = list(dict.fromkeys(tables))
        return dict(zip(tables, map_concurrently(self.raw, tables)))

    def clean(self, table: Table) -> DataFrame:
        """Read a clean table written by an earlier job, using its declared schema."""
        return self.read(table.clean_name, table.clean_types, table.other_headers)

    @cached_property
    def aliases(self) -> DataFrame:
        """The alias lookup table from this directory, falling back to the defaults."""
        if self.find(dictionaries.ALIAS_TABLE) is None:
            return dictionaries.build_alias_table(
                self.spark, dictionaries.DEFAULT_ALIASES
            )
        return self.read(dictionaries.ALIAS_TABLE, dictionaries.ALIAS_TYPES)

    @cached_property
    def mail_domains(self) -> dictionaries.MailDomains:
        """The email domains from this directory, falling back to the defaults. A large table stays a DataFrame."""
        if self.find(dictionaries.DOMAIN_TABLE) is None:
            return dictionaries.DEFAULT_MAIL_DOMAINS
        domains_df = self.read(dictionaries.DOMAIN_TABLE, dictionaries.DOMAIN_TYPES)
        head_rows = domains_df.orderBy(*dictionaries.DOMAIN_TYPES).take(
            dictionaries.MAX_LISTED_DOMAINS + 1
        )
        return (
            domains_df
            if len(head_rows) > dictionaries.MAX_LISTED_DOMAINS
            else tuple(row.mail_domain for row in head_rows)
        )


def _cast_to_declared_type(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column to its declared type. Unparseable strings become null."""
    if source_type != "string":
        return col(column).try_cast(target_type)
    if target_type == "date":
        return DateFormats().parse(column)
    if target_type == "double":
        return to_double(column)
    return (
        col(column).try_cast("decimal(38,6)").try_cast(target_type)
    )  # Spreadsheet exports write 150 as 150.0.


def _with_row_numbers(source_df: DataFrame, select_exprs: list[str]) -> DataFrame:
    """Select ``select_exprs`` and add row numbers ordered by file path and position within the file.

    Each task reads a file split sequentially, so rows within a split get consecutive IDs.
    """
    metadata_exprs = [
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
    ]
    staged_df = stage(
        source_df.selectExpr(
            *select_exprs, *metadata_exprs, "monotonically_increasing_id() AS _tick"
        ),
        "unnumbered",
    )
    numbered_df = with_global_row_number(
        staged_df, ["_file", "_offset"], "_tick", ROW_NUMBER_COL, FIRST_DATA_ROW
    )
    return numbered_df.selectExpr(
        ROW_NUMBER_COL, f"* EXCEPT ({ROW_NUMBER_COL}, _file, _offset, _tick)"
    )
