"""Path utilities for Hadoop-compatible file systems, and scratch space on the cluster's shared storage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
_PLAIN = {"parquet.enable.dictionary": "false"}
_COMPACT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": "65536",
}

_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived_scratch", default=None
)


class Location:
    """A path on a Hadoop file system. Handles path operations and small JSON files; table I/O goes through Spark."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _qualified(self) -> str:
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString().rstrip("/") + "/"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, creating parent directories and overwriting any existing file."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()

    def commit_json(self, content: Any) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(content)
        file_system, path = self._resolve()
        if file_system.exists(path) or not file_system.rename(
            temp_file._resolve()[1], path
        ):
            raise FileExistsError(f"{self} was committed by another run")


def scratch(spark: SparkSession, purpose: str) -> Location:
    """Create a temporary directory under the shared checkpoint root. It is deleted when the application exits."""
    folder = _get_checkpoint_root(spark) / f"scrubline-{purpose}-{uuid.uuid4().hex}"
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    scoped_dirs = _temp_locations.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(path)
    else:
        scoped_dirs.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the :func:`scratch` directories created in this context, so long-running streams don't leak them."""
    scoped_dirs: list[Location] = []
    token = _temp_locations.set(scoped_dirs)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for folder in scoped_dirs:
            file_system, path = folder._resolve()
            file_system.delete(path, True)


def stage(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` in shared scratch space and read it back, using the ``reader`` session if given.

    Unlike a cache, the staged copy survives executor loss, truncates the lineage, supports column pruning and has
    size statistics that Spark uses to choose downstream join strategies.
    """
    return _stored(rows, scratch(reader or rows.sparkSession, purpose))


def stage_compressed(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`stage`, but heavily compressed, for large tables that are scanned rather than broadcast."""
    return _stored(rows, scratch(rows.sparkSession, purpose), compact=True)


def stage_result(
    spark: SparkSession,
    purpose: str,
    compute: Callable[[], DataFrame],
    compact: bool = False,
) -> DataFrame:
    """Materialize ``compute()`` as :func:`stage` does, then delete any intermediate tables it staged."""
    folder = scratch(spark, purpose)
    with short_lived_scratch():
        return _stored(compute(), folder, compact)


def _stored(rows: DataFrame, folder: Location, compact: bool = False) -> DataFrame:
    rows.write.mode("append").options(**(_COMPACT if compact else _PLAIN)).parquet(
        folder.uri
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


def _get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, falling back to a subdirectory of the Spark SQL warehouse."""
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Location(spark, root)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Location(spark, warehouse_dir) / "scratch"
