"""Stream files from a landing directory and commit each micro-batch to the target tables exactly once."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from scrubline.operators.dedupe import (
    DUPLICATE_COUNT_COL,
    deduplicate_rows,
    fingerprint,
)
from scrubline.sources.journal import Journal
from scrubline.sources.storage import scratch, short_lived_scratch, stage
from scrubline.sources.tables import ROW_NUMBER_COL, Table

BACKFILL_BATCHES = 3

# Use RocksDB unless the session overrides it, because Spark's default state store keeps all state on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()

Changes = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Inbox:
    """A streaming source over a directory of Parquet files containing ``row_original`` and the fields of ``table``.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch.
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the stream processes all available
            files and stops.
    """

    table: Table
    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def backfill(
        cls, table: Table, raw_df: DataFrame, num_batches: int = BACKFILL_BATCHES
    ) -> Inbox:
        """Write historical data to scratch space and return a source that replays it in multiple micro-batches."""
        spark = raw_df.sparkSession
        landing_dir = scratch(spark, "inbox")
        raw_df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(raw_df.count() / num_batches)
        ).parquet(landing_dir.uri)
        num_files = sum(name.endswith(".parquet") for name in landing_dir.names())
        files_per_batch = min(max(num_files // num_batches, 1), cls.files_per_batch)
        return cls(table, landing_dir.uri, files_per_batch)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of the incoming rows."""
        schema = ", ".join(
            [
                f"{ROW_NUMBER_COL} bigint",
                *(f"{field} string" for field in self.table.fields),
            ]
        )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.path)
        )


def start_stream(
    source: Inbox, journal: Journal, compute_changes: Callable[[DataFrame], Changes]
) -> StreamingQuery:
    """Start or resume a stream that commits ``compute_changes(batch_df)`` to ``journal`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _commit_batch_once(journal, batch_id, lambda: compute_changes(batch_df))

    return _start_query(source, source.stream(journal.spark), journal, process_batch)


def start_deduplicated_stream(
    source: Inbox,
    journal: Journal,
    compute_changes: Callable[[DataFrame, DataFrame], Changes],
) -> StreamingQuery:
    """Like :func:`start_stream`, but call ``compute_changes(raw_df, new_df)``, with ``new_df`` deduplicated across batches.

    Duplicates can arrive years late, so there is no watermark. The state holds a hash and a count per distinct row.
    A streaming count is used instead of ``dropDuplicates`` because it pre-aggregates duplicates before the shuffle and
    keeps dropped rows available for logging. State partitioning is fixed by the shuffle partition count at first start.
    """
    fields = source.table.fields
    digest = fingerprint(fields).alias("digest")
    stream_df = source.stream(journal.spark)
    duplicate_counts_df = (
        stream_df.groupBy(digest)
        .agg(expr("count(*) AS sightings"))
        .filter("sightings > 1")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it exactly once, even on replay.
        # Read it back in the caller's session, because adaptive query execution is disabled in the stream's session.
        batch_df = stage(batch_df, "batch", reader=journal.spark)
        raw_df = batch_df.filter("sightings IS NULL").selectExpr(
            ROW_NUMBER_COL, *fields
        )
        deduplicated_df = deduplicate_rows(raw_df, fields)
        with_counts_df = deduplicated_df.select("*", digest).join(
            batch_df.select("digest", "sightings"), "digest", "left"
        )
        new_df = with_counts_df.filter(
            f"ifnull(sightings, 1) = {DUPLICATE_COUNT_COL}"
        ).drop("digest", "sightings")
        _commit_batch_once(journal, batch_id, lambda: compute_changes(raw_df, new_df))

    return _start_query(
        source,
        stream_df.unionByName(duplicate_counts_df, allowMissingColumns=True),
        journal,
        process_batch,
    )


def _commit_batch_once(
    journal: Journal, batch_id: int, compute_changes: Callable[[], Changes]
) -> None:
    """Commit a batch unless it is already in the journal, since Spark may replay the last batch after a restart."""
    label = f"batch-{batch_id}"
    if not journal.has(label):
        journal.commit(label, compute_changes())


def _start_query(
    source: Inbox,
    stream_df: DataFrame,
    journal: Journal,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(short_lived_scratch()(process_batch))
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _override_stream_conf(journal.spark):
        return writer.option(
            "checkpointLocation", (journal.root / "_progress").uri
        ).start()


@contextmanager
def _override_stream_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config, so they are only needed at startup."""
    overrides = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
