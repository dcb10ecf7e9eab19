"""Exactly-once micro-batch processing against a store.

For row streams, Spark's checkpoint defines each batch and replays it after an interruption. The
store records the batch ID in the same commit as the batch's rows, so replays are idempotent.

For file streams, the store's own log tracks processed files. Spark's file source would list the
tree on a single node, keep every path in its state, and skip files that are empty or look hidden.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from cashloom.operators.running import with_row_number
from cashloom.schemas import TABLES
from cashloom.session import materialize, materialize_with_metrics
from cashloom.sources.store import Run, Store

# By default a file stream ignores files a week older than the newest one it has seen.
_KEEP_LATE_FILES = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Pace:
    """Trigger and batching options for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes available data and stops.
    ``files_per_batch`` limits the batch size, and ``clock`` supplies each batch's business time.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    clock: Callable[[], datetime] = datetime.now


def read_table_stream(
    spark: SparkSession, name: str, path: str, options: Pace = Pace()
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the named table's schema."""
    reader = spark.readStream.schema(TABLES[name].ddl).options(**_KEEP_LATE_FILES)
    if options.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(path)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for work that must run even without input."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().selectExpr("value AS tick")


def start(
    store: Store,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, Run], None],
    options: Pace,
) -> StreamingQuery:
    """Start the store's named stream. ``process_batch`` must commit each batch under its run."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = Run(options.clock(), name, batch_id)
        store.refresh()
        if store.is_done(run):
            # Consume the replayed batch anyway: Spark saves streaming state only as it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, run)

    return _run(store, name, df, handle_batch, options)


def watch_files(
    store: Store,
    name: str,
    find_pending: Callable[[], DataFrame],
    process_batch: Callable[[DataFrame, Run], None],
    options: Pace,
) -> StreamingQuery:
    """Start the store's named stream, polling the landing tree for new files.

    On each trigger, ``find_pending`` lists the tree once and excludes files the store has logged.
    ``process_batch`` receives the rest in arrival order and must log each batch in its run's commit.
    """

    def handle_tick(_tick_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        pending_df, metrics = materialize_with_metrics(find_pending(), files=count("*"))
        batch_size = options.files_per_batch or metrics["files"]
        batches = [pending_df] if metrics["files"] else []
        if metrics["files"] > batch_size:
            numbered_df = materialize(
                with_row_number(pending_df, [], ["arrived_at", "path"], "place")
            )
            batch_starts = range(1, metrics["files"] + 1, batch_size)
            batches = (
                numbered_df.filter(col("place").between(n, n + batch_size - 1))
                for n in batch_starts
            )
        for batch_df in batches:
            process_batch(
                batch_df.drop("place"), store.next_batch(name, options.clock())
            )

    return _run(store, name, create_tick_stream(store.spark), handle_tick, options)


def _run(
    store: Store,
    name: str,
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    options: Pace,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if options.interval is None
        else {"processingTime": options.interval}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
