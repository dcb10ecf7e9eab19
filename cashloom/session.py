"""Spark session configuration, shared scratch storage and lineage truncation."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # The JVM's case mappings are sufficient, and loading the ICU tables takes seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A nightly run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName("cashloom")
    if master is not None:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**_SESSION_DEFAULTS, **(config or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime options that the jobs rely on, without overriding existing settings."""
    options = {
        # Split skewed join partitions even if it requires an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Without this cap, Spark starts one listing task per file in a streaming micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in options.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    A local session without the setting gets a temporary folder that is removed on exit. On a
    cluster the setting is required, as no machine's own disk would do.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cashloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet scratch table so Spark has accurate size statistics."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """Stores each loop iteration's result as a scratch table, retaining only the latest.

    A checkpoint would preserve its plan's size estimate. Each iteration's joins multiply that
    estimate by itself, until the number has so many digits that query planning stalls.
    """

    def __init__(self) -> None:
        self._latest: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new scratch table, then delete the previous one on success."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, "pass")
        table = _write_and_read_back(rows, path)
        if self._latest is not None:
            old_path = spark._jvm.org.apache.hadoop.fs.Path(self._latest)
            old_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                old_path, True
            )
        self._latest = path
        return table


def materialize_with_metrics(
    rows: DataFrame,
    materializer: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materializer(rows.observe(observation, *metric_exprs)), observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
        return [future.result() for future in futures]
