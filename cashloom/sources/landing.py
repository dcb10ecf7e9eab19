"""The landing zone for shop reports and bank responses.

Reading takes two steps, so a job can filter out already processed files before opening any:

- A *listing* has one (path, arrived_at, size_bytes) row per file. Paths are relative to the
  landing root.
- *Landed files* add ``content``, ``is_piece``, ``first_line_no`` and ``read_error``. Each file is
  one row, unless it is too large for one task and is split into chunks on line boundaries. A
  failed read produces a row with empty content and an error.

`archive_to_landed_files` converts the ``landing_files`` archive table to the same schema.
"""

import copy
import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    least,
    size,
    timestamp_millis,
    zeroifnull,
)

from cashloom.functions.text import raw_lines
from cashloom.session import materialize, materialize_with_metrics
from cashloom.sources import task_files
from cashloom.sources.filesystem import Folder
from cashloom.sources.named_files import write_binary_files

# Top-level folders of the landing zone.
SHOP_AREA = "cash"
BANK_AREA = "bank"

# Session config key: files larger than this many bytes are read in chunks of that size.
CHUNK_BYTES_OPTION = "spark.cashloom.maxPieceBytes"
_DEFAULT_CHUNK_BYTES = 8 * 2**20
_BYTES_PER_TASK = 64 * 2**20
_LISTING_TASKS_PER_CORE = 4

_WHOLE_FILE_EXPRS = ["false AS is_piece", "1L AS first_line_no"]
_NO_ERROR_EXPR = "CAST(NULL AS string) AS read_error"


def filter_by_area(files: DataFrame, area: str) -> DataFrame:
    """Filter a listing or landed files to one top-level folder."""
    return files.filter(col("path").startswith(f"{area}/"))


def archive_to_landed_files(landing_files: DataFrame) -> DataFrame:
    """Convert archived (path, arrived_at, content) rows to the landed files schema.

    Files are not chunked, because a single task has to read and decode each row anyway.
    """
    size_expr = "bigint(length(content)) AS size_bytes"
    return landing_files.selectExpr("*", size_expr, *_WHOLE_FILE_EXPRS, _NO_ERROR_EXPR)


class LandingTree:
    """A landing folder on a file system accessible to the whole cluster.

    Files must be delivered atomically, for example by moving them into place. A file's arrival
    time is its modification time, unless overridden by ``arrivals``, a (path, arrived_at) table.
    The override matters for folders that were copied or restored.
    """

    def __init__(
        self, spark: SparkSession, root: str, arrivals: DataFrame | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._arrivals = arrivals
        self._wanted: DataFrame | None = None

    def only(self, paths: DataFrame) -> "LandingTree":
        """Return a copy that lists only the files in the ``path`` column of ``paths``."""
        filtered_tree = copy.copy(self)
        filtered_tree._wanted = paths
        return filtered_tree

    def deliver(self, landing_files: DataFrame) -> int:
        """Restore archived rows as files in the landing zone and return the file count."""
        return write_binary_files(landing_files, self.root)

    def listing(self, area: str) -> DataFrame:
        """List the files currently under a top-level folder."""
        files = self._walk(area)
        if self._wanted is not None:
            files = files.join(self._wanted, "path", "left_semi")
        return self._with_logged_arrivals(files)

    def read(self, listing: DataFrame) -> DataFrame:
        """Read the files in ``listing`` as landed files.

        Each file is opened lazily by the task that parses it. Large files are also read eagerly
        to compute line numbers, so filter unwanted files out of the listing first.
        """
        chunk_bytes = int(
            self.spark.conf.get(CHUNK_BYTES_OPTION, str(_DEFAULT_CHUNK_BYTES))
        )
        is_large = col("size_bytes") > chunk_bytes
        listing, metrics = materialize_with_metrics(
            listing, bytes=zeroifnull(F.sum("size_bytes")), long=count_if(is_large)
        )
        num_tasks = self._tasks_for(metrics["bytes"])
        ranges = listing.filter(~is_large).selectExpr(
            "*", "0L AS start", "size_bytes AS stop", *_WHOLE_FILE_EXPRS, _NO_ERROR_EXPR
        )
        if metrics["long"]:
            ranges = ranges.unionByName(
                self._pieces(listing.filter(is_large), chunk_bytes, num_tasks)
            )
        return self._with_content(ranges, num_tasks).drop("start", "stop")

    def _pieces(
        self, listing: DataFrame, chunk_bytes: int, num_tasks: int
    ) -> DataFrame:
        """Split large files into byte ranges. Computing line numbers takes an extra read pass."""
        ranges = listing.selectExpr(
            "*",
            "true AS is_piece",
            _NO_ERROR_EXPR,
            f"explode(sequence(0L, size_bytes - 1, {chunk_bytes}L)) AS start",
        ).withColumn("stop", least(col("start") + chunk_bytes, "size_bytes"))
        chunks = self._with_content(ranges, num_tasks)
        with_line_counts = chunks.withColumn("lines", size(raw_lines("content")))
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("path").orderBy("start")
        )
        return materialize(
            with_line_counts.drop("content")
            .withColumn("first_line_no", cumulative_lines - col("lines") + 1)
            .filter("lines > 0 OR read_error IS NOT NULL")
            .drop("lines")
        )

    def _with_content(self, ranges: DataFrame, num_tasks: int) -> DataFrame:
        read_ranges = partial(task_files.read_ranges, self.root)

        @arrow_udf(task_files.READ_RESULT_DDL)
        def read(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            return read_ranges(batches)

        return (
            ranges.repartition(num_tasks, "path", "start")
            .withColumn("read", read("path", "start", "stop"))
            .selectExpr(
                "* EXCEPT (read, read_error)",
                "read.content",
                "coalesce(read_error, read.error) AS read_error",
            )
        )

    def _tasks_for(self, total_bytes: int) -> int:
        """Return a task count that uses every core, within 1 MiB to `_BYTES_PER_TASK` per task."""
        bytes_per_core = total_bytes / self.spark.sparkContext.defaultParallelism
        return max(
            1, math.ceil(total_bytes / min(max(bytes_per_core, 2**20), _BYTES_PER_TASK))
        )

    def _walk(self, area: str) -> DataFrame:
        """Recursively list a top-level folder on the executors.

        Each task does a bounded amount of listing, and unvisited folders are repartitioned for the
        next pass. A small tree takes one pass, while a large one is distributed as it fans out.
        """
        # Spark has no size estimate for a DataFrame built from a list, or for anything derived from
        # it. With a one-row range, it would estimate the lines as small enough to broadcast.
        sc = self.spark.sparkContext
        folders = self.spark.createDataFrame(
            sc.parallelize([(area,)], 1), "path string"
        )
        list_folders = partial(task_files.open_folders, self.root)
        listings = []
        while folders is not None:
            entries, metrics = materialize_with_metrics(
                folders.mapInArrow(list_folders, task_files.ENTRY_DDL),
                folders=count_if("is_folder"),
            )
            listings.append(entries.filter("NOT is_folder"))
            num_tasks = min(
                metrics["folders"], _LISTING_TASKS_PER_CORE * sc.defaultParallelism
            )
            folders = (
                entries.filter("is_folder").repartition(num_tasks, "path")
                if num_tasks
                else None
            )
        files = reduce(DataFrame.union, listings)
        modified_at = timestamp_millis("modified_ms").cast("timestamp_ntz")
        return files.select("path", modified_at.alias("arrived_at"), "size_bytes")

    def _with_logged_arrivals(self, listing: DataFrame) -> DataFrame:
        if self._arrivals is None:
            return listing
        logged_arrivals = self._arrivals.selectExpr("path", "arrived_at AS logged_at")
        return listing.join(logged_arrivals, "path", "left").select(
            "path",
            coalesce("logged_at", "arrived_at").alias("arrived_at"),
            "size_bytes",
        )
