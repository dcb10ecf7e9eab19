"""A versioned table store on plain Parquet folders, with atomic multi-table commits.

A job writes new folders and then publishes a small JSON manifest that lists each table's folders
and the committed runs. Its writes are invisible until then, and a retry afterwards is a no-op.
Nothing is overwritten or deleted, so earlier versions stay readable. Only one writer is supported
at a time; a writer on a stale version fails instead of publishing.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from cashloom.operators.joins import force_shuffle_join
from cashloom.operators.marks import Marks
from cashloom.schemas import TABLES
from cashloom.session import run_concurrently, materialize
from cashloom.sources.filesystem import Folder
from cashloom.sources.snapshot import (
    DELETED_COLUMN,
    FILE_PATH_COLUMN,
    ROW_INDEX_COLUMN,
    VERSION_COLUMN,
    Snapshot,
    TableFiles,
    changes_to_rows,
    list_data_files,
    read_changes,
    read_base_rows,
    list_retired_files,
)

# Up to this many changed rows per table are stored separately and merged on read, so small
# batches rewrite nothing. Above this limit, the affected data files are rewritten.
MAX_CHANGED_ROWS = 1_000_000
# Each commit adds its own change folder. Above this limit, the folders are compacted into one.
MAX_CHANGE_FOLDERS = 30

# Increment on any backward-incompatible change to the manifest or stored table format.
_FORMAT_VERSION = 2
_RETIRED_FILES_MANIFEST = "_retired.json"
# Files from every version are retained, so use stronger compression than Spark's default.
_COMPRESSION = "zstd"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Runs are idempotent: repeating a committed run is a no-op.

    ``at`` is the business timestamp for new rows, and also identifies the run unless ``name`` is
    set. A stream is a single run that commits increasing ``batch`` numbers.
    """

    at: datetime
    name: str | None = None
    batch: int = 0

    @property
    def id(self) -> str:
        return self.name or self.at.isoformat()

    def step(self, job: str) -> "Run":
        """Return the sub-run under which ``job`` commits."""
        return replace(self, name=f"{self.id}/{job}")


class Store:
    """The tables under ``root``, opened at the given ``version`` or the latest by default."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._log = _version_log(spark, root)
        if not self._log.holds(_version_file_name(0)):
            raise FileNotFoundError(f"no store has been created in {self.root}")
        self._open(self._latest_version() if version is None else version)

    @classmethod
    def create(cls, root: str, snapshot: Snapshot) -> "Store":
        """Create a store from a snapshot, whose files are read in place and never modified."""
        _version_log(snapshot.spark, root).publish_text(
            _version_file_name(0), _serialize_manifest(snapshot.files, {})
        )
        return cls(snapshot.spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot[name]

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers."""
        self._open(self._latest_version())

    def is_done(self, run: Run) -> bool:
        """Return whether the run has committed."""
        return self._runs.get(run.id, -1) >= run.batch

    def next_batch(self, name: str, at: datetime) -> Run:
        """Return the run for the named stream's next uncommitted batch."""
        return Run(at, name, self._runs.get(name, -1) + 1)

    def rows_of(self, run: Run, name: str) -> DataFrame:
        """Return the rows that a run added to a table. Requires a ``run_id`` column."""
        return self[name].filter(col("run_id") == run.id).drop("run_id")

    def commit(
        self,
        run: Run,
        append: Mapping[str, DataFrame] | None = None,
        merge: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit a run's changes atomically across tables, unless the run has already committed.

        ``append`` maps table names to new rows. ``merge`` maps table names to complete rows to
        upsert by key; a row whose ``deleted`` column is true deletes its key.
        """
        if self.is_done(run):
            return
        append, merge = append or {}, merge or {}
        files = dict(self.snapshot.files)
        merge_tasks = [
            partial(self._merge, name, rows, run) for name, rows in merge.items()
        ]
        append_tasks = [
            partial(self._add, name, rows, run) for name, rows in append.items()
        ]
        results = run_concurrently(self.spark, merge_tasks + append_tasks)
        files |= zip(merge, results)
        for name, (part, max_id) in zip(append, results[len(merge) :]):
            table_files = _with_max_id(files.get(name, TableFiles()), max_id)
            files[name] = replace(table_files, parts=[*table_files.parts, part])
        self._publish(files, self._runs | {run.id: run.batch})
        _LOG.info("%s committed version %d of %s", run.id, self.version, self.root)

    def compact(self, names: Iterable[str]) -> None:
        """Compact tables fragmented by many small commits, without changing their rows."""
        names = list(names)
        write_tasks = [
            partial(self._write, name, _repartition_by_range(name, self[name]))
            for name in names
        ]
        compacted_files = {
            name: TableFiles(parts=[part], last_id=self.snapshot.files_of(name).last_id)
            for name, part in zip(names, run_concurrently(self.spark, write_tasks))
        }
        self._publish(self.snapshot.files | compacted_files, self._runs)

    def _open(self, version: int) -> None:
        manifest = json.loads(self._log.read_text(_version_file_name(version)))
        if manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"{self.root} has another format; export its tables and start anew"
            )
        files = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        self.version = version
        self.snapshot = Snapshot(self.spark, files)
        self._runs: dict[str, int] = manifest["runs"]

    def _add(self, name: str, rows: DataFrame, run: Run) -> tuple[str, int | None]:
        """Write new rows. Return the output path and max id (None without a serial column)."""
        if TABLES[name].serial is None:
            return self._write(name, _conform_to_schema(rows, name, run)), None
        path, _, max_id = self._write_measured(
            name, _conform_to_schema(rows, name, run)
        )
        return path, max_id

    def _merge(self, name: str, rows: DataFrame, run: Run) -> TableFiles:
        files = self.snapshot.files_of(name)
        deleted_expr = (
            DELETED_COLUMN
            if DELETED_COLUMN in rows.columns
            else f"false AS {DELETED_COLUMN}"
        )
        changes = _conform_to_schema(
            rows, name, run, deleted_expr, f"{self.version + 1} AS {VERSION_COLUMN}"
        )
        path, row_count, max_id = self._write_measured(name, changes)
        if not row_count:
            return files
        files = replace(
            _with_max_id(files, max_id),
            changes=[*files.changes, path],
            changed_rows=files.changed_rows + row_count,
        )
        if files.changed_rows > MAX_CHANGED_ROWS:
            return self._fold(name, files)
        if len(files.changes) > MAX_CHANGE_FOLDERS:
            latest_changes = read_changes(self.spark, name, files.changes)
            path, row_count, _ = self._write_measured(name, latest_changes)
            return replace(files, changes=[path], changed_rows=row_count)
        return files

    def _fold(self, name: str, files: TableFiles) -> TableFiles:
        """Merge the changes into the base data, rewriting only files that contain a changed key.

        Those files are copied without their stale rows. The latest change folder, the only one
        that can be large, is reused in place as a table part unless it contains tombstones.
        """
        key_columns = TABLES[name].key
        *older_paths, latest_path = files.changes
        changed_keys = (
            self.spark.read.schema(TABLES[name].ddl)
            .parquet(*files.changes)
            .select(*key_columns)
        )
        touched_files, rows_to_write = _find_touched_files(name, files, changed_keys)
        latest_changes = read_changes(self.spark, name, [latest_path])
        if older_paths:
            older_changes = read_changes(self.spark, name, older_paths)
            join_condition = [
                older_changes[column].eqNullSafe(latest_changes[column])
                for column in key_columns
            ]
            older_upserts = changes_to_rows(
                older_changes.join(
                    force_shuffle_join(latest_changes), join_condition, "left_anti"
                )
            )
            rows_to_write = rows_to_write.unionByName(
                _sort_within_partitions(name, older_upserts)
            )
        parts = list(files.parts)
        if latest_changes.filter(f"{DELETED_COLUMN} IS NOT FALSE").isEmpty():
            parts.append(latest_path)
        else:
            rows_to_write = rows_to_write.unionByName(changes_to_rows(latest_changes))
        part = self._write_unsorted(name, rows_to_write)
        # Store the retired file list next to the data, so later manifests only repeat its path.
        retired_json = json.dumps(
            [*list_retired_files(self.spark, files), *touched_files], indent=1
        )
        Folder(self.spark, part).publish_text(_RETIRED_FILES_MANIFEST, retired_json)
        return TableFiles(
            files.export,
            [*parts, part],
            f"{part}/{_RETIRED_FILES_MANIFEST}",
            last_id=files.last_id,
        )

    def _write_measured(
        self, name: str, rows: DataFrame
    ) -> tuple[str, int, int | None]:
        """Write rows and return the output path, row count and maximum serial id."""
        observation = Observation()
        max_id_expr = expr(f"max({TABLES[name].serial or 'NULL'}) AS highest")
        path = self._write(
            name, rows.observe(observation, expr("count(*) AS count"), max_id_expr)
        )
        metrics = observation.get
        return path, metrics["count"], metrics["highest"]

    def _write(self, name: str, rows: DataFrame) -> str:
        return self._write_unsorted(name, _sort_within_partitions(name, rows))

    def _write_unsorted(self, name: str, rows: DataFrame) -> str:
        path = f"{self.root}/{name}/v{self.version + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=_COMPRESSION)
        return path

    def _publish(self, files: Mapping[str, TableFiles], runs: dict[str, int]) -> None:
        self._log.publish_text(
            _version_file_name(self.version + 1), _serialize_manifest(files, runs)
        )
        self._open(self.version + 1)

    def _latest_version(self) -> int:
        """Find the latest version by galloping search.

        Version numbers are contiguous, so there is no need to list the whole log.
        """
        latest, stride = 0, 1
        while stride:
            if self._log.holds(_version_file_name(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return the current snapshot of a store or a plain export folder."""
    if _version_log(spark, folder).exists():
        return Store(spark, folder).snapshot
    return Snapshot.of_folder(spark, folder)


def _conform_to_schema(
    rows: DataFrame, name: str, run: Run, *extra_exprs: str
) -> DataFrame:
    """Select and cast columns to the table's schema, adding ``run_id`` if required and missing."""
    types = TABLES[name].types
    if "run_id" in types and "run_id" not in rows.columns:
        rows = rows.withColumn("run_id", lit(run.id))
    casts = [
        f"CAST({column} AS {dtype}) AS {column}" for column, dtype in types.items()
    ]
    return rows.selectExpr(*casts, *extra_exprs)


def _with_max_id(files: TableFiles, new_id: int | None) -> TableFiles:
    """Advance ``last_id`` to ``new_id`` if both are known and ``new_id`` is higher."""
    if files.last_id is None or new_id is None:
        return files
    return replace(files, last_id=max(files.last_id, new_id))


def _sort_within_partitions(name: str, rows: DataFrame) -> DataFrame:
    cluster_column = TABLES[name].clustered
    return rows.sortWithinPartitions(cluster_column) if cluster_column else rows


def _repartition_by_range(name: str, rows: DataFrame) -> DataFrame:
    """Range-partition by the clustering column so each rewritten file covers its own range."""
    cluster_column = TABLES[name].clustered
    return (
        rows.repartitionByRange(cluster_column, *TABLES[name].key)
        if cluster_column
        else rows
    )


def _find_touched_files(
    name: str, files: TableFiles, keys: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the files that contain any of ``keys``, and the unmatched rows in those files.

    Only keys and row positions are shuffled, and rows below the minimum key are filtered out first.
    """
    spark = keys.sparkSession
    key_columns = keys.columns
    columns = list(TABLES[name].types)
    if not (files.export or files.parts):
        return [], read_base_rows(spark, name, files)
    select_exprs = [
        *columns,
        f"{FILE_PATH_COLUMN} AS file",
        f"{ROW_INDEX_COLUMN} AS position",
    ]
    base_rows = read_base_rows(spark, name, files, select_exprs)
    # File paths are much longer than keys, so shuffle numeric file ids instead.
    file_ids = materialize(
        list_data_files(spark, files).withColumn(
            "file_no", monotonically_increasing_id()
        )
    )
    stale_marks = Marks.of(
        base_rows.filter(
            col(key_columns[0]) >= keys.agg(F.min(key_columns[0])).scalar()
        )
        .join(broadcast(file_ids), "file")
        .join(force_shuffle_join(keys), key_columns)
    )
    touched_files = sorted(
        row.file for row in file_ids.join(stale_marks.files, "file_no").collect()
    )
    old_rows = read_base_rows(spark, name, files, select_exprs, only=touched_files)
    return touched_files, stale_marks.unmarked(
        old_rows.join(broadcast(file_ids), "file")
    ).select(*columns)


def _version_log(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/_versions")


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _serialize_manifest(
    files: Mapping[str, TableFiles], runs: Mapping[str, int]
) -> str:
    tables = {name: asdict(entry) for name, entry in files.items()}
    return json.dumps(
        {"format": _FORMAT_VERSION, "tables": tables, "runs": runs}, indent=1
    )
