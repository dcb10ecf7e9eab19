"""A consistent, read-only view of all tables."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, zeroifnull

from cashloom.schemas import BILLING_TABLES, HISTORY_TABLES, TABLES
from cashloom.sources.filesystem import Folder

# Tombstone flag: marks a change record that deletes its key from the table.
DELETED_COLUMN = "deleted"
# The store version that committed a change.
VERSION_COLUMN = "store_version"
# The Parquet file that a row was read from.
FILE_PATH_COLUMN = "_metadata.file_path"
# The zero-based row index within that file.
ROW_INDEX_COLUMN = "_metadata.row_index"


@dataclass(frozen=True)
class TableFiles:
    """The locations of a table's Parquet data.

    Base rows come from the ``export``, which may be partitioned by any columns, and from the
    unpartitioned ``parts`` appended since, excluding the files in the JSON list at ``retired``.
    ``changes`` override base rows by key and contain ``changed_rows`` rows in total. ``last_id``
    is the maximum value of the table's serial column, if known.
    """

    export: str | None = None
    parts: Sequence[str] = ()
    retired: str | None = None
    changes: Sequence[str] = ()
    changed_rows: int = 0
    last_id: int | None = None

    @property
    def is_blank(self) -> bool:
        """Whether the table has never been written to."""
        return not (self.export or self.parts or self.changes)


class Snapshot:
    """A point-in-time view of the tables, accessed by name: ``snapshot["ledger"]``."""

    def __init__(self, spark: SparkSession, files: Mapping[str, TableFiles]):
        self.spark = spark
        self.files = dict(files)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, extra_tables: Iterable[str] = ()
    ) -> "Snapshot":
        """Open an export with a ``<name>.parquet`` per billing table and ``extra_tables`` entry.

        Posting history tables are included if they exist in the export.
        """
        export = Folder(spark, folder)
        history_tables = (
            name for name in HISTORY_TABLES if export.holds(f"{name}.parquet")
        )
        uri = export.uri
        names = [*BILLING_TABLES, *history_tables, *extra_tables]
        return cls(spark, {name: TableFiles(f"{uri}/{name}.parquet") for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, name, self.files_of(name))
        return self._opened[name]

    def files_of(self, name: str) -> TableFiles:
        return self.files.get(name, TableFiles())

    def last_id(self, name: str) -> int:
        """Return the highest serial id assigned in a table, or 0 if there is none.

        The table is scanned only once. After that, the store tracks the value across commits.
        """
        files = self.files_of(name)
        if files.last_id is None:
            max_id_expr = zeroifnull(F.max(TABLES[name].serial))
            max_id = 0 if files.is_blank else self[name].select(max_id_expr).first()[0]
            files = self.files[name] = replace(files, last_id=max_id)
        return files.last_id


def read_table(spark: SparkSession, name: str, files: TableFiles) -> DataFrame:
    """Read a table's current rows by merging its changes into the base rows."""
    base_rows = read_base_rows(spark, name, files)
    if not files.changes:
        return base_rows
    changes = read_changes(spark, name, files.changes)
    # Safe to broadcast: the store tracks and caps the number of change records per table.
    unchanged_rows = base_rows.join(
        broadcast(changes), list(TABLES[name].key), "left_anti"
    )
    return unchanged_rows.unionByName(changes_to_rows(changes))


def read_base_rows(
    spark: SparkSession,
    name: str,
    files: TableFiles,
    columns: Sequence[str] = (),
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table's base rows without applying changes, from all files or those in ``only``.

    ``columns`` defaults to all table columns and may include `FILE_PATH_COLUMN` and
    `ROW_INDEX_COLUMN`. Excluded files are pruned without being opened.
    """
    table = TABLES[name]
    # Scan the export separately, because partition discovery relies on its root folder.
    sources = [paths for paths in ([files.export], files.parts) if any(paths)]
    if not sources:
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS {col}" for col, dtype in table.types.items()
        )
        return spark.sql(f"SELECT {null_exprs} LIMIT 0")
    scans = [spark.read.schema(table.ddl).parquet(*paths) for paths in sources]
    if only is not None:
        scans = [scan.filter(_is_from_files(only)) for scan in scans]
    elif files.retired:
        is_retired = _is_from_files(list_retired_files(spark, files))
        scans = [scan.filter(~is_retired) for scan in scans]
    return reduce(
        DataFrame.union, (scan.selectExpr(*(columns or table.types)) for scan in scans)
    )


def list_data_files(spark: SparkSession, files: TableFiles) -> DataFrame:
    """List the files that `read_base_rows` scans, without opening them.

    Paths in the ``file`` column use the same format as `FILE_PATH_COLUMN`.
    """
    reader = spark.read.format("binaryFile")
    scans = [
        reader.load(list(paths))
        for paths in ([files.export], files.parts)
        if any(paths)
    ]
    is_current = ~_is_from_files(list_retired_files(spark, files))
    listings = (
        scan.filter(is_current).selectExpr(f"{FILE_PATH_COLUMN} AS file")
        for scan in scans
    )
    return reduce(DataFrame.union, listings)


def list_retired_files(spark: SparkSession, files: TableFiles) -> list[str]:
    """List a table's data files that have been superseded by rewrites."""
    if files.retired is None:
        return []
    folder, _, name = files.retired.rpartition("/")
    return json.loads(Folder(spark, folder).read_text(name))


def _is_from_files(paths: Iterable[str]) -> Column:
    literals = ", ".join("'" + path.replace("'", r"\'") + "'" for path in paths)
    return expr(f"{FILE_PATH_COLUMN} IN ({literals})" if literals else "false")


def read_changes(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read the latest change record for each key of a table, including tombstones."""
    table = TABLES[name]
    changes = spark.read.schema(
        f"{table.ddl}, {DELETED_COLUMN} boolean, {VERSION_COLUMN} int"
    ).parquet(*paths)
    if len(paths) == 1:
        return changes
    latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(*table.key))
    return (
        changes.withColumn("newest", latest_version)
        .filter(f"{VERSION_COLUMN} = newest")
        .drop("newest")
    )


def changes_to_rows(changes: DataFrame) -> DataFrame:
    """Convert change records to table rows by dropping tombstones and change metadata columns."""
    return changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, VERSION_COLUMN)
