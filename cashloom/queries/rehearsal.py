"""Dry-run helpers that let queries run jobs against an export without modifying it."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cashloom.schemas import BILLING_TABLES
from cashloom.session import new_scratch_path, apply_runtime_defaults
from cashloom.sources.landing import (
    LandingTree,
    archive_to_landed_files,
    filter_by_area,
)
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store, open_tables

# Session option: the business time at which queries run. Defaults to the end of 2024.
RUN_AT_OPTION = "spark.cashloom.runAt"
_DEFAULT_RUN_AT = "2024-12-31T23:00:00"


def get_business_run(spark: SparkSession) -> Run:
    """Return the run used by the session's queries. Its name distinguishes it from real runs."""
    return Run(
        datetime.fromisoformat(spark.conf.get(RUN_AT_OPTION, _DEFAULT_RUN_AT)),
        "rehearsal",
    )


@contextmanager
def business_time_at(spark: SparkSession, moment: datetime) -> Iterator[None]:
    """Temporarily override the business time for queries built inside the block."""
    previous_run_at = get_business_run(spark).at
    spark.conf.set(RUN_AT_OPTION, moment.isoformat())
    try:
        yield
    finally:
        spark.conf.set(RUN_AT_OPTION, previous_run_at.isoformat())


def read_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return a snapshot of the tables in ``data_dir``."""
    return open_tables(apply_runtime_defaults(spark), data_dir)


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store initialized from the tables in ``data_dir``, without copying them."""
    return Store.create(new_scratch_path(spark, "store"), read_tables(spark, data_dir))


def create_replay_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store with only the billing tables, so a replay does not double-count."""
    tables = read_tables(spark, data_dir)
    billing_tables = Snapshot(
        spark, {name: tables.files_of(name) for name in BILLING_TABLES}
    )
    return Store.create(new_scratch_path(spark, "store"), billing_tables)


def read_archive(tables: Snapshot) -> DataFrame:
    """Read the archived reports and responses directly from their table as landed files."""
    return archive_to_landed_files(tables["landing_files"])


def read_archive_by_path(tables: Snapshot) -> DataFrame:
    """Read the archive repartitioned by path, so per-file operations need no further shuffle."""
    return read_archive(tables).repartition("path")


def create_landing_tree(tables: Snapshot) -> LandingTree:
    """Create an empty landing tree in which restored files keep their archived arrival times."""
    root = new_scratch_path(tables.spark, "landing")
    return LandingTree(tables.spark, root, arrivals=tables["landing_files"])


def restore_landing_tree(tables: Snapshot, area: str | None = None) -> LandingTree:
    """Restore archived files to a new landing tree, optionally limited to one top-level folder."""
    tree = create_landing_tree(tables)
    files = tables["landing_files"]
    tree.deliver(files if area is None else filter_by_area(files, area))
    return tree
