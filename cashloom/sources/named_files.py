"""File sinks that take their output paths from a DataFrame column."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from cashloom.sources import task_files
from cashloom.sources.filesystem import Folder

_LINES_PER_BLOCK = 512


def write_binary_files(files: DataFrame, root: str) -> int:
    """Write each (path, content) row as a file under ``root`` and return the file count."""
    return _write_files(files.select("path", "content").repartition("path"), root)


def write_text_files(lines: DataFrame, root: str) -> int:
    """Write (path, line_no, line) rows as LF-terminated files and return the file count.

    If any file fails, `OSError` is raised after the remaining files have been written.
    """
    return _write_files(_group_lines_into_blocks(lines), root)


class Outbox:
    """A pickup folder for outbound files, which are written in two phases.

    Staging does all the work that can fail, using hidden file names. A job therefore knows which
    files will be delivered before it commits anything, and releases them after the commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root).uri

    def stage(self, lines: DataFrame, owner: str) -> dict[str, str]:
        """Stage a small number of files, using the same input schema as `write_text_files`.

        Returns a mapping of failed paths to error messages. Failed writes leave no partial files.
        """
        results = _write(
            _group_lines_into_blocks(lines), self.root, _make_draft_tag(owner)
        )
        return dict(results.filter("error IS NOT NULL").collect())

    def release(self, paths: Iterable[str], owner: str) -> list[str]:
        """Move files staged by ``owner`` into place. Returns the paths that had no staged file."""
        return [
            path
            for path in paths
            if not task_files.release(self.root, path, _make_draft_tag(owner))
        ]


def _make_draft_tag(owner: str) -> str:
    return hashlib.sha256(owner.encode()).hexdigest()[:16]


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group lines into bounded (path, content) blocks, partitioned by path and sorted by position.

    Sorting and concatenating the lines is distributed across the cluster. The single task that
    writes a file only copies finished blocks, regardless of file size.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    blocks = lines.groupBy(
        "path", expr(f"line_no div {_LINES_PER_BLOCK}").alias("block")
    ).agg(
        concat(array_join(sorted_lines, "\n"), lit("\n"))
        .cast("binary")
        .alias("content")
    )
    return blocks.repartition("path").sortWithinPartitions("path", "block")


def _write(blocks: DataFrame, root_uri: str, draft_tag: str = "") -> DataFrame:
    writer = partial(task_files.write_files, root_uri, draft_tag=draft_tag)
    return blocks.mapInArrow(writer, "path string, error string")


def _write_files(blocks: DataFrame, root: str) -> int:
    results = _write(blocks, Folder(blocks.sparkSession, root).uri)
    num_files, num_failed, sample_error = results.selectExpr(
        "count(*)", "count(error)", "min(error)"
    ).first()
    if num_failed:
        raise OSError(
            f"{num_failed} of {num_files} files could not be written, such as: {sample_error}"
        )
    return num_files
