"""Executor-side file I/O for cases that Spark's built-in readers and writers don't support.

Spark chooses its own output file names, skips empty or hidden input files, and can't number lines
across file splits. The bank expects exact file names, every landed file must be accounted for,
and a line's meaning depends on its position in the file.
"""

import io
import posixpath
import sys
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_DDL = "path string, is_folder boolean, size_bytes bigint, modified_ms bigint"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)

READ_RESULT_DDL = "content binary, error string"
_READ_RESULT_TYPE = pa.struct({"content": pa.binary(), "error": pa.string()})
_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "error": pa.string()})

# Marks in-progress and staged files, including those orphaned by a failed task or job.
DRAFT_SUFFIX = ".cashloom-draft"

# Yield a batch to Spark once this many bytes of content are buffered.
_BATCH_BYTES = 4 * 2**20
# Yield listings and write results to Spark in batches of this many files.
_BATCH_FILES = 10_000

# After its assigned folders, a task lists subfolders until it reaches either the folder limit or
# the entry limit. Remaining folders are returned to Spark to be redistributed.
FURTHER_FOLDERS = 1_000
MAX_EXTRA_ENTRIES = 20_000

# Exceptions treated as per-file errors rather than task failures.
_FILE_ERRORS = (OSError, ValueError)


def write_file(
    root_uri: str, path: str, pieces: Iterable[bytes], draft_tag: str = ""
) -> None:
    """Write a file atomically. If ``draft_tag`` is set, the file stays staged until `release`.

    The write is idempotent, so task retries and speculative execution are safe.
    """
    filesystem, root = _connect(root_uri)
    target = _safe_join(root, path)
    if filesystem.get_file_info(target).type == fs.FileType.Directory:
        raise IsADirectoryError(f"{target!r} is a folder")
    filesystem.create_dir(posixpath.dirname(target))
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}{DRAFT_SUFFIX}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in pieces:
                stream.write(chunk)
        filesystem.move(
            temp_path, _draft_path(target, draft_tag) if draft_tag else target
        )
    except OSError:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_files(
    root_uri: str, batches: Iterable[pa.RecordBatch], draft_tag: str = ""
) -> Iterator[pa.RecordBatch]:
    """Stream (path, content) rows, sorted by path, into files; yield (path, error) per file."""
    rows = (row for batch in batches for row in batch.to_pylist())
    results = []
    for path, file_rows in groupby(_wrap_input_errors(rows), key=itemgetter("path")):
        results.append({"path": path})
        try:
            write_file(root_uri, path, map(itemgetter("content"), file_rows), draft_tag)
        except _FILE_ERRORS as error:
            results[-1]["error"] = str(error)
        if len(results) == _BATCH_FILES:
            yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)
            results = []
    yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)


def _wrap_input_errors(rows: Iterable[dict]) -> Iterator[dict]:
    """Re-raise task input errors as `RuntimeError` so they aren't mistaken for per-file errors."""
    try:
        yield from rows
    except _FILE_ERRORS as error:
        raise RuntimeError("the task lost its input") from error


def release(root_uri: str, path: str, draft_tag: str) -> bool:
    """Move the file staged under ``draft_tag`` into place. Return False if it does not exist."""
    filesystem, root = _connect(root_uri)
    target = _safe_join(root, path)
    if (
        filesystem.get_file_info(_draft_path(target, draft_tag)).type
        != fs.FileType.File
    ):
        return False
    filesystem.move(_draft_path(target, draft_tag), target)
    return True


def _draft_path(target: str, tag: str) -> str:
    folder, name = posixpath.split(target)
    return f"{folder}/.{name}.{tag}{DRAFT_SUFFIX}"


def open_folders(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given folders breadth-first. Yield the files found and any unvisited folders."""
    filesystem, root = _connect(root_uri)
    queue = deque(path for batch in batches for path in batch["path"].to_pylist())
    num_assigned = len(queue)
    num_visited = 0
    num_entries = 0
    results = []
    while queue:
        folder = queue.popleft()
        if num_visited >= num_assigned and (
            num_visited - num_assigned >= FURTHER_FOLDERS
            or num_entries >= MAX_EXTRA_ENTRIES
        ):
            results.append({"path": folder, "is_folder": True})
            continue
        entries = filesystem.get_file_info(
            fs.FileSelector(_safe_join(root, folder), allow_not_found=True)
        )
        num_visited = num_visited + 1
        num_entries = num_entries + len(entries)
        for entry in entries:
            path = entry.path.removeprefix(f"{root}/")
            if entry.type == fs.FileType.Directory:
                queue.append(path)
            elif entry.type == fs.FileType.File and not path.endswith(DRAFT_SUFFIX):
                results.append(_file_entry(path, entry))
            if len(results) >= _BATCH_FILES:
                yield pa.RecordBatch.from_pylist(results, _ENTRY_SCHEMA)
                results = []
    yield pa.RecordBatch.from_pylist(results, _ENTRY_SCHEMA)


def _file_entry(path: str, info: fs.FileInfo) -> dict:
    modified_ms = (info.mtime_ns or 0) // 1_000_000
    return {
        "path": path,
        "is_folder": False,
        "size_bytes": info.size,
        "modified_ms": modified_ms,
    }


def copy_file(root_uri: str, path: str, target_uri: str) -> None:
    """Atomically copy a file, if it exists, to the same relative path under ``target_uri``."""
    filesystem, root = _connect(root_uri)
    source = _safe_join(root, path)
    if filesystem.get_file_info(source).type != fs.FileType.NotFound:
        with filesystem.open_input_stream(source, compression=None) as stream:
            write_file(target_uri, path, iter(lambda: stream.read(_BATCH_BYTES), b""))


def read_ranges(
    root_uri: str, batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    """For each (path, start, stop), read the lines that begin in that byte range as ``content``.

    A failed read produces empty ``content`` and an ``error`` message.
    """
    filesystem, root = _connect(root_uri)
    for columns in batches:
        results, buffered_bytes = [], 0
        for path, start, stop in zip(*(column.to_pylist() for column in columns)):
            try:
                with io.BufferedReader(
                    filesystem.open_input_file(_safe_join(root, path))
                ) as stream:
                    results.append(
                        {"content": _read_complete_lines(stream, start, stop)}
                    )
            except _FILE_ERRORS as error:
                results.append({"content": b"", "error": str(error)})
            buffered_bytes += len(results[-1]["content"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.array(results, _READ_RESULT_TYPE)
                results, buffered_bytes = [], 0
        if results:
            yield pa.array(results, _READ_RESULT_TYPE)


def _read_complete_lines(stream: io.BufferedReader, start: int, stop: int) -> bytes:
    if start > 0:
        stream.seek(start - 1)
        stream.readline(stop - start + 1)
    content = stream.read(stop - stream.tell())
    return (
        content + stream.readline()
        if content and not content.endswith(b"\n")
        else content
    )


def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _safe_join(root: str, path: str) -> str:
    """Join ``path`` to ``root``, rejecting path traversal because paths come from input data."""
    target = posixpath.normpath(f"{root}/{path}")
    if not target.startswith(f"{root}/"):
        raise ValueError(f"{path!r} lies outside {root!r}")
    return target
