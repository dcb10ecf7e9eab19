"""N-gram model storage: sharded, sorted hash arrays that tasks write and memory-map.

The vocabulary maps each word hash to an id. An n-gram's key is the hash of its context, with the
id of its last word in the low bits. N-grams with the same context are therefore contiguous, and
one binary search either finds the n-gram or shows whether its context was seen. Each key has an
index into a dictionary-encoded table of count statistics. Rare n-grams share a few of those rows,
and a prefix index replaces the two leading bytes of the keys, so an entry takes about eight bytes.
"""

import fcntl
import io
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cashloom.llm.words import is_run_start, find_sorted_indices, splitmix64
from cashloom.sources.filesystem import Folder
from cashloom.sources.task_files import copy_file, write_file

# Reserved ids, never assigned to a word.
UNKNOWN, BEGIN = 0, 1
_FIRST_WORD_ID = 2

# Columns of the count statistics table: the n-gram count, the context's total count, and the
# number of words that follow the context once, twice and more than twice.
COUNT, TOTAL, FOLLOWERS = 0, 1, slice(2, 5)

_MAX_OPEN_FILES = 768
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class ShardLayout:
    """A model's storage location and the shard counts of its tables, as powers of two.

    ``tag`` isolates its cached files from those of other models, even ones in the same folder.
    """

    folder: str
    word_shard_bits: int
    gram_shard_bits: int = 0
    id_bits: int = 32
    tag: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def is_mounted(self) -> bool:
        """Whether executors can memory-map the files in place."""
        return self.folder.startswith("file:")

    def table(self, order: int | None = None) -> str:
        """Return the subfolder for n-grams of ``order``, or for the vocabulary if omitted."""
        return f"{order}-grams" if order else "words"

    def publish(self, spark: SparkSession, table: str) -> None:
        """Mark a table as complete."""
        Folder(spark, f"{self.folder}/{table}").publish_text(_SUCCESS_MARKER, "")

    def word_shards(self, hashes: np.ndarray) -> np.ndarray:
        return _top_bits(hashes, self.word_shard_bits)

    def gram_shards_and_keys(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and key, given one row of word ids per position.

        N-grams are sharded by context, and unigrams by the word itself.
        """
        context_hash = np.zeros(ngrams.shape[1], np.uint64)
        for ids in ngrams[:-1] if len(ngrams) > 1 else ngrams:
            context_hash = splitmix64(context_hash + ids)
        keys = context_hash << np.uint64(self.id_bits) | ngrams[-1]
        return _top_bits(context_hash, self.gram_shard_bits), keys

    def write(self, files: Mapping[str, np.ndarray | bytes]) -> None:
        """Write each file atomically. Idempotent: a retried task writes the same bytes."""
        for name, content in files.items():
            if isinstance(content, np.ndarray):
                np.save(buffer := io.BytesIO(), content)
                content = buffer.getvalue()
            write_file(self.folder, name, [content])


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(
        np.min_scalar_type(2**bits)
    )


def iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield (value, slice) for each run of equal values in a sorted array."""
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(sorted_values)), len(sorted_values)]
    ):
        yield int(sorted_values[start]), slice(start, end)


class PackedKeys:
    """Sorted 64-bit keys, prefix-compressed to six bytes each and searched in place.

    ``starts`` holds the start offset of each two-byte prefix, and ``tails`` the six-byte suffixes.
    """

    def __init__(self, starts: np.ndarray, tails: np.ndarray):
        self._starts = starts
        # Overlapping uint64 view: the high six bytes hold a suffix and the low two are ignored.
        self._tails = np.ndarray(len(tails) // 6, "<u8", tails, strides=6)

    @staticmethod
    def pack(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a non-empty array of sorted keys as ``starts`` and ``tails``."""
        starts = np.searchsorted(
            keys >> np.uint64(48), np.arange(2**16 + 1, dtype=np.uint64)
        )
        tails = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        return _downcast(starts), np.pad(tails.ravel(), (2, 0))

    def nearest(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query key's longest-prefix match, and the XOR of the two keys.

        If no stored key has the same two-byte prefix, all bits are reported as different.
        """
        prefixes = (query_keys >> np.uint64(48)).view(np.int64)
        tails = query_keys << np.uint64(16)
        first, end = (
            self._starts[prefixes + offset].astype(np.int64) for offset in (0, 1)
        )
        low, last = first - 1, end - 1
        for power in reversed(range(int((end - first).max(initial=0)).bit_length())):
            probe = np.minimum(low + 2**power, last)
            low += (probe - low) * (self._tails[probe] < tails)

        left = np.minimum(np.maximum(low, first), last)
        right = np.minimum(low + 1, last)
        left_diff, right_diff = (
            (self._tails[index] ^ tails) >> np.uint64(16) for index in (left, right)
        )
        diff_bits = np.where(
            first < end, np.minimum(left_diff, right_diff), ~np.uint64(0)
        )
        return np.where(left_diff < right_diff, left, right), diff_bits


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def write_vocabulary_shard(
    layout: ShardLayout, shard: int, hashes: np.ndarray, counts: np.ndarray
) -> int:
    """Write one vocabulary shard and return its highest id. The input must be sorted by hash.

    Frequent words get low ids, which compress well. Ids are interleaved across shards, so shards
    can assign them without coordination.
    """
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = (ranks << layout.word_shard_bits) + shard + _FIRST_WORD_ID
    values = _downcast(np.column_stack([ids, counts]))
    stem = f"{layout.table()}/{shard}"
    layout.write({f"{stem}.keys.npy": hashes, f"{stem}.values.npy": values})
    return int(ids.max())


def write_ngram_shard(
    layout: ShardLayout, order: int, shard: int, keys: np.ndarray, counts: np.ndarray
) -> None:
    """Write one shard of distinct n-grams. The input must be sorted by key."""
    starts = np.flatnonzero(is_run_start(keys >> np.uint64(layout.id_bits)))
    summands = (counts, counts == 1, counts == 2, counts > 2)
    context_stats = [
        np.add.reduceat(summand, starts, dtype=np.int64) for summand in summands
    ]

    stats_hash = np.zeros(len(starts), np.uint64)
    for column in context_stats:
        stats_hash = splitmix64(stats_hash + column.view(np.uint64))
    context_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    encoded = pa.array(
        stats_hash[context_ids] + counts.view(np.uint64)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.empty(len(encoded.dictionary), int)
    row_by_code[codes] = np.arange(len(codes))
    stats = np.column_stack(
        [counts[row_by_code], *(c[context_ids[row_by_code]] for c in context_stats)]
    )

    arrays = {"codes": _downcast(codes), "tallies": _downcast(stats)}
    arrays["starts"], arrays["tails"] = PackedKeys.pack(keys)
    stem = f"{layout.table(order)}/{shard}"
    layout.write({f"{stem}.{name}.npy": array for name, array in arrays.items()})


class MappedTables:
    """A task's memory-mapped view of a model. Pages load lazily and are shared by a host's workers.

    Unless the model is mounted, each file is copied to the executor on first access. The copies
    are cached in the application's SparkFiles directory and cleaned up with it.
    """

    def __init__(self, layout: ShardLayout):
        self._layout = layout
        if layout.is_mounted:
            self._root = layout.folder.removeprefix("file:")
        else:
            self._root = Path(
                SparkFiles.getRootDirectory(), f"ngrams-{layout.tag}"
            ).resolve()
        self._array = lru_cache(_MAX_OPEN_FILES)(self._map)

    def _map(self, name: str) -> np.ndarray | None:
        """Memory-map the named array, or return None if its shard is empty."""
        path = Path(self._root, f"{name}.npy")
        if not self._fetch(path.with_name(_SUCCESS_MARKER)):
            raise FileNotFoundError(
                f"this executor cannot see the model in {self._layout.folder}"
            )
        return (
            np.load(path, mmap_mode="r").view(np.ndarray) if self._fetch(path) else None
        )

    def _fetch(self, path: Path) -> bool:
        """Ensure a model file is available locally. Return False if the model has no such file."""
        if not (self._layout.is_mounted or path.exists()):
            path.parent.mkdir(parents=True, exist_ok=True)
            # An executor's workers request the same files concurrently. Lock so only one copies.
            with open(f"{path}.lock", "a") as lock:
                fcntl.flock(lock, fcntl.LOCK_EX)
                if not path.exists():
                    name = path.relative_to(self._root).as_posix()
                    copy_file(self._layout.folder, name, f"file:{self._root}")
        return path.exists()

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id and training count, or `UNKNOWN` and 0 if out of vocabulary."""
        result = np.zeros((len(hashes), 2), np.int64)
        sort_order = np.argsort(hashes)
        for shard, shard_slice in iter_runs(
            self._layout.word_shards(hashes[sort_order])
        ):
            stem = f"{self._layout.table()}/{shard}"
            if (keys := self._array(f"{stem}.keys")) is not None:
                indices = find_sorted_indices(keys, hashes[sort_order[shard_slice]])
                values = self._array(f"{stem}.values")
                result[sort_order[shard_slice][indices >= 0]] = values[
                    indices[indices >= 0]
                ]
        return result[:, 0].astype(np.uint32), result[:, 1]

    def interpolate(
        self,
        ngrams: np.ndarray,
        lower_order_probs: np.ndarray,
        weight_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Return each n-gram's probability, interpolated with ``lower_order_probs``.

        ``weight_fn`` maps rows of count statistics to the n-gram's discounted probability and the
        backoff weight. For an unseen context, the lower-order probability is returned unchanged.
        """
        shards, query_keys = self._layout.gram_shards_and_keys(ngrams)
        sort_order = _argsort_by_shard(shards, query_keys, self._layout.gram_shard_bits)
        query_keys = query_keys[sort_order]
        probs = lower_order_probs[sort_order]
        for shard, shard_slice in iter_runs(shards[sort_order]):
            stem = f"{self._layout.table(len(ngrams))}/{shard}"
            if (starts := self._array(f"{stem}.starts")) is None:
                continue
            keys = PackedKeys(starts, self._array(f"{stem}.tails"))
            indices, diff_bits = keys.nearest(query_keys[shard_slice])
            codes = self._array(f"{stem}.codes")[indices]
            discounted_probs, backoff_weights = weight_fn(
                self._array(f"{stem}.tallies").take(codes, axis=0)
            )
            interpolated = (
                discounted_probs * (diff_bits == 0)
                + backoff_weights * probs[shard_slice]
            )
            np.copyto(
                probs[shard_slice],
                interpolated,
                where=diff_bits < 2**self._layout.id_bits,
            )
        result = np.empty_like(lower_order_probs)
        result[sort_order] = probs
        return result


def _argsort_by_shard(
    shards: np.ndarray, keys: np.ndarray, shard_bits: int
) -> np.ndarray:
    """Return indices that sort by shard, then by key prefix. Faster than an exact argsort."""
    index_bits = np.uint64(len(keys).bit_length())
    sort_keys = shards.astype(np.uint64) << np.uint64(63 - shard_bits)
    sort_keys |= keys >> np.uint64(shard_bits + 1)
    packed = np.sort(
        sort_keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & np.uint64(2 ** int(index_bits) - 1)).view(np.int64)


def pack_words(
    layout: ShardLayout, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Compress distinct words into one block per shard, storing each hash as two 32-bit halves."""
    sort_order = np.argsort(hashes)
    return _pack_blocks(
        layout.word_shards(hashes[sort_order]),
        _split_uint64(hashes[sort_order]),
        counts[sort_order],
    )


def pack_ngrams(
    layout: ShardLayout, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Sum the counts of identical n-grams and compress them into one block per shard."""
    shards, keys = layout.gram_shards_and_keys(ngrams)
    # Sort by the first word so that its column compresses to almost nothing.
    sort_prefix = ngrams[0].astype(np.uint64) << np.uint64(64 - layout.id_bits)
    sort_order = _argsort_by_shard(
        shards,
        sort_prefix | splitmix64(keys) >> np.uint64(layout.id_bits),
        layout.gram_shard_bits,
    )
    starts = np.flatnonzero(
        is_run_start(keys[sort_order]) | is_run_start(shards[sort_order])
    )
    counts = np.add.reduceat(counts[sort_order], starts)
    sort_order = sort_order[starts]
    return _pack_blocks(shards[sort_order], ngrams.take(sort_order, axis=1), counts)


def _pack_blocks(
    shards: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Return (shard, entries, block) rows. Blocks are byte-shuffled to improve compression."""
    columns = np.concatenate([columns, _split_uint64(counts)]).astype("<u4", order="C")
    byte_planes = columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    rows = [
        (
            shard,
            run.stop - run.start,
            pa.compress(byte_planes[..., run].tobytes(), "zstd", True),
        )
        for shard, run in iter_runs(shards)
    ]
    return pa.record_batch(list(zip(*rows)), names=["shard", "entries", "block"])


def unpack_block(
    block: bytes, n_entries: int, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a `pack_words` or `pack_ngrams` block into ``n_columns`` columns and the counts."""
    byte_planes = np.frombuffer(
        pa.decompress(block, (n_columns + 2) * 4 * n_entries, "zstd"), np.uint8
    )
    columns = (
        byte_planes.reshape(n_columns + 2, 4, n_entries)
        .transpose(0, 2, 1)
        .copy()
        .view("<u4")[..., 0]
    )
    return columns[:n_columns], from_halves(columns[n_columns:]).view(np.int64)


def _split_uint64(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view("<u4").reshape(-1, 2).T


def from_halves(halves: np.ndarray) -> np.ndarray:
    """Combine a row of low and a row of high 32-bit halves into 64-bit values."""
    return halves[1].astype(np.uint64) << np.uint64(32) | halves[0]
