"""Locality-sensitive hashing for edit distance, vectorized over all windows of a word sequence.

The Chakraborty, Goldenberg and Koucky (2016) embedding is a random walk over a sequence: each step
emits the current word and advances if a random bit for that step and word is set. Walks over two
similar sequences diverge at an edit and quickly realign, so a small edit distance maps to a small
Hamming distance. Each hash table then samples a few of the steps.

A walk starts at every word. Its early steps embed the short windows starting there and its later
steps the longer ones, so one walk covers items of all lengths. Walks that reach the same position
are merged, which reduces the work to roughly its square root.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cashloom.llm.words import is_run_start, splitmix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_STEPS = 8


def iter_walk_positions(
    words: np.ndarray, starts: np.ndarray, seed: int, num_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Yield the walk positions at each step, beginning at the ascending ``starts``.

    After walks are merged, the second value maps old walk ids to new ones; otherwise it is None.
    ``words`` must extend at least ``num_steps`` positions past the last start.
    """
    positions, id_map = starts, None
    for step in range(num_steps):
        yield positions, id_map
        if step % 64 == 0:
            random_bytes = splitmix64(words ^ np.uint64(seed << 32 | step)).view(
                np.uint8
            )
        if step % 8 == 0:
            advance_bits = random_bytes[step % 64 // 8 :: 8].copy()
        positions = positions + (advance_bits.take(positions) >> step % 8 & 1)
        id_map = None
        if step and step & (step + 1) == 0:
            is_first = is_run_start(positions)
            positions = positions.compress(is_first)
            id_map = np.cumsum(is_first) - 1


@dataclass(frozen=True)
class Collisions:
    """Hash collisions between ``items`` and windows, stored without materializing every pair.

    The word at ``offsets[i]`` in ``items[i]`` matched at ``hits[i]`` text positions, which are
    stored in ``places`` starting at index ``first[i]``.
    """

    items: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    hits: np.ndarray
    places: np.ndarray

    def rows(self, start: int, stop: int) -> np.ndarray:
        """Return (item, offset, position) rows for the items in the range ``[start, stop)``."""
        hit_counts = self.hits * ((start <= self.items) & (self.items < stop))
        positions = self.places[_concat_ranges(self.first, hit_counts)]
        return np.column_stack(
            [self.items.repeat(hit_counts), self.offsets.repeat(hit_counts), positions]
        )


def iter_candidate_batches(
    collisions: Sequence[Collisions], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of about ``batch_size`` (item, offset, position) rows, never splitting an item.

    Thousands of items may start with the same instruction, and a text may repeat it just as often.
    Only one batch of that cross product is held in memory at a time.
    """
    if collisions:
        items, hit_counts = np.hstack(
            [(group.items, group.hits) for group in collisions]
        )
        cumulative_hits = np.cumsum(np.bincount(items, hit_counts))
        splits = np.flatnonzero(np.diff(cumulative_hits // batch_size)) + 1
        for start, stop in pairwise([0, *splits, len(cumulative_hits)]):
            yield np.concatenate([group.rows(start, stop) for group in collisions])


@dataclass(frozen=True)
class Embedding:
    """A random CGK embedding and the hash tables that index a set of items.

    Table t samples the steps ``samples[t]``. The sorted ``keys`` of all tables map to ``items``
    and to the ``offsets`` of their last sampled words. ``prefixes`` is a bitmap over the leading
    hash bits of every key prefix (its first one, two or more samples).
    """

    seed: int
    samples: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(
        cls,
        words: np.ndarray,
        bounds: np.ndarray,
        seed: int,
        num_tables: int,
        key_width: int,
    ) -> "Embedding":
        """Index the items delimited by ``bounds``, with ``num_tables`` per doubling of length.

        An item is added only to tables whose ``key_width`` samples fall on distinct positions
        within it.
        """
        lengths = np.diff(bounds)
        rng = np.random.default_rng(seed)
        spans = [max(_MIN_STEPS, key_width, 2 * lengths.min())]
        while spans[-1] < 2 * lengths.max():
            spans.append(min(2 * spans[-1], 2 * lengths.max()))
        samples = np.sort(
            [
                rng.choice(span, key_width, False)
                for span in np.repeat(spans, num_tables)
            ]
        )

        padded = np.pad(words, (0, spans[-1]))
        offsets = np.empty((key_width, len(samples), len(lengths)), np.int32)
        walk_ids = np.arange(len(lengths))
        for step, (positions, id_map) in enumerate(
            iter_walk_positions(padded, bounds[:-1], seed, spans[-1])
        ):
            walk_ids = walk_ids if id_map is None else id_map[walk_ids]
            offsets[samples.T == step] = positions[walk_ids] - bounds[:-1]
        table_ids, item_ids = np.nonzero(
            (offsets[-1] < lengths) & np.diff(offsets, axis=0).all(axis=0)
        )

        prefixes = np.zeros(
            2 ** min(32 * key_width * len(item_ids) + 2, 2**21).bit_length(), bool
        )
        keys = table_ids.astype(np.uint64)
        for sample_offsets in offsets:
            keys = _extend_hashes(
                keys, padded[bounds[item_ids] + sample_offsets[table_ids, item_ids]]
            )
            prefixes[_leading_bits(keys, prefixes)] = True
        order = np.argsort(keys)
        table_ids = table_ids[order]
        item_ids = item_ids[order].astype(np.int32)
        return cls(
            seed,
            samples,
            keys[order],
            item_ids,
            offsets[-1][table_ids, item_ids],
            prefixes,
        )

    def collisions(self, words: np.ndarray) -> Collisions:
        """Find the windows of ``words`` that share a hash key with an indexed item.

        A window is pruned from a table as soon as its samples match no key prefix. This skips most
        of the hashing without introducing false negatives.
        """
        num_steps = self.samples.max() + 1
        tables_by_step = defaultdict(list)
        for (table, _), step in np.ndenumerate(self.samples):
            tables_by_step[step].append(table)
        padded, pending, completed = np.pad(words, (0, num_steps)), {}, []
        walks = iter_walk_positions(padded, np.arange(len(words)), self.seed, num_steps)
        for step, (positions, id_map) in enumerate(walks):
            if id_map is not None:
                pending = {
                    table: (id_map[walk_ids], keys)
                    for table, (walk_ids, keys) in pending.items()
                }
            current_words = None
            for table in tables_by_step[step]:
                if table in pending:
                    walk_ids, keys = pending.pop(table)
                    keys = _extend_hashes(keys, padded.take(positions.take(walk_ids)))
                else:
                    current_words = (
                        padded.take(positions)
                        if current_words is None
                        else current_words
                    )
                    walk_ids, keys = None, _extend_hashes(
                        np.uint64(table), current_words
                    )
                matches = np.flatnonzero(
                    self.prefixes.take(_leading_bits(keys, self.prefixes))
                )
                walk_ids, keys = (
                    matches if walk_ids is None else walk_ids.take(matches)
                ), keys.take(matches)
                if step < self.samples[table, -1]:
                    pending[table] = walk_ids, keys
                else:
                    completed.append((positions.take(walk_ids), keys))

        positions, keys = map(np.concatenate, zip(*completed))
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        entries = _concat_ranges(
            *_find_equal_ranges(self.keys, keys[is_run_start(keys)])
        )
        starts, hit_counts = _find_equal_ranges(keys, self.keys[entries])
        return Collisions(
            self.items[entries], self.offsets[entries], starts, hit_counts, positions
        )


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each target in a sorted array."""
    starts, ends = (
        np.searchsorted(sorted_values, targets, side) for side in ("left", "right")
    )
    return starts, ends - starts


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _extend_hashes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    extended = keys + words
    extended *= _HASH_MULTIPLIER
    return extended


def _leading_bits(keys: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(prefixes).bit_length())).view(np.int64)
