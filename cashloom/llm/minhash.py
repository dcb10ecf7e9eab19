"""Shingle sets and MinHash signatures for tensored LSH banding.

Standard banding needs independent minhashes for every hash table. Here each document gets a left
and a right collection of *half keys*, each built from a few minhashes, and every (left, right) pair
is the key for one table. As a result, m * m tables need only as many minhashes as m tables would.

Two compact summaries filter out most false positives without the full sets. The *sketch* keeps a
few bits of each minhash and separates dissimilar sets of any size. The *parity* is a bitmap in
which each shingle flips one bit. The Hamming distance between two parities is a lower bound on the
number of differing shingles. The bound is nearly tight for typical documents, so it rejects even
pairs that miss the threshold by a word or two.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cashloom.llm.words import is_run_start, tokenize_whitespace, splitmix64

# A sketch keeps four bits of each minhash, so a long holds sixteen.
_DIGITS_PER_LONG = 16
_LOW_BITS = np.uint64(0x1111111111111111)
_PARITY_LONGS = 16
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BLOCK_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    ``percent``: minimum Jaccard similarity of the shingle sets (``shingle_words`` words each).
    ``miss``: false negative rate of the hashing for a pair exactly at the threshold. Each of the
    two filters that count matching hashes adds the same rate. It is far lower for closer pairs.
    ``half_width``: minhashes per half key. Higher values reduce false positives but add tables.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-6
    half_width: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be over 0 and at most 100 percent")

    @property
    def halves(self) -> int:
        """The number of half keys per side. A pair is missed if all those on either side differ."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_width
        return math.ceil(math.log(self.miss / 2, mismatch_prob)) if mismatch_prob else 1

    @property
    def minhashes(self) -> int:
        return 2 * self.halves * self.half_width

    @property
    def sketch_longs(self) -> int:
        return math.ceil(self.minhashes / _DIGITS_PER_LONG)

    @property
    def summary_longs(self) -> int:
        return 1 + _PARITY_LONGS + self.sketch_longs

    @property
    def max_differences(self) -> int:
        """The maximum differing minhashes allowed, for a false negative rate below ``miss``."""
        return self._most_failures(self.minhashes, self.percent / 100)

    @property
    def min_equal_halves(self) -> int:
        """The minimum matching half keys required, for a false negative rate below ``miss``."""
        num_half_keys = 2 * self.halves
        return num_half_keys - self._most_failures(
            num_half_keys, (self.percent / 100) ** self.half_width
        )

    def _most_failures(self, trials: int, success_prob: float) -> int:
        pmf = (
            math.comb(trials, k)
            * (1 - success_prob) ** k
            * success_prob ** (trials - k)
            for k in range(trials)
        )
        return sum(cdf < 1 - self.miss for cdf in accumulate(pmf))


def build_shingle_sets(texts: pa.Array, size: int) -> pa.LargeListArray:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    tokens = tokenize_whitespace(texts)
    counts = np.minimum(tokens.counts, np.maximum(tokens.counts - size + 1, 1))
    # Zero padding between texts completes the single shingle of a short text.
    padded = np.zeros(len(tokens.codes) + size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(tokens.codes)) + size * tokens.owners()] = tokens.hashes()
    hashes = padded[:-size].copy()
    for shift in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift - size]
    hashes = splitmix64(hashes).view(np.int64)

    starts = tokens.bounds[:-1] + size * np.arange(len(texts))
    sorted_shingles = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    sets = [shingles[is_run_start(shingles)] for shingles in sorted_shingles]
    return pa.LargeListArray.from_arrays(
        np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
    )


def compute_signatures(
    texts: pa.Array, config: SimilarityConfig
) -> dict[str, pa.Array]:
    """Return each text's ``n_shingles``, shingle set ``digest``, ``halves`` and ``summary``.

    The left half keys come first. The summary concatenates the shingle count, parity and sketch.
    """
    sets = build_shingle_sets(texts, config.shingle_words)
    shingles = sets.values.to_numpy().view(np.uint64)
    bounds = sets.offsets.to_numpy()
    minhashes = splitmix64(_compute_minhashes(shingles, bounds, config.minhashes))

    half_keys = minhashes.reshape(len(texts), -1, config.half_width).sum(axis=2)
    padding = config.sketch_longs * _DIGITS_PER_LONG - config.minhashes
    nibbles = np.pad(minhashes & np.uint64(15), ((0, 0), (0, padding)))
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    sketch = (nibbles.reshape(len(texts), -1, _DIGITS_PER_LONG) << shifts).sum(axis=2)
    sizes = np.diff(bounds).astype(np.uint64)
    return {
        "n_shingles": pa.array(np.diff(bounds)),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)]
        ),
        "halves": _matrix_to_list_array(half_keys),
        "summary": _matrix_to_list_array(
            np.column_stack([sizes, _compute_parities(shingles, bounds), sketch])
        ),
    }


def passes_prefilter(
    a: np.ndarray, b: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Flag summary pairs that may be near-duplicates. Broadcasts over all but the last axis."""
    percent = config.percent
    a_size = a[..., 0]
    b_size = b[..., 0]
    diff_bits = a ^ b
    parity_distance = np.bitwise_count(diff_bits[..., 1 : 1 + _PARITY_LONGS]).sum(
        axis=-1, dtype=np.uint32
    )
    passes = (100 + percent) * parity_distance <= (100 - percent) * (a_size + b_size)
    passes &= 100 * np.minimum(a_size, b_size) >= percent * np.maximum(a_size, b_size)
    sketch_diff = diff_bits[passes][:, 1 + _PARITY_LONGS :]
    for shift in (1, 2):
        sketch_diff |= sketch_diff >> np.uint64(shift)
    passes[passes] = (
        np.bitwise_count(sketch_diff & _LOW_BITS).sum(axis=1) <= config.max_differences
    )
    return passes


def iter_candidate_pairs(
    a: np.ndarray, b: np.ndarray, config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs into two summary arrays that satisfy `passes_prefilter`."""
    batch_rows = max(_PAIR_BATCH_SIZE // len(b), 1)
    for offset in range(0, len(a), batch_rows):
        indices = np.argwhere(
            passes_prefilter(a[offset : offset + batch_rows, None], b, config)
        )
        if len(indices):
            yield (indices + (offset, 0)).T


def _compute_parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    parities = np.zeros((len(bounds) - 1) * _PARITY_LONGS, np.uint64)
    row_offsets = np.repeat(np.arange(0, len(parities), _PARITY_LONGS), np.diff(bounds))
    long_indices = (shingles >> np.uint64(6)).view(np.int64) % _PARITY_LONGS
    np.bitwise_xor.at(
        parities, row_offsets + long_indices, np.uint64(1) << (shingles & np.uint64(63))
    )
    return parities.reshape(-1, _PARITY_LONGS)


def _compute_minhashes(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of minhashes per set. Shingles are hashes, so odd factors permute them well."""
    factors = splitmix64(np.arange(num_hashes, dtype=np.uint64)) | np.uint64(1)
    minhashes = np.full((len(bounds) - 1, num_hashes), np.iinfo(np.uint64).max)
    for block, set_indices, starts in _iter_blocks(shingles, bounds):
        block_minima = np.array(
            [np.minimum.reduceat(block * factor, starts) for factor in factors]
        )
        minhashes[set_indices] = np.minimum(minhashes[set_indices], block_minima.T)
    return minhashes


def _iter_blocks(
    values: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks that fit in the CPU cache, with the indices and start offsets of their sets."""
    set_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for offset in range(0, len(values), _BLOCK_SIZE):
        starts = np.flatnonzero(
            is_run_start(set_indices[offset : offset + _BLOCK_SIZE])
        )
        yield values[offset : offset + _BLOCK_SIZE], set_indices[
            offset + starts
        ], starts


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    bounds = np.arange(0, matrix.size + 1, matrix.shape[1])
    return pa.ListArray.from_arrays(bounds, matrix.ravel().view(np.int64))
