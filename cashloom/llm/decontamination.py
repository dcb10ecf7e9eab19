"""Detect benchmark contamination in documents, including edited copies of benchmark items.

Texts are compared as word sequences, ignoring case, punctuation and spacing. A document *leaks* an
item if the edit distance from the item to some window of the document is within a given fraction
of the item's length. Candidate windows are generated by hashing CGK embeddings (see
`cashloom.llm.cgk`) and verified with the exact edit distance. The index is sent to the tasks, so
the corpus is scanned without a shuffle. Short items are matched exactly in the same scan.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from cashloom.llm.cgk import Collisions, Embedding, iter_candidate_batches
from cashloom.llm.corpus import (
    id_field_ddl,
    filter_by_row_keys,
    row_key,
    materialize_for_join,
    select_texts,
    clean_text_column,
)
from cashloom.llm.words import (
    TokenizedTexts,
    tokenize_normalised,
    is_run_start,
    find_sorted_indices,
    splitmix64,
    slices,
)

_RECALL_TRIALS = 1_000
_MAX_EMBEDDINGS = 200
_SLICE_BYTES = 2**20
# Approximate number of candidate windows verified per batch. Does not affect results.
BATCH_WINDOWS = 2**18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and index settings for leak detection.

    ``max_edit_share``: maximum word insertions, deletions and substitutions per word of the item.
    ``recall``: target recall on trial copies of the items, each with the maximum allowed edits.
    Embeddings are added until it is met. Recall is higher for closer copies and 1 for exact ones.
    ``min_words``: shorter items must match exactly, since one edit makes them a different phrase.
    Trivial items, such as "Yes", are not evidence of contamination and never match.
    ``tables``, ``width``: hash tables per embedding and item size, and samples per table. Wider
    tables produce fewer false positives, which helps with many thousands of items.
    ``index_bytes``: amount of benchmark text indexed and sent to tasks at once. Larger benchmarks
    are split into partitions of about this size, each requiring one pass over the corpus.
    """

    max_edit_share: float = 0.2
    recall: float = 0.95
    min_words: int = 8
    tables: int = 8
    width: int = 3
    index_bytes: int = 2**23


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return (doc_id, item_id, item_words, edits, end_word) for each item found in a document.

    ``benchmark`` has columns (item_id, text). ``edits`` is the exact edit distance of the best
    window found, and ``end_word`` is its end offset in words; ties go to the earliest window. Rows
    of both inputs are processed independently, so ids may be null and duplicate rows produce
    duplicate results.
    """
    items = benchmark.select("item_id", clean_text_column().alias("text"))
    total_bytes = items.select(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_partitions = math.ceil(total_bytes / config.index_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
    leaks = (
        _scan_for_leaks(select_texts(docs), items.filter(partition_id == i), config)
        for i in range(num_partitions)
    )
    return reduce(DataFrame.unionByName, leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that leak a benchmark item. Each row is checked by its text, regardless of id."""
    leaks = find_leaks(
        docs.select(row_key().alias("doc_id"), "text"), benchmark, config
    )
    return filter_by_row_keys(
        docs,
        materialize_for_join(leaks.selectExpr("doc_id AS row_key").distinct()),
        "anti",
    )


def _scan_for_leaks(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    index = ItemIndex.of(items.toArrow().sort_by("text"), config)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            tokens = tokenize_normalised(batch["text"])
            matches = np.array(
                list(index.leaks(tokens.hashes(), tokens.bounds)), np.int32
            )
            doc_indices, item_indices, edits, ends = matches.reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "item_id": index.ids.take(item_indices),
                    "item_words": np.diff(index.bounds)[item_indices].astype(np.int32),
                    "edits": edits,
                    "end_word": ends,
                }
            )

    id_fields = f"{id_field_ddl(texts)}, {id_field_ddl(items, 'item_id')}"
    return texts.mapInArrow(
        scan_partition, f"{id_fields}, item_words int, edits int, end_word int"
    )


@dataclass(frozen=True)
class Phrases:
    """Exact-match index of ``items``, whose sorted ``keys`` hash each item's full word sequence.

    ``prefixes`` holds the sorted prefix hashes for each prefix length in words.
    """

    keys: np.ndarray
    items: np.ndarray
    prefixes: Sequence[np.ndarray]

    @classmethod
    def of(cls, words: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> "Phrases":
        """Build an index of the selected ``items``, whose words are delimited by ``bounds``."""
        lengths = np.diff(bounds)[items]
        keys = np.zeros(len(items), np.uint64)
        prefixes = []
        for offset in range(lengths.max()):
            is_active = lengths > offset
            keys[is_active] = splitmix64(
                keys[is_active] + words[bounds[items[is_active]] + offset]
            )
            prefixes.append(np.unique(keys[is_active]))
        order = np.argsort(keys)
        return cls(keys[order], items[order], prefixes)

    def collisions(self, words: np.ndarray) -> Collisions:
        """Return the windows of ``words`` whose hash matches an item's key."""
        padded = np.pad(words, (0, len(self.prefixes)))
        prefix_matches = []
        positions, keys = np.arange(len(words)), np.zeros(len(words), np.uint64)
        for offset, prefixes in enumerate(self.prefixes):
            keys = splitmix64(keys + padded[positions + offset])
            is_match = find_sorted_indices(prefixes, keys) >= 0
            positions, keys = positions[is_match], keys[is_match]
            prefix_matches.append((positions, keys))

        positions, keys = map(np.concatenate, zip(*prefix_matches))
        order = np.argsort(keys)
        starts, ends = (
            np.searchsorted(keys[order], self.keys, side) for side in ("left", "right")
        )
        return Collisions(
            self.items,
            np.zeros_like(self.items),
            starts,
            ends - starts,
            positions[order],
        )


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark index: word hashes split by ``bounds``, ``allowed`` edits per item, hash tables."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    allowed: np.ndarray
    embeddings: Sequence[Embedding]
    phrases: Phrases | None

    @classmethod
    def of(cls, items: pa.Table, config: LeakSearchConfig) -> "ItemIndex":
        """Index (item_id, text) rows with enough embeddings to reach the target recall."""
        input_tokens = tokenize_normalised(items["text"].combine_chunks())
        is_long = input_tokens.counts >= max(config.min_words, config.width)
        long_indices = np.flatnonzero(is_long)
        short_indices = np.flatnonzero(~is_long & ~_is_trivial(input_tokens))
        items = items.take(np.concatenate([long_indices, short_indices]))
        num_long = len(long_indices)
        tokens = tokenize_normalised(items["text"].combine_chunks())
        words, bounds = tokens.hashes(), tokens.bounds
        max_edits = (tokens.counts * config.max_edit_share + 1e-9).astype(int)
        max_edits[num_long:] = 0
        embedding_inputs = (
            words[: bounds[num_long]],
            bounds[: num_long + 1],
            max_edits[:num_long],
        )
        embeddings = (
            list(_generate_embeddings(*embedding_inputs, config)) if num_long else []
        )
        phrases = (
            Phrases.of(words, bounds, np.arange(num_long, len(items)))
            if len(short_indices)
            else None
        )
        return cls(
            items["item_id"].combine_chunks(),
            words,
            bounds,
            max_edits,
            embeddings,
            phrases,
        )

    def leaks(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, item, edits, end) per leak in the documents delimited by ``bounds``."""
        best_matches = {}
        for doc, item, start, end in self._regions(words, bounds):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            region = words[start:end].tolist()
            # Lower bound: each item word missing from the region costs at least one edit.
            if len(set(pattern).difference(region)) <= self.allowed[item]:
                edits, end_offset = find_best_window(pattern, region)
                if edits <= self.allowed[item]:
                    match = (edits, start + end_offset - bounds[doc])
                    best_matches[doc, item] = min(
                        match, best_matches.get((doc, item), match)
                    )
        return (pair + match for pair, match in best_matches.items())

    def _regions(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield (document, item, start, end) regions that cover all candidate windows."""
        collisions = [embedding.collisions(words) for embedding in self.embeddings]
        if self.phrases is not None:
            collisions.append(self.phrases.collisions(words))
        for windows in iter_candidate_batches(collisions, BATCH_WINDOWS):
            yield from self._joined(windows, bounds)

    def _joined(self, windows: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Pad each window for the allowed edits and merge overlapping windows of the same item."""
        items, offsets, positions = windows.T
        docs = np.searchsorted(bounds, positions, "right") - 1
        padding = 2 * self.allowed[items]
        starts = np.maximum(positions - offsets - padding, bounds[docs])
        ends = np.minimum(
            positions - offsets + np.diff(self.bounds)[items] + padding,
            bounds[docs + 1],
        )

        regions = np.column_stack([docs, items, starts, ends])[
            np.lexsort((ends, starts, items))
        ]
        is_first = is_run_start(regions[:, 1])
        is_first[1:] |= regions[1:, 2] >= regions[:-1, 3]
        regions[is_first, 3] = regions[np.roll(is_first, -1), 3]
        return regions[is_first].tolist()


def _is_trivial(items: TokenizedTexts) -> np.ndarray:
    """Flag items with at most one word or three characters (about a word in unspaced scripts)."""
    word_lengths = pc.utf8_length(items.distinct).to_numpy()[items.codes]
    return (items.counts <= 1) | (
        np.bincount(items.owners(), word_lengths, len(items.counts)) <= 3
    )


def _generate_embeddings(
    words: np.ndarray,
    bounds: np.ndarray,
    max_edits: np.ndarray,
    config: LeakSearchConfig,
) -> Iterator[Embedding]:
    """Yield embeddings until every item has a key and edited copies reach the target recall."""
    rng = np.random.default_rng(0)
    spans = list(pairwise(bounds))
    source_items = rng.integers(len(max_edits), size=_RECALL_TRIALS)
    copies = [
        _apply_random_edits(words[slice(*spans[item])], max_edits[item], rng)
        for item in source_items
    ]
    trial_words = np.concatenate(copies)
    trial_ids = np.repeat(np.arange(_RECALL_TRIALS), list(map(len, copies)))
    # Add two standard errors so that sampling noise does not stop the loop early.
    target_recall = config.recall + 2 * math.sqrt(
        config.recall * (1 - config.recall) / _RECALL_TRIALS
    )

    is_found = np.zeros(_RECALL_TRIALS, bool)
    has_key = np.zeros(len(max_edits), bool)
    for seed in range(_MAX_EMBEDDINGS):
        embedding = Embedding.of(words, bounds, seed, config.tables, config.width)
        yield embedding
        for windows in iter_candidate_batches(
            [embedding.collisions(trial_words)], BATCH_WINDOWS
        ):
            items, _, positions = windows.T
            is_found[
                trial_ids[positions][items == source_items[trial_ids[positions]]]
            ] = True
        has_key[embedding.items] = True
        if has_key.all() and is_found.mean() >= min(target_recall, 1):
            return
    raise ValueError(
        "the recall is out of reach: allow fewer edits or use more, narrower tables"
    )


def _apply_random_edits(
    item: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random insertions, deletions and substitutions, plus a random prefix."""
    words = item.tolist()
    for edit_type in rng.integers(3, size=edits):
        position = rng.integers(len(words))
        words[position : position + (edit_type > 0)] = (
            [int(rng.integers(2**63))] if edit_type < 2 else []
        )
    return np.array([*rng.integers(2**63, size=8).tolist(), *words], np.uint64)


def find_best_window(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return (edit distance, end offset) for the window of ``text`` closest to ``pattern``.

    Ties go to the earliest end offset. Uses the bit-vector algorithm of Myers (1999): ``v_pos``
    and ``v_neg`` encode the vertical deltas in one column of the dynamic programming table.
    """
    word_masks = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0) | v_neg
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
