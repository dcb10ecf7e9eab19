"""Fragment-based byte-pair encoding (BPE) and decoding.

Two adjacent bytes can be merged only if they are also adjacent in some vocabulary token. Any other
pair forces a token boundary. Text is split at these boundaries into fragments, which are merged
independently and concatenated. This produces the same ids as merging the unsplit text, but breaks
long sequences into short fragments and allows merges to be vectorized across a batch.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cashloom.llm.corpus import id_field_ddl, select_texts
from cashloom.llm.vocabulary import Vocabulary
from cashloom.llm.words import (
    strings_to_buffers,
    expand_codes,
    is_run_start,
    slices,
    strings_from_buffers,
)

# Batch slice size. Words are deduplicated within a slice, so each is encoded only once.
_SLICE_BYTES = 2**22
# Fragments up to this length use the vectorized path, which takes one iteration per merge.
_SHORT_FRAGMENT_LENGTH = 128
_TOMBSTONE = -1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_decoded: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return (doc_id, token_ids) for every row, including rows with null or duplicate ids.

    Null or empty text yields no tokens. Special tokens are never added, but any that appear in the
    text are mapped to their ids. No shuffle is required. ``with_decoded`` adds a ``decoded`` column
    equivalent to calling `decode`, without a second Python worker per task. ``packed`` returns the
    ids as little-endian uint32 bytes instead of an array, ready to write to a training shard.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        decoder = _make_decoder(vocabulary)
        for batch in slices(batches, _SLICE_BYTES):
            ids = encoder(batch["text"])
            extra_cols = {"decoded": decoder(ids)} if with_decoded else {}
            token_ids = _pack_token_ids(ids) if packed else ids
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **extra_cols}
            )

    schema = f"{id_field_ddl(docs)}, token_ids {'binary' if packed else 'array<int>'}"
    if with_decoded:
        schema += ", decoded string"
    return select_texts(docs).mapInArrow(encode_batches, schema)


def _pack_token_ids(batch: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in batch], pa.binary()
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array returns null. Null and unknown ids are skipped, and invalid UTF-8 bytes become
    replacement characters.
    """
    return arrow_udf(_make_decoder(vocabulary), "string")(token_ids)


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    pieces = pa.array(vocabulary.pieces)
    separator = vocabulary.separator

    def decode_ids(ids: pa.Array) -> str:
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces)))
        tokens = pieces.take(ids.filter(is_known))
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(tokens)], tokens), separator
        )
        return joined[0].as_py().decode(errors="replace")

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (decode_ids(ids.values) if ids.is_valid else None for ids in batch),
            "string",
        )

    return decode_batch


def find_fragment_starts(
    content: np.ndarray, bounds: np.ndarray, joinable: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that directly follow a word boundary or forced token boundary."""
    is_start = np.ones(len(content), bool)
    is_start[1:] = ~joinable[content[:-1], content[1:]]
    is_start[bounds[:-1]] = True
    return is_start


class _Encoder:
    """Encodes texts by splitting them into chunks, words and fragments, then reassembling ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = vocabulary.word_splitter()
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pa.array(self._pair(left, right))
        self._rank_of = {
            pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))
        }
        self._never = len(self._merged)

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, text_bounds = _split_into_chunks(texts)
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        chunk_words = pa.array(
            map(self._split, unique_chunks),
            pa.list_(pa.string()),
            size=len(unique_chunks),
        )
        words = chunk_words.values.dictionary_encode()
        word_ids = self._encode_words(words.dictionary)
        chunk_ids = expand_codes(
            words.indices.to_numpy(), chunk_words.offsets.to_numpy(), *word_ids
        )
        ids, bounds = expand_codes(chunks.indices.to_numpy(), text_bounds, *chunk_ids)
        return pa.ListArray.from_arrays(bounds, ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, bounds = strings_to_buffers(words)
        inner_ids, final_ids = self._vocabulary.byte_ids
        symbols = inner_ids[content]
        symbols[bounds[1:] - 1] = final_ids[content[bounds[1:] - 1]]

        starts = np.flatnonzero(
            find_fragment_starts(content, bounds, self._vocabulary.joinable)
        )
        lengths = np.diff(starts, append=len(content))
        for start, length in zip(
            *(arr[lengths > _SHORT_FRAGMENT_LENGTH] for arr in (starts, lengths))
        ):
            symbols[start : start + length] = self._merge_long(
                symbols[start : start + length]
            )
        is_short = np.repeat(lengths <= _SHORT_FRAGMENT_LENGTH, lengths)
        fragment_ids = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
        symbols[is_short] = self._merge_short(symbols[is_short], fragment_ids[is_short])

        for special_token, token_id in self._vocabulary.special_ids.items():
            if (word_idx := words.index(special_token).as_py()) >= 0:
                symbols[bounds[word_idx] : bounds[word_idx + 1]] = _TOMBSTONE
                symbols[bounds[word_idx]] = token_id
        token_positions = np.flatnonzero(symbols != _TOMBSTONE)
        return symbols[token_positions], np.searchsorted(token_positions, bounds)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._vocabulary.pieces) + right

    def _merge_short(self, symbols: np.ndarray, fragment_ids: np.ndarray) -> np.ndarray:
        """Apply each fragment's lowest-rank merge per iteration, choosing the leftmost on ties."""

        def lookup_ranks(left: np.ndarray) -> np.ndarray:
            right = (left + 1) % len(symbols)
            pair_ranks = pc.index_in(
                self._pair(symbols[left], symbols[right]), self._pairs
            )
            is_adjacent = (fragment_ids[left] == fragment_ids[right]) & (right > 0)
            return np.where(
                is_adjacent, pair_ranks.fill_null(self._never).to_numpy(), self._never
            )

        result, positions = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
        ranks = lookup_ranks(positions)
        while len(symbols):
            starts = np.flatnonzero(is_run_start(fragment_ids))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks < self._never
            idx = np.flatnonzero(is_active & (ranks == min_ranks))
            idx = idx[is_run_start(fragment_ids[idx])]
            symbols[idx] = result[positions[idx]] = self._merged[ranks[idx]]
            is_active[idx + 1], result[positions[idx + 1]], ranks[idx] = (
                False,
                _TOMBSTONE,
                _TOMBSTONE,
            )
            active_idx = np.flatnonzero(is_active)
            symbols, fragment_ids, positions, ranks = (
                arr.take(active_idx)
                for arr in (symbols, fragment_ids, positions, ranks)
            )
            merged_idx = np.flatnonzero(ranks == _TOMBSTONE)
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[stale_idx] = lookup_ranks(stale_idx)
        return result

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        """Apply the same merges to one fragment of any length, using a heap and a linked list."""
        symbols = [*fragment.tolist(), _TOMBSTONE]
        heap = []
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols)))

        def push_candidate(left: int, right: int) -> None:
            if (rank := self._rank_of.get((symbols[left], symbols[right]))) is not None:
                heapq.heappush(heap, (rank, left))

        for idx in range(len(fragment)):
            push_candidate(idx, idx + 1)
        while heap:
            rank, idx = heapq.heappop(heap)
            right = next_idx[idx]
            if self._rank_of.get((symbols[idx], symbols[right])) == rank:
                symbols[idx], symbols[right] = int(self._merged[rank]), _TOMBSTONE
                next_idx[idx], prev_idx[next_idx[right]] = next_idx[right], idx
                push_candidate(prev_idx[idx], idx)
                push_candidate(idx, next_idx[idx])
        return symbols[:-1]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at the start of whitespace runs, a boundary that no word spans.

    Return the dictionary-encoded chunks and the chunk bounds of each text.
    """
    content, bounds = strings_to_buffers(texts)
    splits = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    # All other whitespace is a control character or has the UTF-8 lead byte C2, E1, E2 or E3.
    prev1, prev2, prev3 = (content.take(splits - lag, mode="clip") for lag in (1, 2, 3))
    splits = splits[
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    chunk_bounds = np.sort(np.concatenate([splits, bounds]), kind="stable")
    return strings_from_buffers(
        content, chunk_bounds
    ).dictionary_encode(), np.searchsorted(chunk_bounds, bounds)
