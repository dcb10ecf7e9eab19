"""Word tokenization and hashing for Arrow text batches, run on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_ASCII_FOLDING = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text i consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row into chunks of about ``target_bytes`` of ``text`` to limit memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // target_bytes))
            + 1
        )
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts))


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Extract alphanumeric words in any script, normalising case and Unicode form."""
    data, offsets = strings_to_buffers(texts)
    raw = _split(
        strings_from_buffers(data.tobytes().translate(_ASCII_FOLDING), offsets)
    )
    # Run the expensive steps only on distinct non-ASCII tokens. Each may split into several words.
    is_non_ascii = pc.invert(pc.string_is_ascii(raw.distinct))
    non_ascii = pc.utf8_lower(
        pc.utf8_normalize(raw.distinct.filter(is_non_ascii), "NFKD")
    )
    non_ascii = pc.replace_substring_regex(non_ascii, r"[^\pL\pN\pM]+", " ")
    non_ascii = pc.replace_substring_regex(non_ascii, _UNSPACED_SCRIPTS, r" \1 ")
    parts = _split(pc.replace_with_mask(raw.distinct, is_non_ascii, non_ascii))
    return TokenizedTexts(
        parts.distinct, *expand_codes(raw.codes, raw.bounds, parts.codes, parts.bounds)
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and zero-based offsets of a string array."""
    _, offset_buffer, data = (strings := strings.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 ``data`` and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def expand_codes(
    codes: np.ndarray, offsets: np.ndarray, parts: np.ndarray, part_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each code c to ``parts[part_offsets[c]:part_offsets[c + 1]]`` and recompute offsets."""
    expanded = pa.LargeListArray.from_arrays(part_offsets, parts).take(codes)
    return expanded.values.to_numpy(), expanded.offsets.to_numpy()[offsets]


def _split(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    encoded = token_lists.values.filter(
        pa.array(is_word, pa.bool_())
    ).dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    word_offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)
