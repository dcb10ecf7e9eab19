import numpy as np
import pytest

from cashloom.llm.ngram_tables import PackedKeys
from cashloom.llm.words import splitmix64

UNIFORM_HASHES = splitmix64(np.arange(1_000, dtype=np.uint64))
CLUSTERED_HASHES = UNIFORM_HASHES[0] + 3 * np.arange(700, dtype=np.uint64)
BOUNDARY_HASHES = np.array([0, 2**48 - 1, 2**48, 2**64 - 1], np.uint64)


@pytest.mark.parametrize(
    "parts",
    [
        [UNIFORM_HASHES[:1]],
        [BOUNDARY_HASHES],
        [CLUSTERED_HASHES],
        [UNIFORM_HASHES, CLUSTERED_HASHES],
    ],
)
def test_packed_keys_longest_prefix_lookup_matches_full_scan(parts):
    keys = np.unique(np.concatenate(parts))
    lookup_keys = np.concatenate(
        [
            UNIFORM_HASHES,
            CLUSTERED_HASHES,
            BOUNDARY_HASHES,
            keys + 1,
            keys - 1,
            keys ^ 2**40,
        ]
    )
    offsets, suffixes = PackedKeys.pack(keys)
    assert suffixes.nbytes == 6 * len(keys) + 2

    for key, index, xor_distance in zip(
        lookup_keys, *PackedKeys(offsets, suffixes).nearest(lookup_keys)
    ):
        min_distance_bits = int((keys ^ key).min()).bit_length()
        if min_distance_bits > 48:
            assert xor_distance == 2**64 - 1
        else:
            assert xor_distance == keys[index] ^ key
            assert int(xor_distance).bit_length() == min_distance_bits
