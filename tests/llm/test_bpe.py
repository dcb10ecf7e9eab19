import hashlib
import json
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cashloom.llm import bpe, queries
from cashloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.tables import make_df, rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts() -> list[str]:
    rng = random.Random(6)
    fragments = [
        *"aAsSΣςİIßẞǅ'’.!1٣½ \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u200b\u0301\u0345é中각😀"
    ]
    fragments += [
        "'ll",
        "'RE",
        " the",
        "ing",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</w>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    characters = [chr(n) for n in [*range(0x600), *range(0x600, 0x20000, 23)]]
    texts += [
        f"A{c}\u0301b{c} {c}" for c in characters if not "\ud800" <= c <= "\udfff"
    ]
    long_words = ["a" * 129, "a" * 5001, "ab" * 64, "!" * 3000]
    long_words.append("".join(rng.choices("aeinrst", k=9000)))
    return [*texts, *long_words, " ".join(texts) * 3]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    vocabulary = Vocabulary.load(name)
    texts = make_edge_case_texts()
    encoded_df = bpe.encode(make_documents_df(spark, texts), vocabulary)
    actual = rows(
        encoded_df.withColumn("decoded", bpe.decode(col("token_ids"), vocabulary))
    )
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    for text, (_, ids, decoded) in zip(texts, actual, strict=True):
        assert (
            ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text[:80])
        assert decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert name == WORDS or decoded == text


def test_splits_fragments_at_unmergeable_byte_pairs():
    content = np.frombuffer(b"the\x01\x02ing", np.uint8)
    starts = bpe.find_fragment_starts(
        content, np.array([0, 8]), Vocabulary.load(BYTES).joinable
    )
    assert np.flatnonzero(starts).tolist() == [0, 3, 4, 5]


def test_encode_handles_null_empty_and_duplicate_rows(spark):
    vocabulary = Vocabulary.load(WORDS)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, None), (1, ""), (2, " "), (3, "a"), (3, "a")])
    )
    expected = [(None, []), (1, []), (2, []), (3, [320]), (3, [320])]
    assert rows(bpe.encode(docs_df.repartition(5), vocabulary)) == expected
    assert rows(bpe.encode(docs_df.coalesce(1), vocabulary)) == expected
    assert bpe.encode(make_documents_df(spark, []), vocabulary).isEmpty()
    expected_packed = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in expected
    ]
    assert (
        rows(bpe.encode(docs_df.repartition(5), vocabulary, packed=True))
        == expected_packed
    )


def test_decode_tolerates_invalid_token_ids(spark):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 127, 65],)]
    )
    decoded_df = ids_df.select(bpe.decode(col("ids"), Vocabulary.load(BYTES)))
    assert rows(decoded_df) == [(None,), ("",), ("a\ufffdb",)]


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_tokenizer_file_with_unsupported_step(tmp_path, step):
    spec = json.loads(get_tokenizer_path(BYTES).read_text()) | {step: {"type": "Other"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="tokenizer"):
        Vocabulary.load("other.json", str(tmp_path))


def test_token_digests_query_hashes_ids_and_decoded_text(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORDS)))

    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output).hexdigest() for output in outputs),
        )

    texts = sorted(read_column_by_id(data_dir, "documents", "text").items())
    assert rows(queries.token_digests(spark, str(data_dir))) == [
        make_expected_row(*pair) for pair in texts
    ]
