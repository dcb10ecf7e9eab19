import random
from itertools import combinations

import duckdb
import pytest

from cashloom.llm import corpus, near_duplicates, queries
from cashloom.llm.minhash import SimilarityConfig
from cashloom.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from cashloom.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    plain_words,
    generate_words,
    add_conflicting_columns,
)
from tests.support.tables import rows


def reference_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(plain_words, texts)
    ]
    groups = list(range(len(texts)))
    for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            low, high = sorted([groups[m], groups[n]])
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def make_borderline_corpus() -> list[str | None]:
    rng, word_lists = random.Random(7), []
    for cluster in range(12):
        for _ in range(80 if cluster == 0 else 8):
            words = generate_words(cluster, 120)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(0, 120, 9)] = f"edit{rng.randrange(3)}"
            word_lists.append(words)
    word_lists += [
        generate_words(20, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    word_lists += [
        generate_words(21, 70) + generate_words(100 + n, rng.randrange(2, 40))
        for n in range(60)
    ]
    # One pair shares 17 of 20 shingles (exactly the threshold); the other shares only 16.
    word_lists += [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("xxyy", (24, 21, 24, 20))
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " ",
        "A b",
        "a\nB ",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, set_option, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 7)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_ENTRIES", 0)
        set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = make_borderline_corpus()
    actual = rows(
        find_duplicate_groups(make_documents_df(spark, texts), SimilarityConfig(85))
    )
    assert actual == reference_near_duplicates(texts, 85)


def test_tensoring_needs_fewer_minhashes_than_hash_tables():
    config = SimilarityConfig(85)
    assert (config.halves**2, config.minhashes) == (256, 96)


def test_deduplication_keeps_one_row_per_group(spark):
    long_doc_words = generate_words(8, 100_000)
    input_rows = [
        (None, "same"),
        (5, "same"),
        (5, "same"),
        (6, "Same"),
        (None, "alone"),
        (7, None),
    ]
    input_rows += [
        (8, ""),
        (9, " ".join(long_doc_words)),
        (9, " ".join(long_doc_words[1:])),
        (9, "another text"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, input_rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        5,
        7,
        8,
        9,
        9,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    connection = duckdb.connect(config={"threads": 2})
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = sorted(connection.execute(NEAR_DUPLICATE_GROUPS).fetchall())
    assert rows(queries.near_duplicate_groups(spark, str(folder))) == expected
