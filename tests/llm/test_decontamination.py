import random

import numpy as np
import pyarrow as pa

from cashloom.llm import decontamination, queries
from cashloom.llm.cgk import iter_candidate_batches, iter_walk_positions
from cashloom.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    find_best_window,
    drop_contaminated,
    find_leaks,
)
from cashloom.llm.words import tokenize_normalised, splitmix64
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_column_by_id,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support.tables import make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_best_window(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def test_bit_vector_edit_distance_matches_dynamic_programming():
    rng = random.Random(8)
    for _ in range(300):
        pattern, text = (rng.choices(range(4), k=rng.randrange(1, 90)) for _ in "pt")
        assert find_best_window(pattern, text) == reference_best_window(pattern, text)


def test_merged_cgk_walks_match_independent_walks():
    word_hashes, walk_ids = splitmix64(np.arange(300, dtype=np.uint64) % 17), np.arange(
        100
    )
    expected_paths = [
        [
            pos[0]
            for pos, _ in iter_walk_positions(word_hashes, np.array([start]), 1, 150)
        ]
        for start in walk_ids
    ]
    for step, (positions, id_mapping) in enumerate(
        iter_walk_positions(word_hashes, walk_ids, 1, 150)
    ):
        walk_ids = walk_ids if id_mapping is None else id_mapping[walk_ids]
        assert positions[walk_ids].tolist() == [path[step] for path in expected_paths]
    assert len(positions) < 30


def test_meets_target_recall_without_false_positives(spark):
    rng = random.Random(9)
    items = [generate_words(n, rng.randrange(10, 70)) for n in range(60)]
    texts = []
    for n in range(600):
        mutated_item = list(items[n % 60])
        for _ in range(len(mutated_item) // (5 if n < 480 else 3)):
            pos = rng.randrange(len(mutated_item))
            edit_type = rng.randrange(3)
            mutated_item[pos : pos + (edit_type > 0)] = generate_words(
                rng.randrange(10**6), int(edit_type < 2)
            )
        texts.append(
            generate_words(1000 + n, n % 30)
            + mutated_item
            + generate_words(2000 + n, n % 7)
        )

    docs_df = make_documents_df(spark, list(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    )
    actual = {row[:2]: row[2] for row in rows(leaks_df, "doc_id", "item_id", "edits")}
    edit_distances = {
        (n, n % 60): reference_best_window(items[n % 60], text)[0]
        for n, text in enumerate(texts)
    }
    expected = {
        pair: distance
        for pair, distance in edit_distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    assert 480 <= len(expected) < 600
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected)


def test_verifies_items_with_shared_prefix_in_bounded_batches(monkeypatch):
    prefix = generate_words(0, 20)
    items = [" ".join(prefix + generate_words(n, 20)) for n in range(1, 301)]
    index = ItemIndex.of(
        pa.table({"item_id": range(300), "text": items}), LeakSearchConfig()
    )
    tokens = tokenize_normalised(
        pa.array([" ".join(prefix * 100), f"{items[7]} and {items[299]}"])
    )

    collisions = [
        embedding.collisions(tokens.hashes()) for embedding in index.embeddings
    ]
    batch_sizes = [
        len(windows) for windows in iter_candidate_batches(collisions, 5_000)
    ]
    assert sum(batch_sizes) >= 300 * 100 and max(batch_sizes) < 10_000
    for batch_size in (1, 5_000, 10**9):
        monkeypatch.setattr(decontamination, "BATCH_WINDOWS", batch_size)
        assert sorted(index.leaks(tokens.hashes(), tokens.bounds)) == [
            (1, 7, 0, 40),
            (1, 299, 0, 81),
        ]


def test_short_items_require_exact_token_match(spark):
    items = [
        "Who wrote the Ballad of Tarn?",
        "Define entropy",
        "谁写了红楼梦",
        "Yes",
        "是的",
    ]
    items.append(" ".join(generate_words(1, 20)))
    texts = [
        "So, WHO wrote the ballad of Tarn",
        "Who wrote the Ballad of Fen?",
        "Yes, 是的: define",
    ]
    texts += ["entropy", f"{items[5]} define entropy", "问：谁写了红楼梦？"]
    docs_df = make_documents_df(spark, texts).coalesce(1)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    leaks = rows(find_leaks(docs_df, benchmark_df))
    assert leaks == [
        (0, 0, 6, 0, 7),
        (4, 1, 2, 0, 22),
        (4, 5, 20, 0, 20),
        (5, 2, 6, 0, 7),
    ]
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_short_items_match_brute_force():
    items = [" ".join(generate_words(n, 2 + n % 6, 6)) for n in range(90)]
    texts = [" ".join(generate_words(100 + n, n, 6)) for n in range(60)]
    index = ItemIndex.of(
        pa.table({"item_id": range(90), "text": items}), LeakSearchConfig()
    )
    tokens = tokenize_normalised(pa.array(texts))
    actual = sorted(leak[:2] for leak in index.leaks(tokens.hashes(), tokens.bounds))
    pairs = np.ndindex(len(texts), len(items))
    assert actual and actual == [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if f" {items[item_id]} " in f" {texts[doc_id]} "
    ]


def test_handles_edge_case_rows_and_sharded_benchmark_index(spark):
    question = "Which café is the oldest in all of the town?"
    chinese_question = "哪一家咖啡馆是全城最古老的"
    items = [
        (1, question),
        (None, chinese_question),
        (2, None),
        (3, ""),
        (4, "Yes"),
        (1, question),
    ]
    benchmark_df = add_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items))
    reformatted_question = "WHICH cafe\u0301—is\xa0the oldest, in all of “the” town"
    input_rows = [
        (None, None),
        (1, ""),
        (2, "Yes"),
        (2, "Yes"),
        (2, f"问：{chinese_question}？"),
    ]
    input_rows += [
        (3, question[:24]),
        (4, question[24:]),
        (5, f"{'so long ' * 200_000}{reformatted_question}"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, input_rows)).coalesce(1)

    leaks_df = find_leaks(docs_df, benchmark_df, LeakSearchConfig(index_bytes=80))
    assert rows(leaks_df) == [(2, None, 13, 0, 14), *[(5, 1, 10, 0, 400_010)] * 2]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(clean_df, "doc_id") == [(None,), (1,), (2,), (2,), (3,), (4,)]
    assert find_leaks(docs_df, make_df(spark, ITEMS_SCHEMA, [])).isEmpty()
    assert find_leaks(make_documents_df(spark, []), benchmark_df).isEmpty()
    assert find_leaks(make_documents_df(spark, [None]), benchmark_df).isEmpty()


def test_benchmark_leaks_query_finds_exact_matches_in_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts, items = (
        read_column_by_id(data_dir, table, "text")
        for table in ("documents", "benchmark")
    )
    expected = [
        (doc_id, item_id, 0)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    actual = rows(
        queries.benchmark_leaks(spark, str(data_dir)), "doc_id", "item_id", "edits"
    )
    assert expected and actual == sorted(expected)
