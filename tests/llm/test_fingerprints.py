import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from cashloom.llm.fingerprints import (
    fingerprint_to_hex,
    compute_fingerprints,
    estimate_similarity,
)
from tests.llm.support import make_documents_df, generate_words, add_conflicting_columns
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, rows


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(4)
    num_trials = 150
    num_samples = 16
    weight_pairs = [
        ([1], [3]),
        ([1, 1, 0], [0, 1, 1]),
        ([40, 1, 1, 1], [1, 1, 1, 1]),
        ([5, 9, 2], [6, 7, 2]),
        tuple([rng.choice([0, 1, 1, 2, 9]) for _ in range(200)] for _ in "ab"),
    ]
    texts = [
        " ".join(
            Counter(
                {f"t{trial}x{n}": count for n, count in enumerate(term_counts)}
            ).elements()
        )
        for pair in weight_pairs
        for trial in range(num_trials)
        for term_counts in pair
    ]
    fingerprints = [
        fingerprint
        for _, fingerprint in rows(
            compute_fingerprints(make_documents_df(spark, texts), samples=num_samples)
        )
    ]
    collision_counts = [
        sum(map(int.__eq__, a, b))
        for a, b in zip(fingerprints[::2], fingerprints[1::2])
    ]
    for n, (a, b) in enumerate(weight_pairs):
        jaccard = sum(map(min, a, b)) / sum(map(max, a, b))
        collision_rate = sum(
            collision_counts[n * num_trials : (n + 1) * num_trials]
        ) / (num_trials * num_samples)
        assert abs(collision_rate - jaccard) < 4 * math.sqrt(
            jaccard * (1 - jaccard) / (num_trials * num_samples)
        )


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    long_doc_words = generate_words(5, 100_000)
    input_rows = [
        (None, None),
        (1, ""),
        (2, " \n"),
        (3, "a b a"),
        (3, "a b a"),
        (4, "B\ta  A"),
    ]
    input_rows += [
        (5, " ".join(long_doc_words)),
        (6, " ".join(reversed(long_doc_words))),
    ]
    result_df = compute_fingerprints(
        add_conflicting_columns(make_documents_df(spark, input_rows)), samples=8
    )
    assert not re.search("Python|Pandas|EvalArrow", get_physical_plan(result_df))
    fingerprints = [
        fingerprint
        for _, fingerprint in rows(
            result_df.select("doc_id", fingerprint_to_hex(col("fingerprint")))
        )
    ]
    assert all(
        re.fullmatch("[0-9a-f]{64}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
    ]
    assert compute_fingerprints(make_documents_df(spark, []), samples=2).isEmpty()


def test_similarity_is_fraction_of_matching_samples(spark):
    pair_df = make_df(
        spark, "a array<int>, b array<int>", [([1, 2, 3, 4], [1, 3, 2, 5])]
    )
    assert rows(pair_df.select(estimate_similarity(col("a"), col("b")))) == [(0.25,)]
