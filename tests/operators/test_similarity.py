from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from cashloom.operators import similarity
from cashloom.operators.similarity import (
    find_similar_sets,
    adjacent_transpositions,
    match_within_one_edit,
)
from tests.support.tables import make_df, rows


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_match_within_one_edit_agrees_with_brute_force(spark):
    texts = [
        "".join(chars) for size in (1, 2, 3) for chars in product("1Ж😀", repeat=size)
    ]
    distances = ((a, b, edit_distance(a, b)) for a, b in product(texts, texts[::2]))
    typed_df = make_df(spark, "typed string", zip([*texts, *texts, "", None]))
    known_df = make_df(spark, "known string", zip([*texts[::2], "", None]))
    assert rows(match_within_one_edit(typed_df, known_df)) == sorted(
        row for row in distances if row[2] <= 1
    )


def test_adjacent_transpositions(spark):
    codes_df = make_df(spark, "code string", zip(["", "1", "1123"]))
    transpositions = rows(codes_df.select("code", adjacent_transpositions("code")))
    assert transpositions == [("", []), ("1", []), ("1123", ["1213", "1132"])]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_find_similar_sets_agrees_with_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_COPIES_PER_BLOCK", 4)
    rng = Random(4)
    sets = [{0, *rng.sample(range(60), rng.randint(1, 40))} for _ in range(40)]
    sets += [set(range(200)), set(range(20, 230))]
    for _ in range(80):
        sets.append(rng.choice(sets) ^ set(rng.sample(range(90), rng.randint(0, 8))))
    sets += [sets[0]] * 15

    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) >= threshold * len(a | b)
    ]
    items = [(set_id, item) for set_id, members in enumerate(sets) for item in members]
    with_duplicates_df = make_df(spark, "id int, item int", items + items[::7])
    result_df = find_similar_sets(with_duplicates_df, threshold, min_size=5)
    assert rows(result_df) == expected


def test_find_similar_sets_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(make_df(spark, "id int, item int", []), Fraction(0))
