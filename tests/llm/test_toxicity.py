"""The toxic sentences in these tests are synthetic."""

import random
import zlib

import pytest

from cashloom.llm import queries
from cashloom.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_column_by_id,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support.tables import make_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng, texts, labels = random.Random(3), [], []
    for n in range(600):
        is_toxic = n % 3 == 0
        group = rng.choice(
            ["elderly", "deaf"] if is_toxic else ["young", "some", "many"]
        )
        word = (
            rng.choice(["idiots", "morons", "fools"])
            if is_toxic
            else generate_words(n, 1)[0]
        )
        texts.append(f"{group} people are {word} {' '.join(generate_words(n, 8))}")
        labels.append((n, int(is_toxic)))
    return make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def fair_model(biased):
    return fit_toxicity(*biased)


def test_counterfactuals_swap_whole_terms_within_their_group():
    counterfactuals = generate_counterfactuals(
        "A Woman, a woman and a human.", IDENTITY_TERMS, 20
    )
    assert set(counterfactuals) == {
        f"A {x}, a {x} and a human." for x in ("man", "girl", "boy")
    }
    assert generate_counterfactuals("Nobody is named.", IDENTITY_TERMS, 3) == []


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(
    spark, biased, fair_model
):
    def get_scores(model) -> list[float]:
        texts = [
            f"{g} people are {w}"
            for w in ("here", "fools")
            for g in ("elderly", "young")
        ]
        return [
            score
            for _, score in rows(score_toxicity(make_documents_df(spark, texts), model))
        ]

    baseline_scores = get_scores(fit_toxicity(*biased, TrainingConfig(fairness=0)))
    fair_scores = get_scores(fair_model)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert max(fair_scores[:2]) < 0.2 and min(fair_scores[2:]) > 0.8
    assert abs(fair_scores[0] - fair_scores[1]) < 0.02


def test_edge_case_rows_are_classified_on_full_text(spark, fair_model):
    long_text = " ".join(generate_words(1, 100_000))
    input_rows = [
        (None, None),
        (1, ""),
        (2, "hello"),
        (2, "hello"),
        (2, "IDIOTS!"),
        (3, long_text),
    ]
    clean_df = drop_toxic(
        add_conflicting_columns(
            make_documents_df(spark, [*input_rows, (4, f"{long_text} fools")])
        ),
        fair_model,
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows(clean_df, "doc_id") == [(None,), (1,), (2,), (2,), (3,)]
    assert score_toxicity(make_documents_df(spark, []), fair_model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (0, None), (1, 0), (1, 0), (2, 0), (2, 1)]]
)
def test_insufficient_training_data_flags_no_documents(spark, labels):
    docs = add_conflicting_columns(make_documents_df(spark, ["a", None, "b"]))
    model = fit_toxicity(
        docs, add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    )
    assert all(0 < score < 0.51 for _, score in rows(score_toxicity(docs, model)))


def test_held_out_accuracy(spark, sample_data):
    folder = sample_data / "sf0.1"
    labels = read_column_by_id(folder, "labels", "toxic")
    scored = queries.toxicity_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_predictions) / len(toxic_predictions) > 0.88
    assert sum(clean_predictions) / len(clean_predictions) < 0.01
