"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from unittest.mock import patch

import pytest

from cashloom.llm import personal_data, queries
from cashloom.llm.personal_data import BASE_KINDS, RedactionPolicy, sanitise
from cashloom.operators import joins
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import rows


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(c) for c in reversed(value) if c.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(get_reversed_digits(value))
        )
        return 14 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        ".",
        "1.",
        "0.",
        "255.",
        "256",
        "4242",
        "0000",
        "4242 ",
        "-",
    ]
    fragments += [" ", "+1", "(", "_", "😀", "00000000000", "\n"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    actual = rows(sanitise(make_documents_df(spark, texts)), "doc_id", "spans")
    actual_base_spans = [
        [span[:3] for span in spans if span.kind in BASE_KINDS] for _, spans in actual
    ]
    assert actual_base_spans == list(map(base_spans, texts))
    assert {span[0] for spans in actual_base_spans for span in spans} == set(BASE_KINDS)


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [
        f"Note {n}: the Oboist of Tarn, born 1987, is ann@example.org."
        for n in "abcdefgh"
    ]
    notes = enumerate("abcdefgh" * 25)
    clean_texts = [
        f"Note {note}: the cellist of {n} is born 198{n % 7}." for n, note in notes
    ]
    docs = make_documents_df(
        spark, [*pii_texts, "A view of Tarn.", "Zither: bo@example.org", *clean_texts]
    )
    hypernyms = {"oboist": ["reed player", "musician"], "cellist": ["musician"]}

    texts = dict(
        rows(sanitise(docs, RedactionPolicy(broader=hypernyms)), "doc_id", "text")
    )
    assert texts[0] == "Note a: the musician of [REMOVED], born 198x, is [EMAIL]."
    assert (texts[8], texts[9]) == ("A view of Tarn.", "[REMOVED]: [EMAIL]")
    assert list(texts.values())[10:] == clean_texts

    strict_policy = RedactionPolicy(everywhere=True, protected=["a view"])
    texts = dict(rows(sanitise(docs, strict_policy), "doc_id", "text"))
    assert texts[0] == "Note a: the [REMOVED] of [REMOVED], born 198x, is [EMAIL]."
    assert texts[8] == "[PROTECTED] of [REMOVED]."
    assert list(texts.values())[10:] == clean_texts


@pytest.mark.parametrize("copies", [1, 300])
def test_scores_entity_found_in_only_one_distinct_text(spark, copies):
    clean_texts = [
        f"Write to {n} of the lane, born 198{n % 7}, at home." for n in range(20)
    ]
    text = "Write to Quillon of the lane,\nborn 1987, at q@example.org, Tarn."
    masked = "Write to [REMOVED] of the lane,\nborn 198x, at [EMAIL], [REMOVED]."
    docs = make_documents_df(spark, [text] * copies + clean_texts * copies)
    assert set(rows(sanitise(docs).select("text").distinct())) == set(
        zip([masked, *clean_texts])
    )


def test_distant_term_requires_repeated_cooccurrence_with_entity(spark):
    gap = "and so " * (RedactionPolicy().near_words // 2 - 1) + "on"
    single_mention = f"Quillon Gorse Heath {gap} quillon@example.org {gap} Moor Fen"
    repeated_mentions = [f"Tarn {gap} {gap} bo@example.org{end}" for end in ".!"]
    actual = rows(
        sanitise(
            make_documents_df(spark, [single_mention, *repeated_mentions, *[gap] * 50])
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        f"[REMOVED] Gorse [REMOVED] {gap} [EMAIL] {gap} [REMOVED] Fen",
        *(f"[REMOVED] {gap} {gap} [EMAIL]{end}" for end in ".!"),
        *[gap] * 50,
    ]


@pytest.mark.parametrize("unsalted", [1, 100])
def test_retokenizes_only_when_term_is_missing_from_some_texts(
    spark, monkeypatch, unsalted
):
    monkeypatch.setattr(joins, "MAX_UNSALTED_PARTNERS", unsalted)
    same_term_cases = {
        "Quillon at q@example.org": "[REMOVED] at [EMAIL]",
        "Gorse at g@example.org.": "[REMOVED] at [EMAIL].",
        "Gorse at g@example.org!": "[REMOVED] at [EMAIL]!",
    }
    # The second text has the term "tarn10", but not "tarn".
    missing_term_cases = {
        "Tarn at 10.0.0.1": "[REMOVED] at [IP]",
        "at Tarn10.0.0.1": "at Tarn[IP]",
    }
    masked = same_term_cases | missing_term_cases | {None: ""}
    input_rows = [(None, text) for text in masked] * 2 + [(1, "at home")] * 50
    with patch.object(
        personal_data, "_meetings", wraps=personal_data._meetings
    ) as cooccurrence_spy:
        actual = rows(sanitise(make_documents_df(spark, input_rows)), "text")
    assert actual == sorted((masked.get(text, text),) for _, text in input_rows)
    assert rows(cooccurrence_spy.call_args.args[0], "text") == sorted(
        zip(missing_term_cases)
    )


def test_handles_edge_case_rows(spark):
    long_runs = (
        f"{'7' * 100_000} x {'a' * 100_000}@ a@{'b.' * 20_000}c {'1.1.1.1, ' * 3000}"
    )
    input_rows = [(None, None), (1, ""), *[(2, "Rare word a@b.cd")] * 3, (3, long_runs)]
    assert rows(
        sanitise(add_conflicting_columns(make_documents_df(spark, input_rows))),
        "doc_id",
        "text",
    ) == [
        (None, ""),
        (1, ""),
        *[(2, "[REMOVED] [REMOVED] [EMAIL]")] * 3,
        (3, f"[REMOVED] [REMOVED] [REMOVED]@ [EMAIL] {'[IP], ' * 3000}"),
    ]
    assert sanitise(make_documents_df(spark, [])).isEmpty()


def test_query_reports_base_spans_without_python_udfs(spark, sample_data):
    folder = sample_data / "sf0.01"
    result = queries.personal_data_findings(spark, str(folder))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts = read_column_by_id(folder, "documents", "text")
    actual = result.collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = [
            "{}:{}:{}".format(*span) for span in base_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in BASE_KINDS) == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
        assert expected_spans or not row.spans
