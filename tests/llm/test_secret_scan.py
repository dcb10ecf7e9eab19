"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from cashloom.llm import queries
from cashloom.llm.secret_scan import BASE_RULES, BlobLedger
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    read_column_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, rows

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX_DIGITS = "0123456789abcdef"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_base_rules_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "01234567", "abcdef", "passwd='"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += ["token: secret: abcdefghijklmn", "f" * 300_000, f"{HEX_DIGITS} " * 3000]
    findings_df = BlobLedger(spark, str(tmp_path), BASE_RULES).findings(
        make_documents_df(spark, texts)
    )
    assert [list(map(tuple, spans)) for _, spans in rows(findings_df)] == list(
        map(base_spans, texts)
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(rules, *versions):
        ledger = BlobLedger(spark, str(tmp_path), rules)
        history_df = make_df(spark, "path string, commit int, text string", versions)
        findings = rows(ledger.findings(history_df, ["path", "commit"]))
        rule_counts = sorted(len(entry.rules) for entry in ledger.entries().collect())
        return [
            (path, commit, len(spans)) for path, commit, spans in findings
        ], rule_counts

    initial_versions = [
        ("a", 1, HEX_DIGITS),
        ("a", 2, "removed"),
        ("copy", 2, HEX_DIGITS),
    ]
    assert scan(BASE_RULES, *initial_versions) == (
        [("a", 1, 1), ("a", 2, 0), ("copy", 2, 1)],
        [3, 3],
    )
    new_versions = [("a", 3, HEX_DIGITS), ("b", 3, HEX_DIGITS * 2)]
    assert scan(BASE_RULES, *new_versions) == ([("a", 3, 1), ("b", 3, 1)], [3, 3, 3])
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=20)]
    assert scan(stricter_rules, *new_versions) == (
        [("a", 3, 0), ("b", 3, 1)],
        [1, 1, 3, 3, 3],
    )


def test_redaction_preserves_all_rows_and_columns(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    filler = "x" * 36
    secrets_text = f"{private_key} ghp_{filler} xoxb-{filler} Bearer {filler} eyJ{filler}.eyJ{filler}.{filler}"
    input_rows = [
        (None, f'é token = "{HEX_DIGITS}"'),
        (1, None),
        (2, ""),
        (3, secrets_text),
    ]
    input_rows += [(4, "db://me:made-up@host")] * 2
    redacted_df = ledger.redact(
        add_conflicting_columns(make_documents_df(spark, input_rows))
    )
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row[2:] for row in rows(redacted_df)} == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    assert rows(redacted_df, "doc_id", "text") == [
        (None, 'é [SECRET]"'),
        (1, None),
        (2, ""),
        (3, " ".join(["[SECRET]"] * 5)),
        *[(4, "db://[SECRET]@host")] * 2,
    ]


def test_empty_input_returns_no_findings(spark, ledger):
    assert ledger.findings(make_documents_df(spark, [])).isEmpty()


def test_query_reports_base_spans_without_python_udfs(spark, sample_data):
    folder = sample_data / "sf0.01"
    result = queries.secret_findings(spark, str(folder))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts = read_column_by_id(folder, "documents", "text")
    actual = result.collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = ",".join(
            "{}:{}:{}".format(*span) for span in base_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            expected_spans.count("assign"),
            expected_spans.count("hex"),
        )
