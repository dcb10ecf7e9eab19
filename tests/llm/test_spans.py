import re

from pyspark.sql.functions import col

from cashloom.llm.spans import blank_spans, find_spans, replace_spans
from tests.llm.support import make_documents_df
from tests.support.tables import make_df


def test_spans_match_python_regex_code_point_offsets(spark):
    texts = [
        "",
        "none",
        "1",
        "😀12é345 6",
        *(" é7😀89" * n for n in (31, 32, 33, 64, 5000)),
    ]
    actual = (
        make_documents_df(spark, texts)
        .select("text", find_spans(col("text"), "[0-9]+"))
        .collect()
    )
    for text, spans in actual:
        assert list(map(tuple, spans)) == [
            (*m.span(), m[0]) for m in re.finditer("[0-9]+", text)
        ]


def test_overlapping_spans_are_merged_on_replacement(spark):
    spans = [(1, 6, "A"), (2, 3, "B"), (5, 7, "C"), (7, 8, "D"), (10, 11, "E")]
    schema = "text string, spans array<struct<start: int, end: int, label: string>>"
    df = make_df(
        spark, schema, [("😀1234567\ufeff9x", spans), ("same", []), (None, None)]
    )
    text, spans = col("text"), col("spans")
    result = df.select(
        replace_spans(text, spans, lambda span: span["label"]), blank_spans(text, spans)
    )
    assert list(map(tuple, result.collect())) == [
        ("😀AD\ufeff9E", "😀       \ufeff9 "),
        ("same", "same"),
        (None, None),
    ]
