"""The insults and the credential in these tests are synthetic."""

import pytest

import corpus_pipeline
from cashloom.llm.words import slices
from cashloom.session import as_scratch_table
from tests.llm.support import generate_words, add_conflicting_columns
from tests.support.tables import make_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def generate_text(seed: int, length: int = 40) -> str:
    return " ".join(generate_words(seed, length))


def write_corpus(spark, folder, docs, labels, benchmark_items) -> str:
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the Arrow batch size so a value set by a stage does not leak between tests."""
    yield
    spark.conf.unset(BATCH_BYTES_OPTION)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labelled = {
        n: generate_text(n) + " you fool" * (n % 4 == 0) for n in range(100, 200)
    }
    special_cases = {
        1: f"{generate_text(1)} you fool",
        2: generate_text(2, 50_000),
        3: f"{generate_text(2, 50_000)} and a little more",
        4: f"{generate_text(4)} {generate_text(0)}",
        5: f"{generate_text(5)} password = made-up-for-tests",
        6: None,
        7: "",
        None: generate_text(8),
    }
    texts = [*labelled.items(), *special_cases.items(), (5, special_cases[5])]
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled]
    return write_corpus(spark, tmp_path, docs, labels, [(0, generate_text(0))])


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    clean_ids = [doc_id for doc_id in range(100, 200) if doc_id % 4]
    expected_ids = {
        "toxicity": [None, 2, 3, 4, 5, 5, 6, 7],
        "near_duplicates": [None, 2, 4, 5, 6, 7],
        "decontamination": [None, 2, 5, 6, 7],
        "secret_scan": [None, 2, 5, 6, 7],
    }
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = as_scratch_table(stage(spark, docs, corpus))
        assert docs.dtypes == input_df.dtypes
        assert [doc_id for (doc_id,) in rows(docs, "doc_id")] == expected_ids[
            name
        ] + clean_ids

    redacted = f"{generate_text(5)} [SECRET]"
    assert rows(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    tokens = {row.doc_id: row for row in tokenize(spark, docs, corpus).collect()}
    assert len(tokens) == docs.count()
    assert tokens[5].decoded.endswith("[</w> secret</w> ]</w>")
    assert (tokens[6].token_ids, tokens[7].n_tokens) == ([], 0)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "left"),
    [("toxicity", 400), ("near_duplicates", 1), ("decontamination", 400), ("bpe", 400)],
)
def test_large_partition_is_split_into_small_arrow_batches(
    spark, corpus, monkeypatch, name, left
):
    def slice_with_size_check(batches, *args):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from slices([batch], *args)

    monkeypatch.setattr(f"cashloom.llm.{name}.slices", slice_with_size_check)
    docs = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", f"'{generate_text(9, 3000)}' AS text"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, as_scratch_table(docs), corpus).count() == left


def test_text_exceeding_batch_size_is_not_truncated(spark):
    docs = spark.range(0, 3, 1, 1).selectExpr(
        "id AS doc_id", "repeat('the ', 400000 * id) AS text"
    )
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert rows(tokens, "doc_id", "n_tokens") == [(0, 0), (1, 400_000), (2, 800_000)]


@pytest.mark.parametrize("chosen", [None, "8388608"])
def test_run_preserves_batch_size_config(spark, tmp_path, chosen):
    if chosen:
        spark.conf.set(BATCH_BYTES_OPTION, chosen)
    corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert spark.conf.get(BATCH_BYTES_OPTION, None) == chosen
