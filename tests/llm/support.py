"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row row_key spans blob content score node words count host thread hashes a.b".split()


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, pairs)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(seed: int, length: int, vocab_size: int = 3000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + "".join("ghijklmnop"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def plain_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def read_column_by_id(data_dir: Path, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(data_dir / f"{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
