"""Helpers for reading and filtering documents while avoiding shuffles of their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
    zeroifnull,
)

from cashloom.session import (
    as_scratch_table,
    materialize_with_metrics,
    apply_runtime_defaults,
)

# Broadcast threshold, measured in short, fixed-width entries.
MAX_BROADCAST_ENTRIES = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def clean_text_column() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` column cleaned by `clean_text_column`."""
    return docs.select("doc_id", clean_text_column().alias("text"))


def id_field_ddl(rows: DataFrame, name: str = "doc_id") -> str:
    """Return the DDL for an id column, so that an output schema can preserve its type."""
    return f"{name} {rows.select(name).schema[0].dataType.simpleString()}"


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    The key distinguishes documents with null or duplicate ids. Only duplicate rows share a key.
    """
    return struct("doc_id", xxhash64(clean_text_column()).alias("text_hash"))


def materialize_for_join(
    rows: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize ``rows`` for a join with the corpus, with a broadcast hint if small enough.

    Broadcasting avoids shuffling the corpus. Above the threshold, the join shuffles both sides.
    """
    entry_count = (
        count("*") if entries_per_row is None else zeroifnull(F.sum(entries_per_row))
    )
    df, metrics = materialize_with_metrics(rows, as_scratch_table, entries=entry_count)
    return broadcast(df) if metrics["entries"] <= MAX_BROADCAST_ENTRIES else df


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``docs`` with ``keys``, matching `row_key` to its ``row_key`` column."""
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    return keyed_docs.join(keys, "row_key", how).select("row.*")
