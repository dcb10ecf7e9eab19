"""Deterministic id generation in place of database sequences. Retries produce the same ids."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from cashloom.operators.joins import Batch
from cashloom.session import materialize

_SERIAL_BUCKETS = 16_384
_LOG = logging.getLogger(__name__)


def max_id_subquery(table: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum of ``id_col``, or 0 if the table is empty."""
    return table.select(zeroifnull(F.max(id_col))).scalar()


def check_orphan_lines(
    headers: DataFrame, lines: DataFrame, skip_ids: bool = False
) -> tuple[DataFrame, bool]:
    """Return the materialized new headers and whether their ids collide with stored ``lines``.

    Parquet has no foreign keys, so orphan lines can share a ``file_id`` with a new header.
    Collisions are logged. With ``skip_ids``, the new ids are then shifted past the highest in
    ``lines``. Otherwise the new lines must be upserted to replace orphans with the same key.
    """
    batch = Batch.of(headers, "file_id")
    file_id = col("file_id")
    orphan_count = lines.filter(file_id.between(batch.lowest, batch.highest)).count()
    if orphan_count:
        _LOG.warning(
            "%d lines without a header have ids %d to %d",
            orphan_count,
            batch.lowest,
            batch.highest,
        )
    if not (orphan_count and skip_ids):
        return batch.rows, orphan_count > 0
    shifted_id = file_id - batch.lowest + 1 + max_id_subquery(lines, "file_id")
    return materialize(batch.rows.withColumn("file_id", shifted_id)), False


def serial_number(key_cols: Sequence[str]) -> Column:
    """Return a unique positive number for each row. ``key_cols`` must form a unique key.

    Rows are hashed into buckets with interleaved sequences, which leaves gaps but avoids a global
    sort. The numbers depend only on the set of keys, not on how the rows are partitioned.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_SERIAL_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
    )
    return row_number * _SERIAL_BUCKETS - bucket
