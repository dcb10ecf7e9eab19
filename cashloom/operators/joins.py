"""Join helpers for skewed keys and for matching small nightly batches against large tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from cashloom.operators.skew import find_skewed_groups
from cashloom.session import materialize_with_metrics, get_shuffle_partitions

# Maximum batch size, in rows, for which the join keys are broadcast.
MAX_BROADCAST_KEYS = 1_000_000

# In a many-to-many join, keys with more right-side rows than this are salted.
MAX_UNSALTED_PARTNERS = 1_000


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``table``, so that neither side is broadcast via the driver.

    Spark bases broadcast decisions on compressed size and ignores exploded rows, so a few columns
    of an ever-growing table can be estimated as small yet take a gigabyte of memory.
    """
    return table.hint("merge")


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table``. Null keys never match.

    Equivalent to ``rows.join(table, on, how)``. Adaptive query execution (AQE) can split a skewed
    partition only if both sides were shuffled for the join itself, and a table just grouped by
    the key is not reshuffled. Null-safe equality changes the join key expressions, which forces
    that shuffle and enables the split. It adds no cost when the table is small enough to broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting any skewed keys.

    Such keys have small input but large output, so AQE does not detect the skew. Their rows in
    ``right`` are spread across salt values, and the matching ``rows`` are replicated for each salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skewed_groups = find_skewed_groups(right, keys, MAX_UNSALTED_PARTNERS)
    if not skewed_groups.rows:
        return skew_aware_join(rows, right, keys, "inner")
    partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = when(skewed_groups.contain_row, partitions).otherwise(1)
    salted = right.withColumn("_salt", pmod(F.hash(*right.columns), num_salts))
    replicated = rows.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    salted, replicated = (
        df.repartition(partitions, *keys, "_salt") for df in (salted, replicated)
    )
    return replicated.join(salted, [*keys, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class Batch:
    """The materialized rows of one run, with the count and range of a key column.

    A nightly run touches a small fraction of the stored history. A batch filters a history table
    down to the relevant keys without shuffling the whole table.
    """

    rows: DataFrame
    key: str
    count: int
    lowest: Any
    highest: Any

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Batch":
        """Materialize ``rows`` and collect the count, min and max of ``key`` in the same pass."""
        rows, metrics = materialize_with_metrics(
            rows, count=F.count(key), lowest=F.min(key), highest=F.max(key)
        )
        return cls(rows, key, **metrics)

    def part_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key occurs in the batch.

        The key range filter is pushed down to the Parquet scan. The keys are broadcast for batches
        of up to ``MAX_BROADCAST_KEYS`` rows; larger batches use a shuffle join.
        """
        keys = self.rows.select(self.key)
        keys = broadcast(keys) if self.count <= MAX_BROADCAST_KEYS else keys.distinct()
        in_range = table.filter(col(self.key).between(self.lowest, self.highest))
        return skew_aware_join(in_range, keys, self.key, "left_semi")
