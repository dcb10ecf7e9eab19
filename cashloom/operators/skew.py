"""Detect skewed groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

# Only this many of the largest groups are treated as skewed. Any other group holds under 1/10,000
# of the rows and is still fully processed as a regular group.
_MAX_SKEWED_GROUPS = 10_000


@dataclass(frozen=True)
class SkewedGroups:
    """A predicate matching rows in skewed groups, and those groups' total number of ``rows``."""

    contain_row: Column
    rows: int


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> SkewedGroups:
    """Eagerly count rows per group and return the groups with more than ``max_rows`` rows.

    Groups are identified by a hash of their keys. A group whose hash collides with a skewed
    group's is also treated as skewed, which does not affect results.
    """
    hash_sql = f"xxhash64({', '.join(['0', *keys])})"
    group_counts = df.groupBy(expr(hash_sql)).count().filter(col("count") > max_rows)
    counts_by_hash = dict(group_counts.orderBy(desc("count")).take(_MAX_SKEWED_GROUPS))
    is_skewed = (
        f"{hash_sql} IN ({', '.join(map(str, counts_by_hash))})"
        if counts_by_hash
        else "false"
    )
    return SkewedGroups(expr(is_skewed), sum(counts_by_hash.values()))
