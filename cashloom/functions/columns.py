"""Column helpers for flags, code lookups, dates and timestamps."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    create_map,
    date_format,
    datediff,
    lit,
    try_element_at,
)

from cashloom.codes import FLAG

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_flagged(flag: ColumnLike) -> Column:
    """Check whether a flag is set. The check is null-safe, so its negation matches null flags."""
    return column(flag).eqNullSafe(FLAG)


def map_values(key: ColumnLike, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    literals = [lit(element) for pair in mapping.items() for element in pair]
    return try_element_at(create_map(*literals), key)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of any time zone setting."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def age_in_days(start_date: ColumnLike, as_of: date) -> Column:
    """Return the number of calendar days from ``start_date`` to ``as_of``."""
    return datediff(lit(as_of), column(start_date).cast("date"))


def format_month(date_col: ColumnLike) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(column(date_col).cast("date"), "yyyy-MM")
