"""Context managers for temporarily overriding configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from cashloom.operators import joins
from cashloom.operators.running import GROUP_LIMIT_OPTION
from cashloom.sources import store
from cashloom.sources.landing import CHUNK_BYTES_OPTION


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Set Spark session options and restore their previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    options = {
        GROUP_LIMIT_OPTION: 9,
        CHUNK_BYTES_OPTION: 150,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with (
        session_options(spark, options),
        patch.multiple(joins, MAX_BROADCAST_KEYS=0, MAX_UNSALTED_PARTNERS=2),
        patch.multiple(store, MAX_CHANGED_ROWS=0),
    ):
        yield
