"""Helpers for inspecting Spark physical plans."""

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

# Jobs write their tables from multiple threads, which share stdout.
_EXPLAIN_LOCK = Lock()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect()``, this is the executed plan."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_parquet_scans(folder: str, plans: Iterable[str]) -> int:
    """Count the Parquet scans in ``plans`` whose location contains ``folder``."""
    locations = re.findall(
        r"\) Scan parquet.*\n(?:.+\n)*?Location: (.*)", "".join(plans)
    )
    return sum(folder in location for location in locations)


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written inside the block."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df: DataFrame):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    checkpoint = with_plan_capture(df_class.checkpoint)
    write = property(with_plan_capture(df_class.write.fget))
    with patch.multiple(df_class, checkpoint=checkpoint, write=write):
        yield plans
