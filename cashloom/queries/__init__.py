"""Every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is an export of the billing tables or a store, and is never modified. Queries that
run a job do so as a dry run: the real job runs against an isolated store in the shared scratch
directory, and the result is read back from there.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cashloom.queries import (
    analysis,
    card_requests,
    card_responses,
    learning,
    loading,
    night,
    shop_cash,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    shop_cash,
    card_requests,
    card_responses,
    night,
    analysis,
    streams,
    learning,
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
