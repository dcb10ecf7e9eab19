"""Track files and requests that failed without aborting their job.

``failed_items`` has one row for each ``report``, ``response`` or ``request`` that ever failed, with
the run that last attempted it. Its ``error`` is null once a later run has resolved it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from cashloom.sources.snapshot import Snapshot

REPORT = "report"
RESPONSE = "response"
REQUEST = "request"


def get_open_failures(snapshot: Snapshot, *kinds: str) -> DataFrame:
    """Return the failed items of the given kinds that are awaiting a retry."""
    return snapshot["failed_items"].filter(
        col("kind").isin(*kinds) & isnotnull("error")
    )


def exclude_failed_files(
    file_log: DataFrame, snapshot: Snapshot, kind: str
) -> DataFrame:
    """Return the log rows whose ``path`` has no open failure and so needs no retry."""
    if snapshot.files_of("failed_items").is_blank:
        return file_log
    return file_log.join(
        get_open_failures(snapshot, kind).selectExpr("item AS path"),
        "path",
        "left_anti",
    )


def build_failure_updates(
    snapshot: Snapshot, kind: str, attempts: DataFrame, any_failed: bool
) -> dict[str, DataFrame]:
    """Build ``failed_items`` upserts from (item, error) ``attempts``; a null error is a success."""
    if not any_failed and snapshot.files_of("failed_items").is_blank:
        return {}
    resolved = attempts.filter("error IS NULL").join(
        get_open_failures(snapshot, kind), "item", "left_semi"
    )
    updates = attempts.filter("error IS NOT NULL").unionByName(resolved)
    return {"failed_items": updates.withColumn("kind", lit(kind))}
