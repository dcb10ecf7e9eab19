"""Splitting landed files into lines and running ordered window passes over each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, posexplode_outer

from cashloom.functions.text import raw_lines
from cashloom.operators.running import WindowPass, running
from cashloom.operators.skew import SkewedGroups


def explode_file_lines(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode landed files into one row per line, with its ``line_no`` and ``raw`` content.

    With ``keep_empty``, an empty file produces one row in which both columns are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        files.select("*", explode(raw_lines("content")).alias("line_no", "raw"))
        .withColumn("line_no", col("first_line_no") + col("line_no"))
        .drop("size_bytes", "content")
    )


def sweep_file_lines(
    lines: DataFrame, files: DataFrame, *passes: WindowPass
) -> DataFrame:
    """Apply window passes to the ``lines`` of the landed ``files``, partitioned by path.

    Files that were read in chunks are treated as skewed, which avoids counting the lines first.
    """
    estimate = (
        files.filter("is_piece")
        .groupBy("is_piece", "path")
        .agg(F.max("first_line_no").alias("lines"))
        .groupBy("is_piece")
        .agg(F.sum("lines").alias("lines"))
        .first()
    )
    large_files = SkewedGroups(col("is_piece"), rows=estimate.lines if estimate else 0)
    return running(lines, ["path"], *passes, hot=large_files).drop(
        "is_piece", "first_line_no"
    )
