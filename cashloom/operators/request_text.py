"""Render debit requests in the bank's text format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    expr,
    format_string,
    inline,
    lower,
    struct,
)

from cashloom.functions.columns import is_flagged
from cashloom.operators.debits import compute_control_totals
from cashloom.operators.joins import Batch, skew_aware_join
from cashloom.operators.running import with_row_number

# Record formats of a request file, and the date format of a charge.
HEADER_FORMAT = "%s:%s;"
CHARGE_FORMAT = "%s:%s:%s:%s;"
FOOTER_FORMAT = "%s:%s:control_group;"
DATE_FORMAT = "ddMMyyyy"

_CHARGE_COLUMNS = ("file_id", "line_num", "cardnum", "amount", "entdate")


def filter_open_requests(request_files: DataFrame) -> DataFrame:
    """Return the requests not yet closed by a response."""
    return request_files.filter(~is_flagged("processed"))


def with_paths(requests: DataFrame, card_config: DataFrame) -> DataFrame:
    """Add the output file ``path``, dropping requests whose payment method has no directory."""
    output_dirs = card_config.filter("fbpath IS NOT NULL").select("pm_id", "fbpath")
    return requests.join(output_dirs, "pm_id").withColumn(
        "path", expr("fbpath || '/' || fbname")
    )


def render_stored_requests(requests: DataFrame, request_lines: DataFrame) -> DataFrame:
    """Apply `render_requests` to stored requests from `with_paths`, allowing line number gaps.

    The count and total are recomputed from the lines, so each file is internally consistent.
    Requests without lines produce no output.
    """
    request_batch = Batch.of(requests.select("file_id", "fbname", "path"), "file_id")
    lines = Batch.of(
        request_batch.part_of(request_lines).select(*_CHARGE_COLUMNS), "file_id"
    )
    with_totals = request_batch.rows.join(
        compute_control_totals(lines.rows, "file_id"), "file_id"
    )
    numbered = with_row_number(
        lines.rows, ["file_id"], ["line_num"], "place", at_most=lines.count
    )
    return render_requests(with_totals, numbered, "place")


def render_requests(
    requests: DataFrame, lines: DataFrame, position_column: str = "line_num"
) -> DataFrame:
    """Render requests that have paths and control totals as (file_id, line_no, path, line) rows.

    ``position_column`` must number the ``lines`` of each request from 1, without gaps.
    """
    output_files = requests.withColumn("name", lower("fbname"))
    charge_date = date_format("entdate", DATE_FORMAT)
    body = skew_aware_join(
        lines, output_files.select("file_id", "path"), "file_id", "inner"
    ).select(
        "file_id",
        (col(position_column) + 1).alias("line_no"),
        "path",
        format_string(
            CHARGE_FORMAT, "line_num", "cardnum", "amount", charge_date
        ).alias("line"),
    )
    header = struct(
        expr("1L AS line_no"),
        format_string(HEADER_FORMAT, "name", "fbcount").alias("line"),
    )
    footer = struct(
        expr("fbcount + 2 AS line_no"),
        format_string(FOOTER_FORMAT, "name", "fbamount").alias("line"),
    )
    control_records = output_files.select(
        "file_id", "path", inline(array(header, footer))
    )
    return body.unionByName(control_records)


def keep_latest_request_per_path(lines: DataFrame) -> DataFrame:
    """Deduplicate requests by path, keeping the lines of the request with the highest id."""
    latest_requests = (
        lines.filter("line_no = 1")
        .groupBy("path")
        .agg(F.max("file_id").alias("file_id"))
    )
    return skew_aware_join(
        lines, latest_requests.select("file_id"), "file_id", "left_semi"
    )
