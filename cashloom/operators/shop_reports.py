"""Parse landed shop reports into validated payment lines.

All layouts are handled in one pass over the files. Every check is scoped to one report, so a
single shuffle by path is enough.
"""

from collections.abc import Callable, Hashable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    rpad,
    rtrim,
    struct,
    substring,
    when,
)

from cashloom import codes
from cashloom.functions import text
from cashloom.functions.columns import timestamp_ntz_literal, map_values
from cashloom.functions.money import total
from cashloom.operators.identifiers import max_id_subquery
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.layouts import (
    LAYOUTS,
    DetailFormat,
    Layout,
    CharCheck,
    FieldSpan,
)
from cashloom.operators.lines import explode_file_lines, sweep_file_lines
from cashloom.operators.running import WindowPass, latest, with_row_number, previous
from cashloom.session import materialize_with_metrics
from cashloom.sources.landing import SHOP_AREA, filter_by_area

# Files left in the landing area by the shops' own tools; these are ignored.
DONE_SUFFIX = ".proc"
PIPE_NAME = "payments.fifo"

# Column widths of the staging tables.
MAX_FILE_NAME_LENGTH = 15
MAX_PHONE_LENGTH = 7
MAX_CUSTCODE_LENGTH = 24

ACCEPTED = "is_detail AND reason IS NULL"
REFUSED = "reason IS NOT NULL"
DISCARDED = "line_no IS NOT NULL AND NOT is_header AND NOT is_detail"


def route_files(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``source``, ``data_file``, ``action`` and ``gl_code`` to the files in the shop area.

    The directory determines the layout. ``action`` is ``load``, ``no_layout`` or ``ignore``.
    """
    source = text.null_if_empty(regexp_extract("path", rf"(?s)\A{SHOP_AREA}/(.*)/", 1))
    file_name = col("data_file")
    account = map_values(
        "source", {layout.source: layout.gl_code for layout in layouts}
    )
    is_ignored = file_name.endswith(DONE_SUFFIX) | (file_name == PIPE_NAME)
    action = (
        when(is_ignored, "ignore").when(account.isNull(), "no_layout").otherwise("load")
    )
    return (
        filter_by_area(files, SHOP_AREA)
        .withColumns({"source": source, "data_file": text.base_name("path")})
        .withColumns({"action": action, "gl_code": when(~is_ignored, account)})
    )


def classify_lines(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS, keep_empty: bool = False
) -> DataFrame:
    """Explode loadable reports into lines with ``is_header`` and ``is_detail``; both may be true."""
    reports = (
        route_files(files, layouts)
        .filter("action = 'load'")
        .drop("action", "data_file")
    )
    return explode_file_lines(reports, keep_empty).withColumns(
        {
            "is_header": _case_by_layout(
                layouts, attrgetter("header"), _matches_markers
            ),
            "is_detail": _case_by_layout(
                layouts, attrgetter("detail.marks"), _matches_markers
            ),
        }
    )


def parse_detail_fields(
    lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add the typed fields of detail lines. Empty or malformed fields become null."""
    fields = when(
        col("is_detail"),
        _case_by_layout(layouts, attrgetter("detail"), _extract_fields),
    )
    typed_columns = {
        "line_num": text.whole_number("fields.line_num"),
        "custcode": text.from_cp866(text.null_if_empty("fields.custcode")),
        "phone_number": text.from_cp866(text.null_if_empty("fields.phone_number")),
        "amount": text.masked_amount("fields.amount"),
    }
    return lines.withColumn("fields", fields).withColumns(typed_columns).drop("fields")


def checked_lines(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return all lines of loadable reports with their type, fields, header and rejection reason.

    ``header_line_no`` is the nearest header at or above the line. ``reason`` is the first staging
    table constraint that a detail line violates. Among otherwise valid details with the same
    header and line number, only the first is accepted. An empty report keeps one row with a null
    ``line_no`` so that it still appears in the load log.
    """
    lines = parse_detail_fields(
        classify_lines(files, layouts, keep_empty=True), layouts
    )
    validation_error = expr(
        f"""CASE WHEN NOT is_detail THEN NULL
                 WHEN header_line_no IS NULL THEN 'no_header'
                 WHEN line_num IS NULL THEN 'bad_line_num'
                 WHEN amount IS NULL THEN 'bad_amount'
                 WHEN length(phone_number) > {MAX_PHONE_LENGTH} THEN 'long_phone'
                 WHEN length(custcode) > {MAX_CUSTCODE_LENGTH} THEN 'long_custcode' END"""
    )
    dedup_key = when(
        col("is_detail") & validation_error.isNull(),
        struct("header_line_no", "line_num"),
    )
    header_line_no = when(col("is_header"), col("line_no"))
    header_pass = WindowPass(["line_no"], {"header_line_no": latest(header_line_no)})
    dedup_pass = WindowPass(
        ["header_line_no", "line_num", "line_no"], {"previous_key": previous(dedup_key)}
    )
    duplicate_error = when(dedup_key == col("previous_key"), "repeated_line")
    return (
        sweep_file_lines(lines, files, header_pass, dedup_pass)
        .withColumn("reason", coalesce(validation_error, duplicate_error))
        .drop("previous_key")
    )


def summarize_read_results(validated_lines: DataFrame) -> DataFrame:
    """Return each report's read ``error``, if any, and whether any part was read (``was_read``)."""
    return validated_lines.groupBy("path").agg(
        F.max("read_error").alias("error"),
        bool_or(isnull("read_error")).alias("was_read"),
    )


def reject_unreadable_reports(
    validated_lines: DataFrame, read_results: DataFrame
) -> DataFrame:
    """Reject reports with an error in `summarize_read_results`, keeping only their error rows.

    Fully unreadable reports have no other rows, so only partially read ones need the join.
    """
    partially_read = read_results.filter("error IS NOT NULL AND was_read").select(
        "path", "error"
    )
    if partially_read.isEmpty():
        return validated_lines
    flagged = skew_aware_join(validated_lines, partially_read, "path")
    return flagged.filter("error IS NULL OR read_error IS NOT NULL").drop("error")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines not loaded: rejected payments (``bad``) and other text (``discard``)."""
    return validated_lines.filter(f"({REFUSED}) OR ({DISCARDED})").select(
        "path",
        "line_no",
        expr("IF(is_detail, 'bad', 'discard') AS kind"),
        "reason",
        text.from_cp866("raw").alias("line"),
    )


def load_log(validated_lines: DataFrame) -> DataFrame:
    """Build one row per report with its line counts, accepted amount and load outcome."""
    counts = validated_lines.groupBy("path").agg(
        count("line_no").alias("lines_read"),
        count_if("is_header").alias("headers"),
        count_if(expr(ACCEPTED)).alias("loaded"),
        count_if(expr(REFUSED)).alias("bad"),
        count_if(expr(DISCARDED)).alias("discarded"),
        total("amount", expr(ACCEPTED)).alias("amount"),
    )
    outcome = "CASE WHEN headers = 0 THEN 'failed' WHEN bad > 0 THEN 'warning' ELSE 'clean' END"
    return counts.withColumn("outcome", expr(outcome))


def build_payment_files(
    validated_lines: DataFrame, payment_files: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a staging row per header, assigning ids after the table's maximum in arrival order.

    ``details`` counts the header's detail lines, valid or not.
    """
    sections, metrics = materialize_with_metrics(
        validated_lines.filter("header_line_no IS NOT NULL")
        .groupBy("arrived_at", "path", "header_line_no", "gl_code")
        .agg(count_if("is_detail").alias("details")),
        rows=count("*"),
    )
    sort_keys = ["arrived_at", "path", "header_line_no"]
    return with_row_number(
        sections, [], sort_keys, "place", at_most=metrics["rows"]
    ).select(
        (max_id_subquery(payment_files, "file_id") + col("place")).alias("file_id"),
        substring(text.base_name("path"), 1, MAX_FILE_NAME_LENGTH).alias("file_name"),
        timestamp_ntz_literal(run_at).alias("entdate"),
        "gl_code",
        lit(codes.FILE_LOADED).alias("file_status"),
        "path",
        "header_line_no",
        "details",
    )


def build_payment_lines(validated_lines: DataFrame, new_files: DataFrame) -> DataFrame:
    """Build a staging row per accepted detail line, with the file id of its header."""
    details = validated_lines.filter(ACCEPTED).join(
        new_files, ["path", "header_line_no"]
    )
    return details.select(
        "file_id", "line_num", "amount", "phone_number", "custcode", "line_no"
    ).withColumns(dict.fromkeys(["customer_id", "processed", "err_message"], lit(None)))


def _case_by_layout(
    layouts: Sequence[Layout],
    get_spec: Callable[[Layout], Hashable],
    build_expr: Callable[..., Column],
) -> Column:
    """Build a CASE expression on ``source``, with one branch per distinct ``get_spec`` value."""
    sources_by_spec: dict[Hashable, list[str]] = {}
    for layout in layouts:
        sources_by_spec.setdefault(get_spec(layout), []).append(layout.source)
    branches = [
        (col("source").isin(sources), build_expr(spec))
        for spec, sources in sources_by_spec.items()
    ]
    return reduce(
        lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
    )


def _matches_markers(marks: Sequence[CharCheck]) -> Column:
    def matches_marker(marker: CharCheck) -> Column:
        actual_char = rpad(substring("raw", marker.position, 1), 1, " ")
        return (
            actual_char == marker.char if marker.present else actual_char != marker.char
        )

    return reduce(and_, map(matches_marker, marks), isnotnull("raw"))


def _extract_fields(detail: DetailFormat) -> Column:
    def extract_span(span: FieldSpan) -> Column:
        return substring("raw", span.first, span.last - span.first + 1)

    parse_phone = text.first_word if detail.phone_in_free_text else rtrim
    return struct(
        extract_span(detail.line_num).alias("line_num"),
        rtrim(extract_span(detail.custcode)).alias("custcode"),
        parse_phone(extract_span(detail.phone_number)).alias("phone_number"),
        extract_span(detail.amount).alias("amount"),
    )
