"""Parse bank response files: a header with an entry count, the entries, and a footer.

A response can be as large as its request, so it is parsed line by line, never as a single value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
    zeroifnull,
)

from cashloom.functions import text
from cashloom.operators.lines import explode_file_lines, sweep_file_lines
from cashloom.operators.running import WindowPass, latest
from cashloom.sources.landing import BANK_AREA, filter_by_area

# Record formats: a "name:count;" header, count "number:card:unpaid:error;" entries, and a
# "name:total:rest" footer. If rest has a colon, the text before it must be empty or FOOTER_TOKEN.
HEADER_PATTERN = r"\A[^:;]*:([0-9]{1,15});"
ENTRY_PATTERN = r"\A[0-9]{1,15}:[^:;]{0,16}:-?[0-9]{1,15}:[^:;]{0,2};"
FOOTER_PATTERN = r"\A[^:;]*:-?[0-9]{1,15}:"
FOOTER_TOKEN = "control group"


def records(files: DataFrame) -> DataFrame:
    """Parse the files in the bank landing area into typed records, ignoring lines after the footer.

    ``role`` is ``header``, ``entry`` or ``footer``, and ``fault`` is the line's validation error,
    if any. ``amount`` is an entry's unpaid amount or the footer's total, in minor units. An empty
    file yields one malformed header.
    """
    lines = explode_file_lines(
        filter_by_area(files, BANK_AREA), keep_empty=True
    ).fillna({"line_no": 1, "raw": ""})
    entry_count = regexp_extract("raw", HEADER_PATTERN, 1).try_cast("bigint")
    header_pass = WindowPass(
        ["line_no"], {"ficount": latest(when(col("line_no") == 1, entry_count))}
    )
    role = """CASE WHEN line_no = 1 THEN 'header'
                   WHEN line_no <= ficount + 1 THEN 'entry'
                   WHEN line_no = ficount + 2 THEN 'footer' END"""
    is_entry = col("role") == "entry"
    is_footer = col("role") == "footer"
    return (
        sweep_file_lines(lines, files, header_pass)
        .withColumn("role", expr(role))
        .filter("role IS NOT NULL")
        .withColumn("fields", split("raw", ":", 4))
        .select(
            "path",
            "arrived_at",
            "read_error",
            "line_no",
            "role",
            _validation_error().alias("fault"),
            "ficount",
            when(is_entry, _get_numeric_field(1)).alias("line_num"),
            when(is_entry, _decode_text(_get_field(2))).alias("cardnum"),
            when(is_entry, _get_numeric_field(3))
            .when(is_footer, _get_numeric_field(2))
            .alias("amount"),
            when(is_entry, _decode_text(substring_index(_get_field(4), ";", 1))).alias(
                "err_id"
            ),
        )
    )


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Aggregate `records` to one row per response, with its first error or ``ok`` as ``verdict``.

    ``ficount`` and ``fiamount`` are the control totals. ``total_matches`` is true if the entries
    sum to the footer total; a mismatch is only a warning. All three are null unless the verdict
    is ``ok``. A file with a ``read_error`` in any part is ``unreadable``.
    """
    summaries = lines.groupBy("path", "arrived_at").agg(
        expr("min_by(fault, line_no) FILTER (WHERE fault IS NOT NULL) AS fault"),
        F.max("read_error").alias("read_error"),
        F.max("ficount").alias("ficount"),
        expr("max(amount) FILTER (WHERE role = 'footer') AS fiamount"),
        expr(
            "sum(CAST(amount AS decimal(28,0))) FILTER (WHERE role = 'entry') AS listed"
        ),
    )
    parse_status = expr("""IF(read_error IS NOT NULL, 'unreadable',
              coalesce(fault, IF(fiamount IS NULL, 'malformed', 'ok')))""")
    is_valid = parse_status == "ok"
    return summaries.select(
        "path",
        "arrived_at",
        "read_error",
        text.base_name("path").alias("finame"),
        parse_status.alias("verdict"),
        when(is_valid, col("ficount")).alias("ficount"),
        when(is_valid, col("fiamount")).alias("fiamount"),
        when(is_valid, zeroifnull("listed") == col("fiamount")).alias("total_matches"),
    )


def get_latest_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate the entries from `records` by response and line number, keeping the last.

    ``unpaid`` is the amount in minor units; ``times_listed`` is the count before deduplication.
    """
    return (
        lines.filter("role = 'entry'")
        .groupBy("path", "line_num")
        .agg(
            expr("max(struct(line_no, cardnum, amount AS unpaid, err_id)) AS last"),
            count("*").alias("times_listed"),
        )
        .select("path", "line_num", "last.*", "times_listed")
    )


def _validation_error() -> Column:
    raw, role = col("raw"), col("role")
    is_well_formed = (
        when(role == "header", isnotnull("ficount"))
        .when(role == "entry", raw.rlike(ENTRY_PATTERN))
        .otherwise(raw.rlike(FOOTER_PATTERN))
    )
    has_wrong_name = text.from_cp866(_get_field(1)) != lower(text.base_name("path"))
    has_wrong_token = isnotnull(_get_field(4)) & ~_get_field(3).isin("", FOOTER_TOKEN)
    return (
        when(~is_well_formed, "malformed")
        .when((role != "entry") & has_wrong_name, "wrong_name")
        .when((role == "footer") & has_wrong_token, "bad_token")
    )


def _get_field(position: int) -> Column:
    return get("fields", position - 1)


def _get_numeric_field(position: int) -> Column:
    return _get_field(position).try_cast("bigint")


def _decode_text(raw: Column) -> Column:
    return text.from_cp866(text.null_if_empty(raw))
