"""Infer field positions in shop reports that have no configured layout.

Tokens are classified by value: an account code is in the customer table, a phone number is in
the phone directory, an amount has two decimals, and a line number is one greater than the one
above it. Fields in a fixed-width report are left- or right-aligned, so each is located by the
most frequent start or end position of its tokens, which is robust to outliers and shifted lines.

A folder may contain reports from several tills. Reports are therefore grouped by signature (the
delimiter positions in lines that contain an amount), and a layout is inferred for each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    when,
    xxhash64,
)

from cashloom.functions import text
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.layouts import FIELDS, LAYOUTS, Layout
from cashloom.operators.lines import explode_file_lines
from cashloom.operators.shop_reports import route_files
from cashloom.session import materialize
from cashloom.settings import Settings

_COLUMN_DELIMITERS = "|:;"
_SEPARATORS = f" \t{_COLUMN_DELIMITERS}"
_PADDED_WORD_PATTERN = rf"\G[{_SEPARATORS}]*+[^{_SEPARATORS}]++"
_MONEY_PATTERN = r"\A-?[0-9]+\.[0-9]{2}\z"
_UNPIVOT_EDGES_SQL = "stack(2, 'left', first, 'right', last) AS (aligned, edge)"


def tokenize_unrouted_reports(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``word`` in reports without a layout, with its ``first`` and ``last`` position.

    ``layout`` is the minimum path among the folder's reports that share a signature. It is null
    for reports that contain no amounts.
    """
    reports = route_files(files, layouts).filter("action = 'no_layout'")
    delimiter_mask = rtrim(regexp_replace("raw", f"[^{_COLUMN_DELIMITERS}]", " "))
    padded_tokens = posexplode(regexp_extract_all("raw", lit(_PADDED_WORD_PATTERN), 0))
    line_window = Window.partitionBy("path", "line_no").orderBy("nth")
    tokens = materialize(
        explode_file_lines(reports.fillna("", "source"))
        .withColumn("ruling", when(delimiter_mask != "", xxhash64(delimiter_mask)))
        .select(
            "source", "path", "line_no", "ruling", padded_tokens.alias("nth", "spaced")
        )
        .withColumn("last", F.sum(length("spaced")).over(line_window))
        .withColumn("word", text.from_cp866(ltrim("spaced", lit(_SEPARATORS))))
        .withColumn("first", expr("last - length(word) + 1"))
        .drop("nth", "spaced")
    )
    return skew_aware_join(
        tokens.drop("ruling"), materialize(_assign_report_layouts(tokens)), "path"
    )


def _assign_report_layouts(tokens: DataFrame) -> DataFrame:
    """Return (path, layout) per report. Lines without delimiters use the amount's end position."""
    signature = struct(
        isnotnull("ruling").alias("ruled"), coalesce("ruling", "last").alias("id")
    )
    report_signatures = (
        tokens.filter(col("word").rlike(_MONEY_PATTERN))
        .groupBy("source", "path", signature.alias("shape"))
        .count()
        .groupBy("source", "path")
        .agg(F.max(struct("count", "shape"))["shape"].alias("shape"))
    )
    layout_names = report_signatures.groupBy("source", "shape").agg(
        F.min("path").alias("layout")
    )
    return skew_aware_join(report_signatures, layout_names, ["source", "shape"]).select(
        "path", "layout"
    )


def infer_fields(
    tokens: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Infer the position and alignment of each ``field`` in each layout.

    ``matches`` counts the recognised tokens at that position, and ``agreement`` is their share of
    all tokens recognised as that field in the layout's reports.
    """
    edge_counts = (
        _match_candidate_fields(
            tokens.dropna(subset="layout"), customers, phone_services
        )
        .selectExpr("source", "layout", "field", "first", "last", _UNPIVOT_EDGES_SQL)
        .groupBy("source", "layout", "field", "aligned", "edge")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("n"),
        )
    )
    return (
        edge_counts.groupBy("source", "layout", "field")
        .agg(
            expr("max(struct(n, aligned, edge, first, last)) AS best"),
            expr("sum(n) / 2 AS recognised"),
        )
        .selectExpr(
            "source",
            "layout",
            "field",
            "best.first AS first_position",
            "best.last AS last_position",
            "best.aligned",
            "best.n AS matches",
            "best.n / recognised AS agreement",
        )
    )


def read_payments(tokens: DataFrame, fields: DataFrame) -> DataFrame:
    """Parse candidate payment lines using the field positions from `infer_fields`.

    A candidate has an amount in any field or a line number at the expected position. ``reason`` is
    null if parsing succeeds. Otherwise it is ``no_amount``, ``no_line_num``, or ``misaligned`` if
    neither is at its expected position, as in a shifted line or a totals line.
    """
    edge_sql = "IF(aligned = 'left', first_position, last_position) AS edge"
    positions = fields.selectExpr("layout", "field", "aligned", edge_sql)
    labelled_tokens = skew_aware_join(
        tokens.selectExpr("*", _UNPIVOT_EDGES_SQL),
        positions,
        ["layout", "aligned", "edge"],
    )
    reason_sql = """CASE WHEN amount IS NULL THEN IF(line_num IS NULL, 'misaligned', 'no_amount')
                     WHEN line_num IS NULL THEN 'no_line_num' END"""
    return (
        labelled_tokens.groupBy("path", "line_no")
        .agg(
            *(
                expr(f"max(IF(field = '{name}', word, NULL)) AS {name}")
                for name in FIELDS
            ),
            bool_or(col("word").rlike(_MONEY_PATTERN)).alias("has_money"),
        )
        .withColumns(
            {
                "line_num": text.whole_number("line_num"),
                "amount": text.masked_amount("amount"),
            }
        )
        .filter("has_money OR line_num IS NOT NULL OR amount IS NOT NULL")
        .withColumn("reason", expr(reason_sql))
        .drop("has_money")
    )


def _match_candidate_fields(
    tokens: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Return one row per token and candidate ``field``."""
    account_codes = customers.selectExpr("custcode AS word", "true AS is_code")
    area_code = Settings.current().area_code
    phones = phone_services.filter(col("dn_num").startswith(area_code)).selectExpr(
        f"substring(dn_num, {len(area_code) + 1}) AS word", "false AS is_code"
    )
    lookup = (
        account_codes.unionByName(phones)
        .groupBy("word")
        .agg(
            expr("bool_or(is_code) AS is_code"),
            expr("bool_or(NOT is_code) AS is_phone"),
        )
    )
    parsed_tokens = tokens.withColumn("number", text.whole_number("word"))
    join_keys = ["path", "last", "line_no", "number"]
    expected_next = parsed_tokens.selectExpr(
        "path", "last", "line_no + 1", "try_add(number, 1)", "true"
    )
    flagged_tokens = skew_aware_join(
        parsed_tokens, expected_next.toDF(*join_keys, "counts_up"), join_keys
    )
    is_code_or_phone = expr("coalesce(is_code OR is_phone, false)")
    candidate_fields = array(
        # Exclude known phone numbers and account codes, since a company's can also be sequential.
        when(col("counts_up") & ~is_code_or_phone, "line_num"),
        when(col("is_code"), "custcode"),
        when(col("is_phone"), "phone_number"),
        when(col("word").rlike(_MONEY_PATTERN), "amount"),
    )
    return skew_aware_join(flagged_tokens, lookup, "word").withColumn(
        "field", explode(array_compact(candidate_fields))
    )
