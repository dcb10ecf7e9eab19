"""Reports on declined card charges: reasons, consecutive declines and recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    last,
    struct,
    trunc,
    unix_date,
)

from cashloom.functions.columns import is_flagged
from cashloom.functions.money import money_or_zero, to_major
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.code_lists import with_error_text
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.running import WindowPass, running, running_sum


def get_settled_charges(request_lines: DataFrame) -> DataFrame:
    """Return the request lines that have a bank response, with an ``is_declined`` flag."""
    settled_lines = request_lines.filter(is_flagged("status"))
    return settled_lines.withColumn("is_declined", col("amount_paid") == 0)


def summarize_decline_reasons(
    request_files: DataFrame, request_lines: DataFrame, billing_codes: DataFrame
) -> DataFrame:
    """Aggregate declines by error code, as a share of the settled charges per month and method."""
    totals_by_code = (
        get_settled_charges(request_lines)
        .join(request_files.select("file_id", "pm_id"), "file_id")
        .fillna("none", "err_id")
        .groupBy(trunc("entdate", "month").alias("charge_month"), "pm_id", "err_id")
        .agg(
            count("*").alias("settled"),
            count_if("is_declined").alias("declined"),
            to_major(expr("sum(amount) FILTER (WHERE is_declined)")).alias("unpaid"),
        )
    )
    settled_count = F.sum("settled").over(Window.partitionBy("charge_month", "pm_id"))
    decline_rates = totals_by_code.withColumn(
        "rate", col("declined") / settled_count
    ).filter("declined > 0")
    return with_error_text(decline_rates, billing_codes).select(
        "charge_month", "pm_id", "err_id", "err_desc", "declined", "unpaid", "rate"
    )


def find_decline_streaks(request_lines: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each customer's streaks of consecutive declines and flag those still ``ongoing``."""
    order_cols = ["entdate", *LINE_KEY]
    # Gaps and islands: declines followed by the same number of paid charges form one streak.
    later_paid_count = running_sum(expr("IF(is_declined, 0, 1)"))
    descending_pass = WindowPass(
        order_cols, {"paid_later": later_paid_count}, descending=True
    )
    return (
        running(get_settled_charges(request_lines), ["customer_id"], descending_pass)
        .filter("is_declined")
        .groupBy("customer_id", "paid_later")
        .agg(
            F.min(struct(*order_cols)).alias("first"),
            F.max(struct(*order_cols, "err_id")).alias("last"),
            count("*").alias("declines"),
            count_distinct("cardnum").alias("cards"),
        )
        .filter(col("declines") >= min_length)
        .selectExpr(
            "first.file_id AS first_file_id",
            "first.line_num AS first_line_num",
            "customer_id",
            "first.entdate AS first_date",
            "last.entdate AS last_date",
            "declines",
            "cards",
            "last.err_id AS last_err_id",
            "paid_later = 0 AS ongoing",
        )
    )


def compute_decline_recovery(
    request_lines: DataFrame, recorded_payments: DataFrame
) -> DataFrame:
    """Return each decline with the customer's next recorded payment and total paid within 30 days.

    The windows operate on one row per customer and day, so the date range bounds partition size.
    """
    declines = get_settled_charges(request_lines).filter("is_declined")
    payments = recorded_payments.selectExpr(
        "customer_id", "pay_date AS entdate", "channel", "amount"
    )
    daily_totals = (
        payments.unionByName(
            declines.select("customer_id", "entdate"), allowMissingColumns=True
        )
        .groupBy("customer_id", "entdate")
        .agg(
            F.sum("amount").alias("paid"), expr("bool_or(channel = 'card') AS by_card")
        )
    )
    customer_window = Window.partitionBy("customer_id")
    later_days_window = customer_window.orderBy(desc("entdate")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_30_days_window = customer_window.orderBy(unix_date("entdate")).rangeBetween(
        1, 30
    )
    payment_struct = expr(
        "IF(paid > 0, struct(entdate, IF(by_card, 'card', 'shop') AS channel), NULL)"
    )
    subsequent_payments = daily_totals.select(
        "customer_id",
        "entdate",
        last(payment_struct, ignorenulls=True).over(later_days_window).alias("next"),
        money_or_zero(F.sum("paid").over(next_30_days_window)).alias("paid_in_30_days"),
    )
    unpaid_amount = to_major("amount")
    return skew_aware_join(
        declines, subsequent_payments, ["customer_id", "entdate"]
    ).select(
        *LINE_KEY,
        "customer_id",
        unpaid_amount.alias("unpaid"),
        col("next.entdate").alias("next_date"),
        col("next.channel").alias("next_channel"),
        "paid_in_30_days",
        (col("paid_in_30_days") >= unpaid_amount).alias("recovered"),
    )
