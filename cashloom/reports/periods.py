"""Monthly reports built from historical receipts and cash details."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    transform,
    trunc,
)

from cashloom import codes
from cashloom.functions.columns import format_month
from cashloom.functions.money import to_money, money_or_zero, total
from cashloom.operators.joins import skew_aware_join, force_shuffle_join
from cashloom.operators.posting import receipt_channel
from cashloom.session import as_scratch_table, materialize, get_shuffle_partitions

_UNKNOWN = "unknown"


class RollForwardError(RuntimeError):
    """Raised when a closing balance does not reconcile with the ledger's open amount."""


def roll_forward(
    ledger: DataFrame,
    receipts: DataFrame,
    cash_details: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Build each account's monthly receivables roll-forward from ``first`` through ``last``.

    The ledger stores only open amounts, so an invoice's original amount is its open amount plus
    its payments. Dates are clamped to the reporting months, with nulls assigned to the first, and
    payments are never counted before their invoice. Raises `RollForwardError` if an account's
    final closing balance differs from its ledger total.
    """
    first, last = lit(first.replace(day=1)), lit(last.replace(day=1))

    def clamp_month(date_col: str) -> Column:
        return least(greatest(trunc(date_col, "month"), first), last)

    invoices = ledger.filter(col("ohstatus") == codes.INVOICE).select(
        "ohxact",
        coalesce("ohglar", lit(_UNKNOWN)).alias("account"),
        clamp_month("entdate").alias("billed_in"),
        money_or_zero("ohopnamt_gl").alias("open"),
    )
    # Aggregate by month first to limit each invoice's array to one element per month.
    payments = (
        _get_applied_cash(receipts, cash_details)
        .groupBy("ohxact", clamp_month("caentdate").alias("month"))
        .agg(total("cadamt_gl").alias("amount"))
        .groupBy("ohxact")
        .agg(collect_list(struct("month", "amount")).alias("paid"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("billed", "collected", "opened")]
    # These rows compress tenfold, so coalescing by shuffle size would create oversized partitions.
    movements = (
        invoices.repartition(get_shuffle_partitions(ledger.sparkSession), "ohxact")
        .join(force_shuffle_join(payments), "ohxact", "left")
        .select("account", inline(_invoice_movements(coalesce("paid", array()))))
        .groupBy("account", "month")
        .agg(struct(*sum_exprs).alias("sums"))
    )
    running_window = Window.partitionBy("account").orderBy("month")
    net_change = col("billed") - col("collected")
    periods = materialize(
        movements.groupBy("account")
        .agg(map_from_entries(collect_list(struct("month", "sums"))).alias("by_month"))
        .withColumn("month", explode(sequence(first, last, expr("INTERVAL 1 MONTH"))))
        .selectExpr("account", "month", "inline(array(by_month[month]))")
        .fillna(0)
        .select(
            "account",
            format_month("month").alias("period"),
            to_money(F.sum(net_change).over(running_window) - net_change).alias(
                "opening"
            ),
            to_money("billed").alias("billed"),
            to_money("collected").alias("collected"),
            to_money(F.sum(net_change).over(running_window)).alias("closing"),
            F.sum("opened").over(running_window).alias("open_invoices"),
        )
    )
    _validate_closing_balances(periods, invoices)
    return periods


def _invoice_movements(payments: Column) -> Column:
    """Build an invoice's billing and payment movements. ``opened`` is the open-count delta."""

    def balance_before(later_payments: Column) -> Column:
        return aggregate(
            later_payments, "open", lambda acc, x: to_money(acc + x["amount"])
        )

    def build_movement(
        month: Column, opening: Column, billed: Column, collected: Column
    ) -> Column:
        open_delta = (opening + billed - collected > 0).cast("int") - (
            opening > 0
        ).cast("int")
        fields = {
            "month": month,
            "billed": billed,
            "collected": collected,
            "opened": open_delta,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_payment_movement(payment: Column) -> Column:
        opening = balance_before(
            F.filter(payments, lambda x: x["month"] >= payment["month"])
        )
        return build_movement(
            greatest(payment["month"], col("billed_in")),
            opening,
            zero,
            payment["amount"],
        )

    zero = to_money(lit(0))
    billing_movement = build_movement(
        col("billed_in"), zero, balance_before(payments), zero
    )
    return concat(array(billing_movement), transform(payments, build_payment_movement))


def _validate_closing_balances(periods: DataFrame, invoices: DataFrame) -> None:
    actual = periods.groupBy("account").agg(
        max_by("closing", "period").alias("closing")
    )
    expected = invoices.groupBy("account").agg(total("open").alias("open"))
    mismatch = (
        actual.join(expected, "account", "full").filter("NOT closing <=> open").first()
    )
    if mismatch:
        raise RollForwardError(
            f"account {mismatch.account} closes at {mismatch.closing}, but the ledger has {mismatch.open}"
        )


def compute_days_to_pay(
    ledger: DataFrame,
    receipts: DataFrame,
    cash_details: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Compute days from invoice to payment by payment month, channel and price group.

    The mean and quantiles are exact and weighted by amount. Payments are pre-aggregated by days
    to pay, so the size of each window partition is bounded by the date range.
    """
    invoices = ledger.filter((col("ohstatus") == codes.INVOICE) & isnotnull("entdate"))
    applied = _get_applied_cash(receipts, cash_details.filter("cadamt_gl > 0"))
    joined = skew_aware_join(
        skew_aware_join(applied, invoices, "ohxact", "inner"), customers, "customer_id"
    )
    payments = as_scratch_table(
        joined.select(
            format_month("caentdate").alias("pay_month"),
            "channel",
            coalesce("prgcode", lit(_UNKNOWN)).alias("prgcode"),
            "ohxact",
            greatest(datediff("caentdate", "entdate"), lit(0)).alias("wait"),
            "cadamt_gl",
        )
    )
    group_cols = ["pay_month", "channel", "prgcode"]
    group_window = Window.partitionBy(*group_cols)
    days_to_pay_stats = (
        payments.groupBy(*group_cols, "wait")
        .agg(total("cadamt_gl").alias("paid"))
        .withColumn("paid_by_then", F.sum("paid").over(group_window.orderBy("wait")))
        .withColumn("paid_in_all", F.sum("paid").over(group_window))
        .groupBy(*group_cols)
        .agg(
            total("paid").alias("amount"),
            expr("double(sum(paid * wait)) / double(sum(paid)) AS mean_days"),
            expr(
                "min(wait) FILTER (WHERE paid_by_then >= 0.5 * paid_in_all) AS median_days"
            ),
            expr(
                "min(wait) FILTER (WHERE paid_by_then >= 0.9 * paid_in_all) AS p90_days"
            ),
        )
    )
    invoice_counts = payments.groupBy(*group_cols).agg(
        count_distinct("ohxact").alias("invoices")
    )
    return invoice_counts.join(days_to_pay_stats, group_cols)


def _get_applied_cash(receipts: DataFrame, cash_details: DataFrame) -> DataFrame:
    """Return (ohxact, cadamt_gl, caentdate, channel) for cash details with a matching receipt."""
    headers = receipts.select("caxact", "caentdate", receipt_channel().alias("channel"))
    details = cash_details.selectExpr(
        "cadxact AS caxact", "cadoxact AS ohxact", "cadamt_gl"
    )
    return skew_aware_join(
        details, force_shuffle_join(headers), "caxact", "inner"
    ).drop("caxact")
