"""Accounts receivable reports built from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, lit, row_number

from cashloom.functions.columns import age_in_days
from cashloom.functions.money import to_money, total
from cashloom.operators.allocation import allocate
from cashloom.operators.ledger import (
    compute_debts,
    is_open_invoice,
    is_payable,
    is_unused_advance,
    filter_open_rows,
)


def compute_open_balances(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each customer's open, payable and credit totals and stored balance ``drift``."""
    amount = col("ohopnamt_gl")
    balances = (
        filter_open_rows(ledger)
        .groupBy("customer_id")
        .agg(
            total(amount).alias("open_amount"),
            total(amount, is_payable()).alias("payable"),
            total(amount, amount < 0).alias("credit"),
        )
    )
    amount_cols = ["open_amount", "payable", "credit"]
    return (
        customers.join(balances, "customer_id", "left")
        .fillna(0, amount_cols)
        .select(
            "customer_id",
            *amount_cols,
            to_money(expr("cscurbalance - open_amount")).alias("drift"),
        )
    )


def sum_open_amounts_by_account(ledger: DataFrame, currency: str) -> DataFrame:
    """Sum open amounts by general ledger account and row status, in the ledger's currency."""
    return (
        filter_open_rows(ledger)
        .groupBy(lit(currency).alias("gl_currency"), "ohglar", "ohstatus")
        .agg(count("*").alias("open_rows"), total("ohopnamt_gl").alias("open_amount"))
    )


def compute_aging(ledger: DataFrame, as_of_date: date) -> DataFrame:
    """Sum each customer's open invoices by aging bucket. Credits are not netted."""
    age = age_in_days("entdate", as_of_date)
    buckets = {
        "days_0_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    return (
        ledger.filter(is_open_invoice() & isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("invoices"),
            *(
                total("ohopnamt_gl", condition).alias(name)
                for name, condition in buckets.items()
            ),
            total("ohopnamt_gl").alias("total"),
        )
    )


def compute_credit_offsets(ledger: DataFrame) -> DataFrame:
    """Simulate allocating each customer's unused advances to their invoices, oldest first."""
    credits = ledger.filter(is_unused_advance() & isnotnull("customer_id")).selectExpr(
        "customer_id", "ohxact AS credit_id", "-ohopnamt_gl AS amount"
    )
    return (
        allocate(credits, ledger, order=["credit_id"])
        .visits.filter("applied > 0")
        .selectExpr(
            "credit_id",
            "ohxact AS invoice_id",
            "customer_id",
            "applied",
            "unspent AS credit_left",
            "remaining AS invoice_left",
        )
    )


def find_top_debtors(
    customers: DataFrame, ledger: DataFrame, cards: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each price group's top debtors with their share of its debt and a cardholder flag."""
    debtors = customers.filter("prgcode IS NOT NULL").join(
        compute_debts(ledger).filter("debt > 0"), "customer_id"
    )
    # Spark applies the rank limit per task before the shuffle, so no task receives a full group.
    rank_window = Window.partitionBy("prgcode").orderBy(desc("debt"), "customer_id")
    ranked = debtors.withColumn("debt_rank", row_number().over(rank_window))
    group_debts = debtors.groupBy("prgcode").agg(F.sum("debt").alias("group_debt"))
    cardholders = cards.selectExpr("customer_id", "true AS by_card").distinct()
    return (
        ranked.filter(col("debt_rank") <= top_n)
        .join(group_debts, "prgcode")
        .join(cardholders, "customer_id", "left")
        .selectExpr(
            "prgcode",
            "debt_rank",
            "customer_id",
            "debt",
            "double(debt) / double(group_debt) AS share",
            "by_card IS NOT NULL AS by_card",
        )
    )
