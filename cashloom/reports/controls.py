"""Reconciliation controls that check posted amounts are consistent across the billing tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.money import total
from cashloom.operators.joins import skew_aware_join, force_shuffle_join
from cashloom.operators.ledger import filter_open_rows
from cashloom.sources.snapshot import Snapshot

_MOVEMENT_COLUMNS = ["received", "allocated", "ledger_fall", "balance_fall"]


def reconcile_postings(before: Snapshot, after: Snapshot) -> DataFrame:
    """Reconcile four measures for each customer whose amounts changed between two snapshots.

    The amount ``received`` in new receipts must equal the amount ``allocated`` in new cash details,
    the decrease in the ledger's open amounts, and the decrease in the stored balance, if present.
    Reversals are subtracted from the first two, so any amount that a reversal could not restore
    appears as a discrepancy.
    """
    deltas = (
        _get_signed_amounts(after, sign=1)
        .unionByName(_get_signed_amounts(before, sign=-1))
        .groupBy("customer_id")
        .agg(
            *(total(col_name).alias(col_name) for col_name in _MOVEMENT_COLUMNS),
            expr("count(balance_fall) > 0 AS has_balance"),
        )
    )
    return deltas.filter(
        " OR ".join(f"{col_name} != 0" for col_name in _MOVEMENT_COLUMNS)
    ).selectExpr(
        "customer_id",
        *_MOVEMENT_COLUMNS,
        """received = allocated AND received = ledger_fall
           AND (received = balance_fall OR NOT has_balance) AS agrees""",
    )


def _get_signed_amounts(tables: Snapshot, sign: int) -> DataFrame:
    """Return customer rows for all four measures, signed so that two snapshots sum to the delta."""
    receipts = tables["receipts"]
    cash_details = tables["cash_details"].selectExpr("cadxact AS caxact", "cadamt_gl")
    sources = [
        ("received", receipts, "cachkamt"),
        ("received", tables["reversals"], "-amount"),
        (
            "allocated",
            skew_aware_join(cash_details, force_shuffle_join(receipts), "caxact"),
            "cadamt_gl",
        ),
        ("allocated", tables["reversals"], "-restored"),
        ("ledger_fall", filter_open_rows(tables["ledger"]), "-ohopnamt_gl"),
        ("balance_fall", tables["customers"], "-cscurbalance"),
    ]
    signed_amounts = (
        df.select("customer_id", (sign * expr(amount_expr)).alias(col_name))
        for col_name, df, amount_expr in sources
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), signed_amounts
    )
