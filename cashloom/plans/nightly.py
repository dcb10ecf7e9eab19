"""Nightly pipelines. Rerunning a pipeline resumes from its first incomplete step."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from cashloom import codes
from cashloom.functions.money import money_or_zero, to_major, total
from cashloom.operators.layouts import LAYOUTS, Layout
from cashloom.operators.ledger import compute_debts
from cashloom.operators.payers import UNRESOLVED_PREDICATE
from cashloom.plans.failures import REPORT, REQUEST, RESPONSE, get_open_failures
from cashloom.plans.load import ingest_cash_files
from cashloom.plans.request import create_requests, get_created_request_lines
from cashloom.plans.settle import settle_responses
from cashloom.plans.shop_cash import (
    assign_payments,
    check_duplicate_files,
    resolve_customers,
)
from cashloom.session import materialize
from cashloom.sources.landing import LandingTree
from cashloom.sources.named_files import Outbox
from cashloom.sources.store import Run, Store

_POSTED = "outcome IN ('payment', 'advance')"


def shop_cash_end_to_end(
    store: Store, landing: LandingTree, run: Run, *, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Process shop cash from ingestion to posting, and return the status of every staged file."""
    outcomes = _process_shop_cash(store, landing, run, layouts)
    line_counts = (
        store["payment_lines"]
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(expr(UNRESOLVED_PREDICATE)).alias("unresolved"),
        )
    )
    outcome_totals = outcomes.groupBy("file_id").agg(
        count_if(expr(_POSTED)).alias("posted"),
        count_if(~expr(_POSTED)).alias("rejected"),
        total("applied").alias("applied"),
        total("advance").alias("advance"),
    )
    return (
        store["payment_files"]
        .select("file_id", "file_status")
        .join(line_counts, "file_id", "left")
        .join(outcome_totals, "file_id", "left")
        .fillna(0)
    )


def daily_close(
    store: Store,
    landing: LandingTree,
    outbox: str | Outbox,
    run: Run,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    threshold: Decimal = codes.DEBIT_THRESHOLD,
) -> DataFrame:
    """Settle the bank's responses, post shop cash, and create debit requests for remaining debts.

    Requests run last, so customers are not debited for what they have just paid. Returns one row
    per customer: amounts paid in this run, their allocation, remaining debt and amount requested.
    """
    card_outcomes = settle_responses(store, landing, run)
    shop_outcomes = _process_shop_cash(store, landing, run, layouts)
    # Requests do not modify the ledger, so one scan serves both the requests and the summary.
    debts = materialize(
        compute_debts(store["ledger"].filter("customer_id IS NOT NULL"))
    )
    requests = create_requests(
        store, outbox, run, threshold=threshold, ledger_debts=debts
    )
    charges = get_created_request_lines(store, requests)

    amount_dfs = [
        card_outcomes.selectExpr(
            "customer_id", "applied + advance AS card_paid", "applied", "advance"
        ),
        shop_outcomes.selectExpr(
            "customer_id", "applied + advance AS shop_paid", "applied", "advance"
        ),
        debts.selectExpr("customer_id", "debt AS open_amount"),
        charges.select("customer_id", to_major("amount").alias("requested")),
    ]
    paid_cols = ["card_paid", "shop_paid", "applied", "advance"]
    owed_cols = ["open_amount", "requested"]
    customer_totals = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), amount_dfs)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in paid_cols + owed_cols))
    )
    return (
        store["customers"]
        .join(customer_totals, "customer_id", "left")
        .withColumns({name: money_or_zero(name) for name in paid_cols + owed_cols})
        .select("customer_id", *paid_cols, "cscurbalance", *owed_cols)
    )


def retry_failed_items(
    store: Store,
    landing: LandingTree,
    outbox: str | Outbox,
    run: Run,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    threshold: Decimal = codes.DEBIT_THRESHOLD,
) -> DataFrame:
    """Rerun the nightly pipeline for only the files and card methods recorded as failed.

    Returns one row per retried item: its ``retry_result``, and the ``amount`` that the retry
    loaded, posted or requested. An item that fails again stays open in ``failed_items``.
    """

    def get_run_rows(table: str) -> DataFrame:
        return store[table].filter(col("run_id").startswith(f"{run.id}/"))

    # Committing a request clears its method's failure, but a resumed run may still need to send it.
    methods = get_open_failures(store.snapshot, REQUEST).selectExpr("bigint(item)")
    methods = [
        pm_id
        for (pm_id,) in methods.union(
            get_run_rows("request_log").select("pm_id")
        ).collect()
    ]
    failed_paths = get_open_failures(store.snapshot, REPORT, RESPONSE).selectExpr(
        "item AS path"
    )

    card_outcomes = settle_responses(store, landing.only(failed_paths), run)
    _process_shop_cash(store, landing.only(failed_paths), run, layouts)
    create_requests(store, outbox, run, methods=methods, threshold=threshold)

    posted_by_file = card_outcomes.filter("caxact IS NOT NULL").groupBy(
        "file_id", lit("accepted").alias("result")
    )
    responses = get_run_rows("response_log").join(
        posted_by_file.agg(to_major(F.sum("amount_paid")).alias("amount")),
        ["file_id", "result"],
        "left",
    )
    requested_amount = when(col("outcome") == "created", to_major("fbamount"))
    results = [
        get_run_rows("load_log").select(lit(REPORT), "path", "outcome", "amount"),
        responses.select(lit(RESPONSE), "path", "result", "amount"),
        get_run_rows("request_log").select(
            lit(REQUEST), expr("string(pm_id)"), "outcome", requested_amount
        ),
    ]
    retried = reduce(DataFrame.union, results).toDF(
        "kind", "item", "retry_result", "amount"
    )
    return retried.withColumn("amount", money_or_zero("amount"))


def _process_shop_cash(
    store: Store, landing: LandingTree, run: Run, layouts: Sequence[Layout]
) -> DataFrame:
    ingest_cash_files(store, landing, run, layouts=layouts)
    check_duplicate_files(store, run)
    resolve_customers(store, run)
    return assign_payments(store, run)
