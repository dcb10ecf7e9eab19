from decimal import Decimal
from random import Random

import pytest

from cashloom.operators.allocation import Allocation, allocate
from cashloom.schemas import TABLES
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, make_invoice, rows

PAYMENTS_SCHEMA = "turn int, customer_id bigint, amount decimal(18,2)"


def run_allocation(spark, payments: list[tuple], ledger: list[dict]) -> Allocation:
    ledger_df = make_df(spark, TABLES["ledger"].ddl, ledger)
    return allocate(
        make_df(spark, PAYMENTS_SCHEMA, payments), ledger_df, order=["turn"]
    )


def reference_allocation(
    payments: list[tuple], ledger: list[dict]
) -> tuple[list[tuple], list[tuple]]:
    """Apply payments sequentially and return per-invoice allocations and per-payment outcomes."""
    balances = {
        row["ohxact"]: row["ohopnamt_gl"] for row in ledger if row["ohstatus"] == "IN"
    }
    allocations, outcomes = [], []
    for payment_seq, customer_id, amount in payments:
        customer_rows = [row for row in ledger if row["customer_id"] == customer_id]
        open_invoices = [
            row for row in customer_rows if balances.get(row["ohxact"], 0) > 0
        ]
        unapplied = amount
        for ohxact in sorted(
            row["ohxact"] for row in open_invoices if row["ohinvtype"] in (5, 8)
        ):
            applied = min(unapplied, balances[ohxact])
            unapplied -= applied
            balances[ohxact] -= applied
            allocations.append(
                (payment_seq, ohxact, applied, balances[ohxact], unapplied)
            )
            if balances[ohxact]:
                break
        outcomes.append(
            (payment_seq, amount - unapplied, unapplied, bool(open_invoices))
        )
    return allocations, outcomes


@pytest.mark.parametrize(
    ("amounts", "visits", "advances"),
    [
        ([80], [(0, 1, 60, 0), (0, 2, 20, 20)], [0]),
        ([100], [(0, 1, 60, 0), (0, 2, 40, 0), (0, 3, 0, 30)], [0]),
        ([150], [(0, 1, 60, 0), (0, 2, 40, 0), (0, 3, 30, 0)], [20]),
        ([0, 0], [(0, 1, 0, 60), (1, 1, 0, 60)], [0, 0]),
        (
            [70, 80, 10],
            [(0, 1, 60, 0), (0, 2, 10, 30), (1, 2, 30, 0), (1, 3, 30, 0)],
            [0, 20, 10],
        ),
    ],
    ids=[
        "part of an invoice",
        "runs out exactly",
        "surplus",
        "nothing paid",
        "several in turn",
    ],
)
def test_allocates_payments_in_invoice_order(spark, amounts, visits, advances):
    ledger = [make_invoice(3, 1, 30), make_invoice(1, 1, 60), make_invoice(2, 1, 40)]
    result = run_allocation(
        spark,
        [(payment_seq, 1, amount) for payment_seq, amount in enumerate(amounts)],
        ledger,
    )
    assert rows(result.visits, "turn", "ohxact", "applied", "remaining") == visits
    assert rows(result.payments, "turn", "advance") == list(enumerate(advances))


def test_random_ledger_matches_sequential_allocation(spark, any_group_size):
    rng = Random(2)

    def sample_customer_id() -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(150)

    ledger = [
        make_invoice(
            ohxact,
            rng.choice(
                [sample_customer_id(), sample_customer_id(), sample_customer_id(), None]
            ),
            rng.choice(["-10", "0", "0.01", "10", "10", "20", "50"]),
            ohstatus=rng.choice(["IN"] * 8 + ["CO", "in", None]),
            ohinvtype=rng.choice([5, 8] * 8 + [2, None]),
        )
        for ohxact in rng.sample(range(-1000, 1000), 1200)
    ]
    payments = [
        (payment_seq, sample_customer_id(), Decimal(rng.choice([0, 10, 10, 20, 30])))
        for payment_seq in range(700)
    ]

    result = run_allocation(spark, payments, ledger).materialized()
    allocations, outcomes = reference_allocation(payments, ledger)
    assert (
        rows(result.visits, "turn", "ohxact", "applied", "remaining", "unspent")
        == allocations
    )
    assert rows(result.payments, "turn", "applied", "advance", "was_owing") == outcomes


def test_allocation_uses_one_shuffle_and_no_join(spark):
    plan = get_physical_plan(
        run_allocation(spark, [(0, 1, 5)], [make_invoice(1, 1, 60)]).visits
    )
    assert plan.count(") Exchange") == 1
    assert "Join" not in plan
