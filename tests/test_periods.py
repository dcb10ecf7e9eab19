from datetime import date

from cashloom.reports.periods import roll_forward
from tests.support.plans import stored_plans
from tests.support.tables import make_cash_detail, make_invoice, make_receipt, rows


def test_roll_forward_does_not_broadcast_receipts(spark, make_store):
    store = make_store(
        ledger=[make_invoice(1, 1, 10)],
        receipts=[make_receipt(7, 1, 30)],
        cash_details=[make_cash_detail(7, 1, 30), make_cash_detail(8, 1, 99)],
    )
    input_tables = store["ledger"], store["receipts"], store["cash_details"]
    with stored_plans(spark) as plans:
        periods_df = roll_forward(
            *input_tables, first=date(2024, 10, 1), last=date(2024, 11, 1)
        )
    assert plans
    assert not any("Broadcast" in plan for plan in plans)
    assert rows(periods_df, "period", "closing") == [("2024-10", 40), ("2024-11", 10)]
