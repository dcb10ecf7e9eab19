from cashloom.reports.controls import reconcile_postings
from tests.support.plans import get_physical_plan
from tests.support.tables import make_cash_detail, make_invoice, make_receipt, rows


def test_reconciliation_does_not_broadcast_receipts(make_store):
    before = make_store(ledger=[make_invoice(1, 1, 10), make_invoice(2, 1, 20)])
    after = make_store(
        receipts=[make_receipt(7, 1, 30)],
        cash_details=[
            make_cash_detail(7, 1, 10),
            make_cash_detail(7, 2, 20),
            make_cash_detail(8, 1, 5),
        ],
    )
    movements_df = reconcile_postings(before.snapshot, after.snapshot)
    assert "Broadcast" not in get_physical_plan(movements_df)
    assert rows(movements_df) == [(None, 0, 5, 0, 0, False), (1, 30, 30, 30, 0, True)]
