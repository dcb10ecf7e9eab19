from cashloom.plans.reverse import reverse_wrong_receipts
from cashloom.reports.controls import reconcile_postings
from tests.support.tables import (
    NEXT_RUN,
    CURRENT_RUN,
    make_cash_detail,
    make_customer,
    make_invoice,
    make_receipt,
    rows,
)


def test_reverses_duplicate_receipt_once_and_preserves_history(make_store):
    line_key = {"payment_file_id": 1, "line_num": 1}
    store = make_store(
        customers=[make_customer(1, cscurbalance=-20)],
        ledger=[make_invoice(1, 1, 0), make_invoice(2, 1, -20, ohstatus="CO")],
        receipts=[
            make_receipt(7, 1, 60, **line_key),
            make_receipt(8, 1, 60, **line_key),
        ],
        cash_details=[
            make_cash_detail(7, 1, 60),
            make_cash_detail(8, 1, 40),
            make_cash_detail(8, 2, 20),
        ],
    )
    before = store.snapshot

    assert rows(reverse_wrong_receipts(store, CURRENT_RUN)) == [
        (8, 1, "repeated", 60, 60, 0)
    ]
    assert reverse_wrong_receipts(store, NEXT_RUN).isEmpty()

    assert rows(store["ledger"], "ohxact", "ohopnamt_gl") == [(1, 40), (2, 0)]
    assert rows(store["customers"], "cscurbalance") == [(40,)]
    assert (store["receipts"].count(), store["cash_details"].count()) == (2, 3)
    assert rows(reconcile_postings(before, store.snapshot), "received", "agrees") == [
        (-60, True)
    ]
