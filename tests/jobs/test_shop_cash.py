from datetime import date

import pytest

from cashloom.plans.shop_cash import (
    assign_payments,
    check_duplicate_files,
    resolve_customers,
)
from cashloom.reports.controls import reconcile_postings
from tests.support.plans import count_parquet_scans, stored_plans
from tests.support.tables import (
    NEXT_RUN,
    CURRENT_RUN,
    make_customer,
    make_invoice,
    rows,
    make_staged_file,
    make_staged_line,
)


def make_service(customer_id: int, phone_number: str, **columns) -> dict:
    return {
        "co_id": 1,
        "dn_id": 1,
        "customer_id": customer_id,
        "dn_num": phone_number,
        **columns,
    }


@pytest.mark.parametrize(
    ("against_history", "expected"),
    [(False, ["02", "01", "10", "01", "00"]), (True, ["02", "01", "10", "10", "00"])],
)
def test_duplicate_check_accepts_lowest_file_id_per_total_and_count(
    make_store, against_history, expected
):
    amounts_by_file = {1: [30], 2: [10, 20], 3: [15, 15], 4: [30], 5: []}
    store = make_store(
        payment_files=[
            make_staged_file(file_id, "02" if file_id == 1 else "00")
            for file_id in amounts_by_file
        ],
        payment_lines=[
            make_staged_line(file_id, line_num, amount)
            for file_id, amounts in amounts_by_file.items()
            for line_num, amount in enumerate(amounts, 1)
        ],
    )
    for run in (CURRENT_RUN, NEXT_RUN):
        check_duplicate_files(store, run, against_history=against_history)
        statuses = rows(store["payment_files"], "file_id", "file_status")
        assert statuses == list(enumerate(expected, 1))


def test_resolves_customers_by_code_then_active_phone(make_store):
    store = make_store(
        customers=[
            make_customer(1),
            make_customer(2, custcode="1.1"),
            make_customer(3, custcode=None),
        ],
        phone_services=[
            make_service(3, "501000003"),
            make_service(3, "501000003"),
            make_service(2, "501000002", cs_deactiv_date=date(2024, 1, 1)),
            make_service(2, "50"),
        ],
        payment_lines=[
            make_staged_line(1, 1, 5, custcode="1.1", phone_number="1000003"),
            make_staged_line(1, 2, 5, custcode="1.1 ", phone_number="1000003"),
            make_staged_line(1, 3, 5, custcode="9.9", phone_number="1000002"),
            make_staged_line(1, 4, 5),
            make_staged_line(1, 5, 5, custcode="1.1", customer_id=77),
            make_staged_line(1, 6, 5, custcode="1.1", processed="X"),
        ],
    )
    matches = rows(resolve_customers(store, CURRENT_RUN), "line_num", "matched_by")
    assert matches == [(1, "code"), (2, "phone"), (3, "none"), (4, "none")]
    stored_lines = rows(store["payment_lines"], "line_num", "customer_id")
    assert stored_lines == [(1, 1), (2, 3), (3, None), (4, None), (5, 77), (6, None)]

    assert rows(resolve_customers(store, NEXT_RUN), "line_num") == [(3,), (4,)]
    assert rows(store["payment_lines"], "line_num", "customer_id") == stored_lines


@pytest.fixture
def staged(make_store):
    return make_store(
        customers=[
            make_customer(1, cscurbalance=100),
            make_customer(11, paymntresp=None),
        ],
        ledger=[make_invoice(1, 1, 60), make_invoice(2, 1, 40, ohopnamt_doc=7)],
        payment_files=[
            make_staged_file(1, "01"),
            make_staged_file(2, "01"),
            make_staged_file(3, "10"),
        ],
        payment_lines=[
            make_staged_line(1, 1, 70, customer_id=1),
            make_staged_line(1, 2, -5, customer_id=1),
            make_staged_line(1, 3, 9, customer_id=11),
            make_staged_line(1, 4, 50, customer_id=1),
            make_staged_line(2, 1, 10, customer_id=1),
            make_staged_line(2, 2, 10),
            make_staged_line(3, 1, 10, customer_id=1),
        ],
    )


def test_posting_updates_all_tables_consistently(staged):
    before = staged.snapshot
    outcomes_df = assign_payments(staged, CURRENT_RUN)

    assert rows(
        outcomes_df, "file_id", "line_num", "outcome", "applied", "advance"
    ) == [
        (1, 1, "payment", 70, 0),
        (1, 2, "error", 0, 0),
        (1, 3, "refused", 0, 0),
        (1, 4, "payment", 30, 20),
        (2, 1, "advance", 0, 10),
    ]
    assert rows(
        staged["receipts"], "cachkamt", "catype", "careasoncode", "carem", "caglcash"
    ) == [
        (10, 3, 19, "Automatic advance", "2012010"),
        (50, 1, 17, "Automatic payment", "2012010"),
        (70, 1, 17, "Automatic payment", "2012010"),
    ]
    ledger = rows(staged["ledger"], "ohstatus", "ohopnamt_gl", "ohopnamt_doc")
    assert ledger == [("CO", -20, -20), ("CO", -10, -10), ("IN", 0, 0), ("IN", 0, 0)]
    assert rows(reconcile_postings(before, staged.snapshot)) == [
        (1, 130, 130, 130, 130, True)
    ]

    receipt_id_by_amount = {
        amount: str(id_)
        for amount, id_ in rows(staged["receipts"], "cachkamt", "caxact")
    }
    assert rows(
        staged["payment_lines"], "file_id", "line_num", "processed", "err_message"
    ) == [
        (1, 1, "X", receipt_id_by_amount[70]),
        (1, 2, "X", "negative amount cannot be posted"),
        (1, 3, "X", "11 is not payment responsible"),
        (1, 4, "X", receipt_id_by_amount[50]),
        (2, 1, "X", receipt_id_by_amount[10]),
        (2, 2, None, None),
        (3, 1, None, None),
    ]
    statuses = rows(staged["payment_files"], "file_id", "file_status")
    assert statuses == [(1, "02"), (2, "01"), (3, "10")]


def test_next_run_posts_only_newly_resolved_line(staged):
    assign_payments(staged, CURRENT_RUN)
    manually_resolved_df = (
        staged["payment_lines"].filter("customer_id IS NULL").fillna(1, "customer_id")
    )
    staged.commit(NEXT_RUN.step("clerk"), merge={"payment_lines": manually_resolved_df})

    outcomes_df = assign_payments(staged, NEXT_RUN, use_file_account=True)

    assert rows(outcomes_df, "file_id", "line_num", "outcome") == [(2, 2, "advance")]
    assert rows(staged["receipts"], "caglcash") == [("2012010",)] * 3 + [("2012050",)]
    assert len(set(rows(staged["receipts"], "caxact"))) == 4
    assert len(set(rows(staged["ledger"], "ohxact"))) == 5
    assert rows(staged["payment_files"], "file_status") == [("02",), ("02",), ("10",)]


def test_reconciliation_detects_ledger_change_without_receipt(staged):
    before = staged.snapshot
    written_off_df = (
        staged["ledger"].filter("ohxact = 2").replace(40, 15, "ohopnamt_gl")
    )
    staged.commit(CURRENT_RUN, merge={"ledger": written_off_df})
    assert rows(reconcile_postings(before, staged.snapshot)) == [
        (1, 0, 0, 25, 0, False)
    ]


def test_scans_updated_lines_once_to_post_and_close_files(spark, make_store):
    store = make_store(
        customers=[make_customer(1)],
        payment_files=[make_staged_file(file_id, "01") for file_id in (1, 2, 3, 4)],
        payment_lines=[
            *[make_staged_line(1, 1, 10, custcode="1.1")] * 2,
            make_staged_line(1, 2, 20, processed="X"),
            make_staged_line(2, 1, 30),
            # A null merge key matches no row, so the original unresolved line also remains.
            make_staged_line(3, None, 40, custcode="1.1"),
        ],
    )
    resolve_customers(store, CURRENT_RUN)
    with stored_plans(spark) as plans:
        outcomes_df = assign_payments(store, CURRENT_RUN)
    assert rows(outcomes_df, "file_id", "amount") == [(1, 10), (1, 10), (3, 40)]
    assert rows(store["payment_files"].filter("file_status = '01'"), "file_id") == [
        (2,),
        (3,),
    ]
    assert count_parquet_scans("/payment_lines.parquet", plans) == 1
