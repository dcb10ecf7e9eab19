import pytest

from cashloom.plans.shop_cash import assign_payments, resolve_customers
from cashloom.settings import SETTINGS_OPTION, Settings
from tests.support.tables import (
    CURRENT_RUN,
    make_customer,
    make_invoice,
    rows,
    make_staged_file,
    make_staged_line,
)


def test_jobs_use_session_settings(spark, make_store, set_option):
    set_option(SETTINGS_OPTION, "{}")
    Settings(
        area_code="67",
        payable_invoice_types=[2],
        shop_cash_account="100",
        advance_account="900",
        keep_zero_allocations=False,
    ).apply(spark)
    payment_lines = [
        make_staged_line(1, n, amount, phone_number="1")
        for n, amount in enumerate([60, 0, 50])
    ]
    store = make_store(
        customers=[make_customer(1)],
        phone_services=[{"dn_num": "671", "customer_id": 1}],
        ledger=[
            make_invoice(1, 1, 99),
            make_invoice(2, 1, 60, ohinvtype=2),
            make_invoice(3, 1, 40, ohinvtype=2),
        ],
        payment_files=[make_staged_file(1, "01")],
        payment_lines=payment_lines,
    )
    resolve_customers(store, CURRENT_RUN)
    assign_payments(store, CURRENT_RUN)

    assert rows(store["receipts"], "caglcash") == [("100",)] * 3
    details = rows(store["cash_details"], "cadamt_gl", "cadglar")
    assert details == [(10, "900"), (40, "3610005"), (60, "3610005")]


def test_rejects_unknown_setting(spark, set_option):
    set_option(SETTINGS_OPTION, '{"areacode": "67"}')
    with pytest.raises(TypeError, match="areacode"):
        Settings.current()
