from decimal import Decimal

import pytest

from cashloom.operators.code_lists import LedgerCurrencyError
from cashloom.plans.settle import settle_responses
from tests.support.files import make_response
from tests.support.tables import (
    CARD_METHOD,
    LEDGER_CURRENCY,
    NEXT_RUN,
    CURRENT_RUN,
    make_charge,
    make_customer,
    make_invoice,
    make_request_file,
    response_name,
    rows,
)

RESPONSE_FILE_NAME = response_name(1)


@pytest.fixture
def requested() -> dict[str, list[dict]]:
    return {
        "customers": [
            make_customer(11, cscurbalance=130),
            make_customer(21),
            make_customer(31, cscurbalance=None),
        ],
        "ledger": [
            make_invoice(1, 11, 60),
            make_invoice(2, 11, 70),
            make_invoice(3, 21, 100),
            make_invoice(4, 31, 300),
        ],
        "request_files": [make_request_file(1)],
        "request_lines": [
            make_charge(1, 1, 11, 15000),
            make_charge(1, 2, 21, 10000),
            make_charge(1, 3, 31, 22050),
        ],
    }


def test_posts_charges_not_declined_by_bank(make_store, landing, requested):
    store = make_store(**requested)
    # The card numbers are synthetic.
    response_lines = [
        "iv434001.umc:2;",
        "2:9990020000000021:10000:51;",
        "3:9990020000000031:0:00;",
        "iv434001.umc:10000:control_group;",
    ]
    landing.land("bank/in/20241206/IV434001.UMC", response_lines)

    outcomes_df = settle_responses(store, landing, CURRENT_RUN)

    allocations = rows(outcomes_df, "line_num", "applied", "advance")
    assert allocations == [(1, 130, 20), (2, 0, 0), (3, Decimal("220.50"), 0)]
    request_lines = rows(
        store["request_lines"], "line_num", "amount_paid", "err_id", "status"
    )
    assert request_lines == [
        (1, 15000, "0", "X"),
        (2, 0, "51", "X"),
        (3, 22050, "00", "X"),
    ]
    assert rows(store["request_files"], "ficount", "fiamount", "processed") == [
        (2, 10000, "X")
    ]
    balances = rows(store["customers"], "customer_id", "cscurbalance")
    assert balances == [(11, -20), (21, 0), (31, None)]
    assert rows(
        store["ledger"], "customer_id", "ohopnamt_gl", "ohglar", "reference"
    ) == [
        (11, -20, "2013002", RESPONSE_FILE_NAME),
        (11, 0, "3610005", None),
        (11, 0, "3610005", None),
        (21, 100, "3610005", None),
        (31, Decimal("79.50"), "3610005", None),
    ]
    assert rows(
        store["receipts"], "cachkamt", "cachknum", "caglcash", "cagldis", "causername"
    ) == [
        (150, RESPONSE_FILE_NAME, "2013002", "9999970", "IT"),
        (Decimal("220.50"), RESPONSE_FILE_NAME, "2013002", "9999970", "IT"),
    ]

    receipt_id = store["receipts"].filter("customer_id = 11").first().caxact
    advance_id = store["ledger"].filter("ohstatus = 'CO'").first().ohxact
    amounts = [20] * 6
    discounts = [0] * 3
    currencies = ["UAH"] * 3
    date_fields = [CURRENT_RUN.at, CURRENT_RUN.at.date(), CURRENT_RUN.at.date()]
    null_exchange_fields = [None] * 6
    expected_values = (
        *amounts,
        *discounts,
        *currencies,
        *date_fields,
        *null_exchange_fields,
        1,
    )
    assert store["cash_details"].count() == 4
    assert (receipt_id, receipt_id, advance_id, "9999994", *expected_values) in rows(
        store["cash_details"]
    )


def test_logs_every_file_and_posts_only_first_valid_response(
    make_store, landing, requested
):
    other_card_requests = [
        make_request_file(2, finame="IZ.UMC"),
        make_request_file(3, finame="IM.UMC"),
    ]
    requested["request_files"] += other_card_requests
    config_without_path = CARD_METHOD | {"pm_id": 3, "card_type": "M", "fipath": None}
    store = make_store(card_config=[CARD_METHOD, config_without_path], **requested)
    header, entry, footer = make_response(RESPONSE_FILE_NAME, (2, 10000, "51"))
    # These responses are intentionally corrupted.
    deliveries = [
        ("in/IV999999.UMC", make_response("IV999999.UMC"), "unknown_request", None),
        ("in/IZ.UMC", make_response("IZ.UMC"), "no_config", None),
        ("in/IM.UMC", make_response("IM.UMC"), "bad_path", -12),
        (
            f"inbox/{RESPONSE_FILE_NAME}",
            make_response(RESPONSE_FILE_NAME),
            "misplaced",
            -13,
        ),
        (f"in/empty/{RESPONSE_FILE_NAME}", [], "malformed", None),
        (f"in/short/{RESPONSE_FILE_NAME}", [header, footer], "malformed", None),
        (f"in/cut/{RESPONSE_FILE_NAME}", [header, entry], "malformed", None),
        (
            f"in/header/{RESPONSE_FILE_NAME}",
            [header.upper(), "junk", footer],
            "wrong_name",
            -11,
        ),
        (
            f"in/footer/{RESPONSE_FILE_NAME}",
            [header, entry, f"x{footer}"],
            "wrong_name",
            -11,
        ),
        (
            f"in/token/{RESPONSE_FILE_NAME}",
            [header, entry, f"{footer}:"],
            "bad_token",
            None,
        ),
        (
            f"in/amount/{RESPONSE_FILE_NAME}",
            make_response(RESPONSE_FILE_NAME, (2, 9000, "51")),
            "amount_mismatch",
            None,
        ),
        (
            f"in/sound/{RESPONSE_FILE_NAME}",
            make_response(RESPONSE_FILE_NAME, (2, 9, "51"), (2, 0, ""), (8, 5, "51")),
            "accepted",
            0,
        ),
        (
            f"in/again/{RESPONSE_FILE_NAME}",
            [header, entry, footer],
            "already_processed",
            -14,
        ),
    ]
    for path, response_lines, _, _ in deliveries:
        landing.land(f"bank/{path}", response_lines)

    outcomes_df = settle_responses(store, landing, CURRENT_RUN)

    expected = sorted(
        (f"bank/{path}", result, code) for path, _, result, code in deliveries
    )
    assert rows(store["response_log"], "path", "result", "code") == expected
    assert rows(outcomes_df, "amount_paid", "err_id") == [
        (10000, None),
        (15000, "0"),
        (22050, "0"),
    ]


def test_reprocesses_corrected_file_and_skips_duplicate_delivery(
    make_store, landing, requested
):
    store = make_store(**requested)
    landing.land(f"bank/in/{RESPONSE_FILE_NAME}", make_response(RESPONSE_FILE_NAME)[:1])
    assert settle_responses(store, landing, CURRENT_RUN).isEmpty()
    assert store["receipts"].isEmpty()

    landing.land(f"bank/in/{RESPONSE_FILE_NAME}", make_response(RESPONSE_FILE_NAME))
    assert settle_responses(store, landing, NEXT_RUN).count() == 3

    landing.land(
        f"bank/in/again/{RESPONSE_FILE_NAME}", make_response(RESPONSE_FILE_NAME)
    )
    landing.land("bank/in/not_asked_for", [])
    assert settle_responses(
        store, landing, NEXT_RUN, names=[RESPONSE_FILE_NAME]
    ).isEmpty()
    results = [
        result for _, result in rows(store["response_log"], "arrived_at", "result")
    ]
    assert results == [
        "malformed",
        "accepted",
        "already_processed",
        "already_processed",
    ]
    assert store["receipts"].count() == 3


def test_retries_rejected_file_only_when_requested_by_name(
    make_store, landing, requested
):
    store = make_store(card_config=[], **requested)
    landing.land(f"bank/in/{RESPONSE_FILE_NAME}", make_response(RESPONSE_FILE_NAME))
    settle_responses(store, landing, CURRENT_RUN)
    store.commit(
        CURRENT_RUN.step("repair"), append={"card_config": make_store()["card_config"]}
    )

    assert settle_responses(store, landing, NEXT_RUN).isEmpty()
    assert (
        settle_responses(store, landing, NEXT_RUN, names=[RESPONSE_FILE_NAME]).count()
        == 3
    )
    assert rows(store["response_log"], "result") == [("accepted",), ("no_config",)]


@pytest.mark.parametrize(
    "currencies", [[], [LEDGER_CURRENCY, LEDGER_CURRENCY | {"code": "EUR"}]]
)
def test_posting_requires_exactly_one_ledger_currency(
    make_store, landing, requested, currencies
):
    store = make_store(billing_codes=currencies, **requested)
    landing.land(f"bank/in/{RESPONSE_FILE_NAME}", make_response(RESPONSE_FILE_NAME))
    with pytest.raises(LedgerCurrencyError):
        settle_responses(store, landing, CURRENT_RUN)
    assert store.version == 0
