from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cashloom.plans.request import (
    create_requests,
    get_created_request_lines,
    write_open_requests,
)
from cashloom.sources.store import Run
from tests.support.tables import (
    CARD_METHOD,
    card,
    make_charge,
    make_customer,
    make_invoice,
    make_request_file,
    rows,
)

RUN = Run(datetime(2003, 2, 5, 23))
OUTCOME_COLUMNS = ["pm_id", "outcome", "code", "fbname"]


@pytest.fixture
def debtors() -> dict[str, list[dict]]:
    return {
        "customers": [make_customer(n, unbilled=50) for n in (11, 21, 31, 41, 51)],
        "payment_methods": [
            *map(card, (11, 21, 31, 41, 51)),
            card(51, seq_id=2, payment_type=-1),
        ],
        "ledger": [
            make_invoice(1, 31, "220.50"),
            make_invoice(2, 11, 120, ohinvtype=2),
            make_invoice(3, 11, 50),
            make_invoice(4, 11, -20, ohstatus="CO"),
            make_invoice(5, 21, 100),
            make_invoice(6, 41, "99.99"),
            make_invoice(7, 51, 500),
        ],
    }


def read_outbox_files(outbox: Path) -> dict[str, str]:
    file_paths = (path for path in outbox.rglob("*") if path.is_file())
    return {
        str(path.relative_to(outbox)): path.read_bytes().decode() for path in file_paths
    }


def test_request_is_recorded_and_written_byte_for_byte(make_store, debtors, tmp_path):
    store = make_store(**debtors)

    requests_df = create_requests(store, str(tmp_path), RUN)

    assert rows(requests_df, *OUTCOME_COLUMNS) == [(2, "created", 0, "BV303601.UMC")]
    # The card numbers are synthetic test data.
    assert read_outbox_files(tmp_path) == {
        "bank/out/BV303601.UMC": "bv303601.umc:3;\n"
        "1:9990020000000011:15000:05022003;\n"
        "2:9990020000000021:10000:05022003;\n"
        "3:9990020000000031:22050:05022003;\n"
        "bv303601.umc:47050:control_group;\n"
    }
    expected_header = (
        1,
        2,
        date(2003, 2, 5),
        1,
        "BV303601.UMC",
        3,
        47050,
        "IV303601.UMC",
        0,
        0,
        None,
    )
    assert rows(store["request_files"]) == [expected_header]
    unsettled_lines = rows(
        store["request_lines"], "file_id", "amount_paid", "err_id", "status"
    )
    assert unsettled_lines == [(1, 0, "0", None)] * 3


def test_retry_is_idempotent_and_new_run_sends_new_request(
    make_store, debtors, tmp_path
):
    store = make_store(**debtors)
    create_requests(store, str(tmp_path), RUN)
    (tmp_path / "bank/out/BV303601.UMC").unlink()

    create_requests(store, str(tmp_path), RUN)
    assert read_outbox_files(tmp_path) == {}

    create_requests(store, str(tmp_path), Run(RUN.at, "second"), threshold=Decimal(200))
    assert list(read_outbox_files(tmp_path)) == ["bank/out/BV303602.UMC"]
    assert rows(store["request_files"], "file_id", "seq_id", "fbcount") == [
        (1, 1, 3),
        (2, 2, 1),
    ]


def test_only_selected_payment_methods_are_charged(make_store, debtors, tmp_path):
    method_with_unbilled = CARD_METHOD | {"pm_id": 1, "card_type": "B"}
    method_without_cardholders = CARD_METHOD | {
        "pm_id": 3,
        "card_type": "M",
        "prgcode": "3",
    }
    store = make_store(
        card_config=[method_with_unbilled, CARD_METHOD, method_without_cardholders],
        **debtors
    )

    requests_df = create_requests(store, str(tmp_path), RUN, methods=[1, 3, 404])

    assert rows(requests_df, *OUTCOME_COLUMNS) == [
        (1, "created", 0, "BB303601.UMC"),
        (3, "empty", 0, None),
        (404, "unknown_method", -1, None),
    ]
    stored_headers = rows(store["request_files"], "finame", "fbcount", "fbamount")
    assert stored_headers == [("IB303601.UMC", 4, 47050 + 9999 + 4 * 5000)]
    assert list(read_outbox_files(tmp_path)) == ["bank/out/BB303601.UMC"]


@pytest.mark.parametrize(
    "obstacle",
    [
        {
            "request_files": [
                make_request_file(n, entdate=RUN.at.date()) for n in range(1, 100)
            ]
        },
        {
            "request_files": [
                make_request_file(1, fbname="BV303601.UMC", entdate=date(1993, 2, 5))
            ]
        },
        {"card_config": [CARD_METHOD | {"fbpath": None}]},
    ],
    ids=["hundredth of the day", "name used ten years ago", "no folder"],
)
def test_request_without_valid_file_name_or_output_dir_is_rejected(
    make_store, debtors, tmp_path, obstacle
):
    store = make_store(**debtors, **obstacle)
    requests_df = create_requests(store, str(tmp_path), RUN)
    assert rows(requests_df, *OUTCOME_COLUMNS) == [(2, "refused", None, None)]
    assert store["request_lines"].isEmpty()
    assert read_outbox_files(tmp_path) == {}


def test_negative_threshold_is_rejected(make_store, tmp_path):
    store = make_store()
    with pytest.raises(ValueError, match="must not be negative"):
        create_requests(store, str(tmp_path), RUN, threshold=Decimal("-0.01"))
    assert store.version == 0


def test_orphaned_line_is_excluded_from_new_request(make_store, debtors, tmp_path):
    store = make_store(request_lines=[make_charge(1, 9, 77, 123456)], **debtors)
    requests_df = create_requests(store, str(tmp_path), RUN)
    assert "123456" not in read_outbox_files(tmp_path)["bank/out/BV303601.UMC"]
    assert rows(
        get_created_request_lines(store, requests_df), "file_id", "line_num"
    ) == [(1, 1), (1, 2), (1, 3)]


def test_rewrites_open_requests_keeping_latest_per_file_name(make_store, tmp_path):
    store = make_store(
        request_files=[
            make_request_file(1),
            make_request_file(2, fbname="BV434001.UMC"),
            make_request_file(3, processed="X"),
            make_request_file(4),
        ],
        request_lines=[
            make_charge(file_id, 7, 11, 100 * file_id) for file_id in (1, 2, 3)
        ],
    )
    assert write_open_requests(store.snapshot, str(tmp_path)).count() == 6
    assert read_outbox_files(tmp_path) == {
        "bank/out/BV434001.UMC": "bv434001.umc:1;\n"
        "7:9990020000000011:200:05122024;\n"
        "bv434001.umc:200:control_group;\n"
    }
