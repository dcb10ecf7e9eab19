from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

from cashloom.operators.layouts import LAYOUTS, parse_layouts
from cashloom.plans.load import ingest_cash_files
from cashloom.sources.landing import CHUNK_BYTES_OPTION
from tests.support.files import (
    WEST_LAYOUT,
    make_center_header,
    center_line,
    make_cash_report,
)
from tests.support.tables import (
    NEXT_RUN,
    CURRENT_RUN,
    rows,
    make_staged_file,
    make_staged_line,
)

# Synthetic reports, written as literals so that they do not depend on the parser's field offsets.
CENTER_REPORT = """\
      UNIT1  daily cash report                                          *
-------------------------------------------------------------------------
|   1|Иванов              |1.42                |  50 1000042|    150.50 |
|   2|Петров              |                    |  50 1000007|     20.00 |
|   3|Сидоров             |1.9                 |  00 1000009|      5.00 |
|   4|Коваль              |1.10                |  50 1000010|    12x.00 |
""".splitlines()
EAST_REPORT = """\
         daily cash report                       till 33                   *
    1 : Ivanov                     :1.42      :1000042 mobile            :               :  75.25:
    2 : Petrov                     :1.7       :501000007                 :               :  10.00:
""".splitlines()

CENTER = "cash/center/shop_1/a_rather_long_name.txt"
EAST = "cash/east/shop_1/e.txt"
PAYMENT_COLUMNS = ["file_id", "line_num", "custcode", "phone_number", "amount"]


def test_every_line_is_staged_or_accounted_for(make_store, landing):
    store = make_store(
        payment_files=[make_staged_file(40, "02")],
        payment_lines=[make_staged_line(40, 1, 9)],
    )
    landing.land(EAST, EAST_REPORT)
    landing.land(CENTER, CENTER_REPORT)

    loaded_df = ingest_cash_files(store, landing, CURRENT_RUN)

    assert rows(loaded_df, *PAYMENT_COLUMNS) == [
        (41, 1, "1.42", "1000042", Decimal("75.25")),
        (42, 1, "1.42", "1000042", Decimal("150.50")),
        (42, 2, None, "1000007", 20),
    ]
    existing_row = (40, 1, None, None, 9)
    assert rows(store["payment_lines"], *PAYMENT_COLUMNS) == [
        existing_row,
        *rows(loaded_df, *PAYMENT_COLUMNS),
    ]
    assert [row[:5] for row in rows(store["payment_files"])] == [
        (40, "40.txt", datetime(2024, 12, 1), "2012050", "02"),
        (41, "e.txt", CURRENT_RUN.at, "2062010", "00"),
        (42, "a_rather_long_n", CURRENT_RUN.at, "2012010", "00"),
    ]
    assert rows(store["bad_lines"].drop("run_id")) == [
        (CENTER, 6, "bad_amount", CENTER_REPORT[5]),
        (EAST, 3, "long_phone", EAST_REPORT[2]),
    ]
    assert rows(store["discarded_lines"], "path", "line_no") == [
        (CENTER, 2),
        (CENTER, 5),
    ]
    assert rows(store["load_log"].drop("run_id")) == [
        (CENTER, 6, 1, 2, 1, 2, Decimal("170.50"), "warning"),
        (EAST, 3, 1, 1, 1, 0, Decimal("75.25"), "warning"),
    ]


def test_assigns_details_to_preceding_header_and_keeps_first_valid_line_per_number(
    make_store, landing
):
    store = make_store()
    lines = [
        center_line(1, 1),
        make_center_header(),
        center_line(1, "x"),
        center_line(1, 2),
    ]
    landing.land(
        CENTER, [*lines, center_line("001", 3), make_center_header(), center_line(1, 4)]
    )

    loaded_df = ingest_cash_files(store, landing, CURRENT_RUN)

    assert rows(loaded_df, "file_id", "amount") == [(1, 2), (2, 4)]
    reasons = rows(store["bad_lines"], "line_no", "reason")
    assert reasons == [(1, "no_header"), (3, "bad_amount"), (5, "repeated_line")]


def test_next_file_id_ignores_orphaned_lines(make_store, landing):
    orphaned_lines = [make_staged_line(41, 1, 8), make_staged_line(41, 7, 9)]
    store = make_store(
        payment_files=[make_staged_file(40, "02")], payment_lines=orphaned_lines
    )
    landing.land(CENTER, make_cash_report(5))
    assert rows(
        ingest_cash_files(store, landing, CURRENT_RUN), "file_id", "amount"
    ) == [(41, 5)]
    assert rows(store["payment_lines"], "line_num", "amount") == [(1, 5), (7, 9)]


def test_skipped_large_files_are_never_opened(make_store, landing, set_option):
    set_option(CHUNK_BYTES_OPTION, 100)
    for path in (CENTER, f"{CENTER}.proc", "cash/west/shop_1/monday"):
        landing.land(path, make_cash_report(1, 2, 3))
    with patch.object(landing, "read", wraps=landing.read) as read_spy:
        assert ingest_cash_files(make_store(), landing, CURRENT_RUN).count() == 3
    assert [rows(call.args[0], "path") for call in read_spy.call_args_list] == [
        [(CENTER,)]
    ]


def test_invalid_files_do_not_block_valid_files(make_store, landing):
    store = make_store()
    landing.land("cash/center/shop_1/empty", b"")
    landing.land("cash/center/shop_1/good", make_cash_report(5))
    landing.land("cash/center/shop_1/good.proc", make_cash_report(5))
    landing.land("cash/center/shop_1/junk", bytes(range(256)))
    landing.land("cash/center/shop_2/from_another_shop", make_cash_report(5))

    assert (
        ingest_cash_files(store, landing, CURRENT_RUN, keep_discards=False).count() == 1
    )

    outcomes = [outcome for _, outcome in rows(store["load_log"], "path", "outcome")]
    assert outcomes == ["failed", "clean", "failed", "failed"]
    assert store["discarded_lines"].isEmpty()


def test_next_run_loads_only_new_reports_and_those_with_newly_added_layout(
    make_store, landing
):
    store = make_store()
    landing.land("cash/center/shop_1/monday", make_cash_report(5))
    landing.land(
        "cash/west/shop_1/monday", ["# till 1", " 1;1.42;1000042;  7.00", "  ;total"]
    )
    assert rows(
        ingest_cash_files(store, landing, CURRENT_RUN), "file_id", "amount"
    ) == [(1, 5)]
    assert rows(store["skipped_reports"], "source") == [("west/shop_1",)]

    landing.land("cash/center/shop_1/tuesday", make_cash_report(5))
    assert rows(
        ingest_cash_files(store, landing, CURRENT_RUN), "file_id", "amount"
    ) == [(1, 5)]

    layouts = [*LAYOUTS, *parse_layouts(WEST_LAYOUT)]
    loaded_df = ingest_cash_files(store, landing, NEXT_RUN, layouts=layouts)
    assert rows(loaded_df, "file_id", "gl_code", "amount") == [
        (2, "2042010", 7),
        (3, "2012010", 5),
    ]
    assert store["payment_lines"].count() == 3
