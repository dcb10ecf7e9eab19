import pytest

from cashloom.cli import main
from cashloom.queries import card_requests
from cashloom.sources.store import Store
from tests.support.files import WEST_LAYOUT, make_cash_report, make_response
from tests.support.tables import (
    CURRENT_RUN,
    card,
    make_customer,
    make_invoice,
    rows,
    write_export,
    write_table,
)


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_collects_debt_end_to_end(spark, command, landing, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        customers=[make_customer(1, cscurbalance=100)],
        payment_methods=[card(1)],
        ledger=[make_invoice(1, 1, 100)],
    )
    store_root = tmp_path / "store"
    layouts_path = tmp_path / "layouts.json"
    layouts_path.write_text(WEST_LAYOUT)
    store_args = ["--store", store_root]
    landing_args = ["--landing", landing.folder]
    run_args = [*store_args, "--run", "2024-12-31T23:00"]
    command("init", "--data-dir", export_dir, "--into", store_root)

    landing.land("cash/west/shop_1/a", ["#", " 1;1.1 ;       ; 10.00"])
    command(
        "load",
        *run_args,
        *landing_args,
        "--layouts",
        layouts_path,
        "--no-keep-discards",
    )
    landing.land("cash/center/shop_1/b", make_cash_report(20))
    command("watch-reports", *store_args, *landing_args)
    for step in ("check", "resolve", "assign"):
        command(step, *run_args)
    command(
        "request",
        *run_args,
        "--outbox",
        tmp_path / "outbox",
        "--methods",
        2,
        "--threshold",
        50,
    )
    command("resend", *store_args, "--outbox", tmp_path / "again")
    sent, resent = (
        tmp_path / folder / "bank/out/BV436601.UMC" for folder in ("outbox", "again")
    )
    assert sent.read_bytes() == resent.read_bytes()
    landing.land("bank/in/IV436601.UMC", make_response("IV436601.UMC"))
    command("settle", *run_args, *landing_args)
    command("compact", *store_args, "--tables", "ledger")

    store = Store(spark, str(store_root))
    assert rows(store["receipts"], "cachkamt") == [(10,), (20,), (70,)]
    assert rows(store["ledger"], "ohopnamt_gl") == [(0,)]
    command(
        "reconcile", *store_args, "--since", 0, "--output", tmp_path / "differences"
    )
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()
    command(
        "show",
        *store_args,
        "--table",
        "ledger",
        "--version",
        0,
        "--output",
        tmp_path / "old",
    )
    assert rows(spark.read.parquet(str(tmp_path / "old")), "ohopnamt_gl") == [(100,)]


def test_follow_streams_feed_in_micro_batches(spark, command, make_store, tmp_path):
    store = make_store(customers=[make_customer(1)], payment_methods=[card(1)])
    for ohxact in (1, 2):
        write_table(
            tmp_path / f"ledger/{ohxact}.parquet",
            "ledger",
            [make_invoice(ohxact, 1, 60)],
        )
    feed_args = ["--feed", tmp_path, "--files-per-batch", 1]
    command("follow", "--store", store.root, "--job", "candidates", *feed_args)
    updated_store = Store(spark, store.root)
    assert rows(updated_store["debit_candidates"], "customer_id", "debt") == [(1, 120)]
    assert updated_store.version == 2


def test_named_query_respects_as_of_date(spark, command, tmp_path):
    export_dir = write_export(
        tmp_path, ledger=[make_invoice(1, 1, 5, entdate=CURRENT_RUN.at)]
    )
    query_args = ["query", "--name", "receivables_aging", "--data-dir", export_dir]
    command(*query_args, "--as-of", "2025-02-15", "--output", tmp_path / "later")
    command(*query_args, "--output", tmp_path / "now")
    for name, expected in {"later": (0, 5), "now": (5, 0)}.items():
        aging_df = spark.read.parquet(str(tmp_path / name))
        assert rows(aging_df, "days_0_30", "days_31_60") == [expected]


def test_audit_filters_by_report_type_and_price_group(
    spark, command, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.01"
    output_dir = tmp_path / "audit"
    filter_args = ["--report-type", "C", "--prgcode", 1]
    command("audit", "--data-dir", data_dir, *filter_args, "--output", output_dir)
    all_rows = rows(card_requests.audit_customers(spark, str(data_dir)))
    expected = [row for row in all_rows if row[:2] == ("C", "1")]
    assert rows(spark.read.parquet(str(output_dir))) == expected != []


def test_request_report_shows_one_file_in_line_order(
    spark, command, sample_data, capsys
):
    data_dir = sample_data / "sf0.01"
    line_keys = [
        row[:2] for row in card_requests.request_report(spark, str(data_dir)).collect()
    ]
    assert line_keys == sorted(line_keys)

    file_id = line_keys[-1][0]
    command("request-report", "--data-dir", data_dir, "--file-id", file_id)
    output_rows = [line.split("|") for line in capsys.readouterr().out.splitlines()]
    output_keys = [
        (int(cells[1]), int(cells[2])) for cells in output_rows[3:] if len(cells) > 2
    ]
    assert output_keys == [key for key in line_keys if key[0] == file_id][:20]
