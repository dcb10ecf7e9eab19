"""Compare every query with its reference SQL on the sample and edge-case exports."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrame

from cashloom.queries import catalog, sql
from cashloom.session import materialize
from tests.support.awkward import EdgeCaseExportGenerator
from tests.support.options import as_if_huge
from tests.support.tables import assert_matches_sql, rows, run_sql, write_export

SEEDS = {"awkward": 1, "as if huge": 5}


@pytest.fixture(scope="module", params=["sample", *SEEDS])
def data_dir(request, spark, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        export_dir = str(request.getfixturevalue("sample_data") / "sf0.01")
    else:
        tables = EdgeCaseExportGenerator(SEEDS[request.param]).tables()
        export_dir = write_export(tmp_path_factory.mktemp("awkward"), **tables)
    with as_if_huge(spark) if request.param == "as if huge" else nullcontext():
        yield export_dir


@pytest.fixture(scope="module")
def started(request, spark, data_dir) -> Iterator[dict[str, Future[DataFrame]]]:
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(query: str) -> DataFrame:
        return materialize(catalog()[query](spark, data_dir))

    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, query) -> DataFrame:
    return started[query].result()


def parametrize_queries(*names: str):
    return pytest.mark.parametrize("query", names)


def highest(data_dir: str, table: str, column: str) -> int:
    return run_sql(data_dir, f"SELECT max({column}) FROM {table}").fetchall()[0][0]


def assert_distinct_above(ids: list[int], lower_bound: int) -> None:
    assert len(set(ids)) == len(ids)
    assert min(ids) > lower_bound


@parametrize_queries(*filter(sql.has_statement, catalog()))
def test_query_matches_reference_sql(result, data_dir, query):
    rows_compared = assert_matches_sql(result, data_dir, query)
    assert rows_compared > 0


@parametrize_queries("assign_payments")
def test_shop_payment_outcomes_and_messages(result, data_dir):
    assert_matches_sql(result.drop("err_message"), data_dir, "shop_line_outcomes")
    receipt_ids = []
    for outcome, customer_id, message in rows(
        result, "outcome", "customer_id", "err_message"
    ):
        if outcome == "refused":
            assert message == f"{customer_id} is not payment responsible"
        elif outcome == "error":
            assert "negative" in message
        else:
            receipt_ids.append(int(message))
    assert_distinct_above(receipt_ids, 0)


@parametrize_queries("record_payment_outcomes")
def test_attempted_lines_are_flagged(result, data_dir):
    assert_matches_sql(result.drop("err_message"), data_dir, "processed_flags")


@pytest.mark.parametrize(
    ("query", "values"),
    [
        ("post_shop_receipts", "shop_receipt_values"),
        ("post_card_receipts", "card_receipt_values"),
    ],
)
def test_receipts_match_sql_and_have_unique_ids(result, data_dir, values):
    assert_matches_sql(result.drop("caxact"), data_dir, values)
    assert_distinct_above([caxact for (caxact,) in rows(result, "caxact")], 0)


@parametrize_queries("book_advances")
def test_advances_match_sql_and_have_new_ledger_ids(result, data_dir):
    assert_matches_sql(result.drop("ohxact"), data_dir, "card_advance_values")
    advance_ids = [ohxact for (ohxact,) in rows(result, "ohxact")]
    assert_distinct_above(advance_ids, highest(data_dir, "ledger", "ohxact"))


@parametrize_queries("build_cash_details")
def test_cash_details_link_receipts_to_invoices_and_advances(result, data_dir):
    assert_matches_sql(
        result.drop("cadxact", "cadoxact"), data_dir, "card_payment_parts"
    )
    allocations = result.collect()
    receipts = {(row.file_id, row.line_num, row.cadxact) for row in allocations}
    assert len(receipts) == len({(row.file_id, row.line_num) for row in allocations})
    assert_distinct_above([cadxact for _, _, cadxact in receipts], 0)
    assert all(
        row.cadoxact == row.invoice_id for row in allocations if row.kind != "advance"
    )
    advance_ids = [row.cadoxact for row in allocations if row.kind == "advance"]
    assert_distinct_above(advance_ids, highest(data_dir, "ledger", "ohxact"))


@parametrize_queries("ingest_new_files")
def test_streaming_ingest_matches_sql_and_assigns_new_file_ids(result, data_dir):
    assert_matches_sql(result.drop("file_id"), data_dir, "accepted_details")
    headers = set(rows(result, "path", "header_line_no", "file_id"))
    assert len(headers) == len({(path, line_no) for path, line_no, _ in headers})
    file_ids = [file_id for _, _, file_id in headers]
    assert_distinct_above(file_ids, highest(data_dir, "payment_files", "file_id"))
