"""Partitioned and unpartitioned exports produce the same results, with or without compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cashloom.plans.nightly import daily_close
from cashloom.queries import card_responses, streams
from cashloom.queries.rehearsal import restore_landing_tree, create_scratch_store
from cashloom.session import new_scratch_path
from cashloom.sources import store as store_module
from tests.support.awkward import EdgeCaseExportGenerator
from tests.support.tables import CURRENT_RUN, assert_matches_sql, rows, write_export

PARTITION_COLUMNS = {
    "ledger": ["ohstatus", "ohinvtype"],
    "customers": ["paymntresp"],
    "payment_files": ["file_status"],
    "payment_lines": ["processed"],
    "request_files": ["pm_id"],
    "request_lines": ["status"],
    "receipts": ["catype"],
    "cash_details": ["gl_currency"],
}


def run_nightly_and_collect(
    spark: SparkSession, data_dir: str
) -> dict[str, list[tuple]]:
    """Run the daily close and collect its summary and every table it changes."""
    store = create_scratch_store(spark, data_dir)
    landing = restore_landing_tree(store.snapshot)
    outbox = new_scratch_path(spark, "outbox")
    summary = rows(daily_close(store, landing, outbox, CURRENT_RUN))
    return {"summary": summary} | {
        name: rows(store[name]) for name in PARTITION_COLUMNS
    }


@pytest.fixture(scope="module")
def flat(spark, tmp_path_factory) -> str:
    tables = EdgeCaseExportGenerator(seed=4).tables()
    # A partition directory name cannot represent an empty string.
    for name, columns in PARTITION_COLUMNS.items():
        for row in tables[name]:
            row.update({column: None for column in columns if row.get(column) == ""})
    return write_export(tmp_path_factory.mktemp("flat"), **tables)


@pytest.fixture(scope="module")
def partitioned(flat, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("partitioned")
    for file in Path(flat).iterdir():
        pq.write_to_dataset(
            pq.read_table(file),
            export_dir / file.name,
            PARTITION_COLUMNS.get(file.stem),
        )
    return str(export_dir)


@pytest.fixture(scope="module")
def flat_night(spark, flat) -> dict[str, list[tuple]]:
    return run_nightly_and_collect(spark, flat)


@pytest.mark.parametrize("fold", [False, True])
def test_daily_close_matches_unpartitioned_results(
    spark, partitioned, flat_night, monkeypatch, fold
):
    if fold:
        monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", 0)
    assert run_nightly_and_collect(spark, partitioned) == flat_night


@pytest.mark.parametrize(
    "query", [card_responses.update_invoices, streams.stream_assign_payments]
)
def test_queries_match_reference_sql_after_compaction(
    spark, flat, partitioned, monkeypatch, query
):
    monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", 0)
    assert assert_matches_sql(query(spark, partitioned), flat, query.__name__) > 0
