"""Tests for the cost of merges that exceed MAX_CHANGED_ROWS and rewrite the base files."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cashloom.operators import marks
from cashloom.sources import store as store_module
from cashloom.sources.snapshot import DELETED_COLUMN
from cashloom.sources.store import Store
from tests.support.plans import count_parquet_scans, stored_plans
from tests.support.tables import NEXT_RUN, CURRENT_RUN, make_invoice, rows

INVOICE_IDS = range(3_000)


@pytest.fixture
def store(make_store, monkeypatch) -> Store:
    monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", 500)
    return make_store(
        ledger=[make_invoice(ohxact, ohxact % 11, 10) for ohxact in INVOICE_IDS]
    )


def make_open_amount_updates(store: Store, condition: str, amount: int) -> DataFrame:
    return store["ledger"].filter(condition).withColumn("ohopnamt_gl", lit(amount))


def test_only_keys_and_row_positions_are_shuffled(spark, store):
    with stored_plans(spark) as plans:
        store.commit(
            CURRENT_RUN,
            merge={"ledger": make_open_amount_updates(store, "ohxact % 3 = 0", 0)},
        )
    shuffles = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffles
    assert not any("ohopnamt_gl" in columns for columns in shuffles)


def test_rewrite_scans_table_once_for_keys_and_once_to_copy_rows(spark, store):
    with stored_plans(spark) as plans:
        store.commit(
            CURRENT_RUN,
            merge={"ledger": make_open_amount_updates(store, "ohxact % 3 = 1", 0)},
        )
    _, *rewrite_plans = plans
    assert count_parquet_scans("/ledger.parquet", rewrite_plans) == 2


def test_rewrite_handles_null_and_duplicate_keys(make_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", 1)
    store = make_store(
        ledger=[make_invoice(ohxact, 1, 10) for ohxact in (None, 1, 2, 2, 3, 3)]
    )
    store.commit(
        CURRENT_RUN, merge={"ledger": make_open_amount_updates(store, "ohxact = 1", 7)}
    )
    store.commit(
        NEXT_RUN,
        merge={
            "ledger": make_open_amount_updates(store, "ohxact = 3 OR ohxact IS NULL", 3)
        },
    )
    assert not store.snapshot.files["ledger"].changes
    expected = [(None, 3), (None, 10), (1, 7), (2, 10), (2, 10), (3, 3), (3, 3)]
    assert rows(store["ledger"], "ohxact", "ohopnamt_gl") == expected


@pytest.mark.parametrize("max_blocks", [0, 100])
def test_rewrite_replaces_only_changed_rows(store, monkeypatch, max_blocks):
    monkeypatch.setattr(marks, "MAX_BROADCAST_BLOCKS", max_blocks)
    small_merge_df = make_open_amount_updates(store, "ohxact % 7 = 0", 7).withColumn(
        DELETED_COLUMN, expr("ohxact % 2 = 0")
    )
    large_merge_df = make_open_amount_updates(store, "ohxact % 3 = 0", 3)
    store.commit(CURRENT_RUN, merge={"ledger": small_merge_df})
    store.commit(NEXT_RUN, merge={"ledger": large_merge_df})
    assert not store.snapshot.files["ledger"].changes
    expected = {n: 10 if n % 7 else 7 for n in INVOICE_IDS if n % 14} | dict.fromkeys(
        INVOICE_IDS[::3], 3
    )
    assert rows(store["ledger"], "ohxact", "ohopnamt_gl") == sorted(expected.items())


def test_changed_rows_are_written_once(spark, store):
    store.commit(
        CURRENT_RUN,
        merge={"ledger": make_open_amount_updates(store, "ohxact % 3 = 0", 0)},
    )
    assert spark.read.parquet(f"{store.root}/ledger/v*").count() == len(INVOICE_IDS)
