from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error

from cashloom.schemas import TABLES
from cashloom.sources import store as store_module
from cashloom.sources.snapshot import (
    DELETED_COLUMN,
    FILE_PATH_COLUMN,
    Snapshot,
    read_base_rows,
)
from cashloom.sources.store import Store, open_tables
from tests.support.tables import NEXT_RUN, CURRENT_RUN, make_df, make_invoice, rows


@pytest.fixture
def store(make_store) -> Store:
    return make_store(ledger=[make_invoice(1, 1, 10), make_invoice(2, 1, 20)])


def make_invoices_df(store: Store, amounts: dict[int, int]) -> DataFrame:
    invoices = [make_invoice(ohxact, 1, amount) for ohxact, amount in amounts.items()]
    return make_df(store.spark, TABLES["ledger"].ddl, invoices)


def read_ledger_amounts(store: Store, version: int | None = None) -> list[tuple]:
    """Reopen the store and return the ledger IDs and open amounts visible to other readers."""
    return rows(
        Store(store.spark, store.root, version)["ledger"], "ohxact", "ohopnamt_gl"
    )


def get_active_files(store: Store) -> set[tuple]:
    return set(
        rows(
            read_base_rows(
                store.spark,
                "ledger",
                store.snapshot.files["ledger"],
                [FILE_PATH_COLUMN],
            )
        )
    )


def test_commit_appends_merges_and_keeps_earlier_versions_readable(store):
    append_df = make_invoices_df(store, {3: 30})
    merge_df = make_invoices_df(store, {2: 0, 4: 40})
    store.commit(CURRENT_RUN, append={"ledger": append_df}, merge={"ledger": merge_df})
    assert read_ledger_amounts(store) == [(1, 10), (2, 0), (3, 30), (4, 40)]
    assert read_ledger_amounts(store, version=0) == [(1, 10), (2, 20)]
    assert open_tables(store.spark, store.root)["ledger"].count() == 4


@pytest.mark.parametrize("max_changed_rows", [0, 2, 100])
def test_later_merges_update_and_delete_rows(store, monkeypatch, max_changed_rows):
    monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", max_changed_rows)
    store.commit(CURRENT_RUN, merge={"ledger": make_invoices_df(store, {2: 5, 3: 30})})
    changes_df = make_invoices_df(store, {1: 0, 2: 1}).withColumn(
        DELETED_COLUMN, col("ohxact") == 1
    )
    store.commit(NEXT_RUN, merge={"ledger": changes_df})
    assert read_ledger_amounts(store) == [(2, 1), (3, 30)]


def test_large_merge_rewrites_only_affected_files(store, monkeypatch, tmp_path):
    monkeypatch.setattr(store_module, "MAX_CHANGED_ROWS", 0)
    store = Store.create(str(tmp_path / "100% of Ann's books"), store.snapshot)
    store.commit(
        CURRENT_RUN, append={"ledger": make_invoices_df(store, {3: 30, 4: 40})}
    )
    files_before = get_active_files(store)
    store.commit(NEXT_RUN, merge={"ledger": make_invoices_df(store, {4: 0})})
    assert read_ledger_amounts(store) == [(1, 10), (2, 20), (3, 30), (4, 0)]
    assert len(files_before & get_active_files(store)) == 2

    # The replaced file is not opened again, so corrupting it must not affect reads.
    ((replaced_uri,),) = files_before - get_active_files(store)
    Path(unquote(urlparse(replaced_uri).path)).write_bytes(b"made-up damage")
    assert read_ledger_amounts(store) == [(1, 10), (2, 20), (3, 30), (4, 0)]


def test_merge_writes_incrementally_until_change_folder_limit(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    row_counts = []
    for batch, changes in enumerate([{1: 9, 2: 19}, {1: 8}, {1: 7}]):
        store.commit(
            replace(CURRENT_RUN, batch=batch),
            merge={"ledger": make_invoices_df(store, changes)},
        )
        folders = store.snapshot.files["ledger"].changes
        row_counts.append(
            [store.spark.read.parquet(folder).count() for folder in folders]
        )
    assert row_counts == [[2], [2, 1], [2]]
    assert read_ledger_amounts(store) == [(1, 7), (2, 19)]


def test_last_id_is_scanned_once_then_tracked_in_commits(store, monkeypatch):
    assert store.snapshot.last_id("ledger") == 2
    store.commit(CURRENT_RUN, append={"ledger": make_invoices_df(store, {70: 1})})
    store.commit(NEXT_RUN, merge={"ledger": make_invoices_df(store, {1: 0, 80: 1})})
    store.compact(["ledger"])
    monkeypatch.delattr(Snapshot, "__getitem__")
    assert Store(store.spark, store.root).snapshot.last_id("ledger") == 80


def test_commit_is_idempotent_per_run_and_batch(store):
    for batch in (0, 0, 1, 0, 1):
        reopened_store = Store(store.spark, store.root)
        append_df = make_invoices_df(store, {3 + batch: 30})
        reopened_store.commit(
            replace(CURRENT_RUN, batch=batch), append={"ledger": append_df}
        )
    assert read_ledger_amounts(store) == [(1, 10), (2, 20), (3, 30), (4, 30)]


def test_failed_commit_leaves_tables_unchanged(store):
    failing_df = store["ledger"].withColumn("ohglar", raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        store.commit(
            CURRENT_RUN,
            append={"ledger": failing_df},
            merge={"ledger": make_invoices_df(store, {1: 0})},
        )
    assert read_ledger_amounts(store) == [(1, 10), (2, 20)]
    assert not store.is_done(CURRENT_RUN)


def test_stale_writer_cannot_commit(store):
    stale_store = Store(store.spark, store.root)
    store.commit(CURRENT_RUN, merge={"ledger": make_invoices_df(store, {1: 0})})
    with pytest.raises(FileExistsError):
        stale_store.commit(NEXT_RUN, merge={"ledger": make_invoices_df(store, {2: 0})})
    assert read_ledger_amounts(store) == [(1, 0), (2, 20)]


def test_store_opens_latest_version_by_default(store):
    for batch in range(12):
        store.commit(replace(CURRENT_RUN, batch=batch))
        assert Store(store.spark, store.root).version == batch + 1


def test_compaction_preserves_rows_and_run_history(store):
    append_df = make_invoices_df(store, {3: 30})
    merge_df = make_invoices_df(store, {1: 0})
    store.commit(CURRENT_RUN, append={"ledger": append_df}, merge={"ledger": merge_df})
    store.compact(["ledger", "receipts"])
    assert read_ledger_amounts(store) == [(1, 0), (2, 20), (3, 30)]
    assert len({Path(file).parent for file in store["ledger"].inputFiles()}) == 1
    assert store.is_done(CURRENT_RUN)


def test_creating_existing_store_or_opening_missing_store_raises(store, tmp_path):
    with pytest.raises(FileExistsError):
        Store.create(store.root, store.snapshot)
    with pytest.raises(FileNotFoundError):
        Store(store.spark, str(tmp_path))


def test_parquet_files_use_zstd_compression(store):
    store.commit(CURRENT_RUN, append={"ledger": make_invoices_df(store, {3: 30})})
    files = Path(urlparse(store.root).path).rglob("*.parquet")
    non_empty_footers = [
        footer for footer in map(pq.read_metadata, files) if footer.num_rows
    ]
    assert {
        footer.row_group(0).column(0).compression for footer in non_empty_footers
    } == {"ZSTD"}
