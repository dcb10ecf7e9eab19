import os
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from cashloom.operators import response_text, shop_reports
from cashloom.operators.lines import explode_file_lines
from cashloom.schemas import TABLES
from cashloom.session import materialize
from cashloom.sources import task_files
from cashloom.sources.landing import (
    BANK_AREA,
    CHUNK_BYTES_OPTION,
    SHOP_AREA,
    LandingTree,
    archive_to_landed_files,
)
from cashloom.sources.named_files import write_text_files
from cashloom.sources.task_files import DRAFT_SUFFIX, write_files
from tests.support.awkward import EdgeCaseExportGenerator
from tests.support.files import make_cash_report
from tests.support.outages import SimulatedCrash
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, rows

ARCHIVE_SCHEMA = TABLES["landing_files"].ddl
TEXT_LINES_SCHEMA = "path string, line_no bigint, line string"


def read_area(tree: LandingTree, area: str = SHOP_AREA):
    return tree.read(tree.listing(area))


def test_archived_files_round_trip_unchanged(spark, tmp_path):
    names = [
        "plain",
        "empty",
        "_a",
        ".b/c",
        "d e%20+#[1]*.gz",
        "a/b/c/d/e",
        "k=v/отчёт",
        "x:y",
    ]
    archive_rows = sorted(
        (
            f"cash/{name}",
            datetime(2024, 12, day),
            b"" if name == "empty" else bytes(range(256)),
        )
        for day, name in enumerate(names, 1)
    )
    files_df = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [*archive_rows, ("bank/other", datetime(2024, 12, 1), b"x")],
    )
    tree = LandingTree(spark, str(tmp_path / "a tree"), arrivals=files_df)
    assert tree.deliver(files_df) == len(names) + 1
    assert rows(read_area(tree), "path", "arrived_at", "content") == archive_rows


def test_arrival_time_is_file_modification_time(landing):
    landing.land("cash/a", b"abc", at=datetime(2024, 12, 3, 4, 5))
    assert rows(landing.listing(SHOP_AREA)) == [
        ("cash/a", datetime(2024, 12, 3, 4, 5), 3)
    ]


def test_nested_directories_are_listed_in_parallel(landing, monkeypatch):
    monkeypatch.setattr(task_files, "FURTHER_FOLDERS", 2)
    paths = sorted(f"cash/center/shop_1/2024/12/{day}/report" for day in range(20))
    for path in paths:
        landing.land(path, b"")
    path_partitions = rows(
        landing.listing(SHOP_AREA).select("path", spark_partition_id())
    )
    assert [path for path, _ in path_partitions] == paths
    assert len({partition_id for _, partition_id in path_partitions}) > 5


def test_missing_area_returns_no_rows(landing):
    assert rows(read_area(landing)) == []


def test_listing_skips_named_pipes_and_leftover_temp_files(landing):
    landing.land(f"cash/center/shop_1/.1{DRAFT_SUFFIX}", make_cash_report(5))
    os.mkfifo(landing.folder / "cash/payments.fifo")
    assert rows(landing.listing(SHOP_AREA)) == []


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7, 25])
def test_chunked_read_preserves_lines_and_line_numbers(
    landing, set_option, piece_bytes
):
    lines = ["a", "", "bc\r", "", "", "d" * 30, "e\rf", "g"]
    for name, line_ending in {"none": "", "lf": "\n", "crlf": "\r\n"}.items():
        landing.land(f"cash/{name}", ("\r\n".join(lines) + line_ending).encode())
    set_option(CHUNK_BYTES_OPTION, piece_bytes)
    chunks_df = read_area(landing)
    assert chunks_df.count() > 3
    actual = rows(
        explode_file_lines(chunks_df, keep_empty=True), "path", "line_no", "raw"
    )
    assert [row[1:] for row in actual] == list(enumerate(lines, 1)) * 3


@pytest.mark.parametrize(
    ("area", "parse"),
    [(SHOP_AREA, shop_reports.checked_lines), (BANK_AREA, response_text.records)],
)
def test_chunked_and_whole_files_parse_identically(
    spark, tmp_path, set_option, any_group_size, area, parse
):
    archive_df = make_df(
        spark, ARCHIVE_SCHEMA, EdgeCaseExportGenerator(seed=2).tables()["landing_files"]
    )
    expected_df = parse(archive_to_landed_files(archive_df))
    tree = LandingTree(spark, str(tmp_path), arrivals=archive_df)
    tree.deliver(archive_df)
    set_option(CHUNK_BYTES_OPTION, 100)
    assert rows(parse(read_area(tree, area)), *expected_df.columns) == rows(expected_df)


def test_file_paths_and_lines_are_each_shuffled_once(landing):
    for name in "abc":
        landing.land(f"cash/center/shop_1/{name}", b"\n" * 2**20)
    plan = get_physical_plan(
        shop_reports.load_log(shop_reports.checked_lines(read_area(landing)))
    )
    before_reading, after_reading = plan.split(") ArrowEvalPython")
    assert before_reading.count(") Exchange") == after_reading.count(") Exchange") == 1


def test_files_excluded_by_routing_are_not_opened(landing):
    landing.land("cash/center/shop_1/wanted", make_cash_report(5))
    landing.land("cash/west/unwanted", make_cash_report(5))
    files_df = read_area(landing)
    (landing.folder / "cash/west/unwanted").unlink()
    assert len(rows(shop_reports.checked_lines(files_df))) == 2


def test_landed_lines_are_not_auto_broadcast(landing):
    landing.land("cash/a", make_cash_report(5))
    lines_df = materialize(explode_file_lines(read_area(landing)))
    assert "Broadcast" not in get_physical_plan(
        lines_df.join(lines_df.select("line_no"), "line_no")
    )


def test_text_files_are_written_in_line_order(spark, tmp_path):
    lines = [("out/long.txt", n, str(n)) for n in range(2000, 0, -1)] + [
        ("short", 1, "")
    ]
    assert (
        write_text_files(
            make_df(spark, TEXT_LINES_SCHEMA, lines).repartition(5), str(tmp_path)
        )
        == 2
    )
    written = {
        path.name: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written == {
        "long.txt": "".join(f"{n}\n" for n in range(1, 2001)),
        "short": "\n",
    }


def test_failed_task_leaves_no_partial_output_file(tmp_path):
    batch = pa.record_batch({"path": ["request"], "content": [b"half "]})

    def yield_then_crash():
        yield batch
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        list(write_files(f"file:{tmp_path}", yield_then_crash()))
    assert not (tmp_path / "request").exists()

    list(write_files(f"file:{tmp_path}", [batch, batch]))
    assert (tmp_path / "request").read_bytes() == b"half half "


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, TEXT_LINES_SCHEMA, [("../escaped", 1, "x"), ("inside", 1, "y")]
    )
    with pytest.raises(OSError, match="1 of 2 files .* lies outside"):
        write_text_files(lines_df, str(tmp_path / "outbox"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["inside"]
