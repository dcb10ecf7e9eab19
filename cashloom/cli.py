"""Command-line interface: ``python -m cashloom <command>``.

Each command calls one library function, and each option maps to the parameter of the same name.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import cashloom
from cashloom.operators.layouts import LAYOUTS, Layout, parse_layouts
from cashloom.plans import journal, load, nightly, request, reverse, settle, shop_cash
from cashloom.queries import card_requests, catalog
from cashloom.queries.rehearsal import get_business_run, business_time_at
from cashloom.reports import controls
from cashloom.schemas import JOB_TABLES, TABLES
from cashloom.session import build_session
from cashloom.sources.landing import LandingTree
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store
from cashloom.streaming import bank, shop
from cashloom.streaming.batches import Pace, read_table_stream

# Streaming jobs that read from tables: job name -> (start function, source tables).
_TABLE_STREAMS = {
    "assign": (shop.assign_payments, ["payment_lines"]),
    "resolve": (shop.resolve_customers, ["landing_files"]),
    "duplicates": (shop.flag_duplicates, ["landing_files"]),
    "totals": (shop.total_daily_cash, ["landing_files"]),
    "candidates": (bank.list_debit_candidates, ["ledger"]),
    "answers": (bank.watch_requests, ["request_files", "landing_files"]),
}


def create_store(
    spark: SparkSession, data_dir: str, into: str, also: Sequence[str] = ()
) -> None:
    """Create a store from an export of the billing tables, without moving or modifying it."""
    Store.create(into, Snapshot.of_folder(spark, data_dir, also))


def resend(store: Store, outbox: str) -> DataFrame:
    """Rewrite the file for every request that is still awaiting a response."""
    return request.write_open_requests(store.snapshot, outbox)


def watch_reports(
    store: Store, landing: LandingTree, layouts: Sequence[Layout] = LAYOUTS, **pace: Any
) -> StreamingQuery:
    """Ingest shop reports as they arrive."""
    return shop.ingest_new_files(store, landing, Pace(**pace), layouts)


def watch_responses(store: Store, landing: LandingTree, **pace: Any) -> StreamingQuery:
    """Settle bank responses as they arrive."""
    return bank.settle_responses(store, landing, Pace(**pace))


def follow(store: Store, job: str, feed: str, **pace: Any) -> StreamingQuery:
    """Run a streaming job on table rows that arrive as Parquet files."""
    start_stream, tables = _TABLE_STREAMS[job]
    sources = [
        read_table_stream(store.spark, name, f"{feed}/{name}", Pace(**pace))
        for name in tables
    ]
    return start_stream(store, *sources, Pace(**pace))


def show_table(store: Store, table: str, version: int | None = None) -> DataFrame:
    """Read a stored table at the given version, or the latest by default."""
    return Store(store.spark, store.root, version)[table]


def reconcile(store: Store, since: int) -> DataFrame:
    """List customers whose receipt, cash detail, ledger and balance changes do not reconcile."""
    baseline = Store(store.spark, store.root, since).snapshot
    return controls.reconcile_postings(baseline, store.snapshot).filter("NOT agrees")


def compact(store: Store, tables: Sequence[str]) -> None:
    """Compact tables fragmented by many small commits."""
    store.compact(tables)


def run_query(
    spark: SparkSession, name: str, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a report or dry-run a job by name, without modifying the data."""
    with business_time_at(spark, as_of or get_business_run(spark).at):
        return catalog()[name](spark, data_dir)


def business_time(text: str) -> Run:
    """Parse an ISO timestamp into a run with that business time."""
    return Run(datetime.fromisoformat(text))


def layouts_file(path: str) -> list[Layout]:
    """Merge the built-in layouts with those in a JSON file, which override them per folder."""
    layouts = [*LAYOUTS, *parse_layouts(Path(path).read_text(encoding="utf-8"))]
    return list({layout.source: layout for layout in layouts}.values())


_OPTIONS: dict[str, dict[str, Any]] = {
    "store": {"required": True, "help": "folder of the stored tables"},
    "landing": {
        "required": True,
        "help": "folder tree in which reports and responses land",
    },
    "outbox": {
        "required": True,
        "help": "folder under which request files are written",
    },
    "data_dir": {
        "required": True,
        "help": "an export of the billing tables, or a store",
    },
    "into": {"required": True, "help": "folder for the new store"},
    "also": {
        "nargs": "+",
        "choices": JOB_TABLES,
        "help": "job tables that the export has too",
    },
    "run": {
        "required": True,
        "type": business_time,
        "help": "business time of the run, such as 2024-12-31T23:00; repeat it to resume the run",
    },
    "layouts": {"type": layouts_file, "help": "JSON file with further report layouts"},
    "keep_discards": {
        "action": argparse.BooleanOptionalAction,
        "help": "store the lines that are neither header nor payment; on by default",
    },
    "skip_stray_ids": {
        "action": "store_true",
        "help": "pass over new file ids that lines without a header already have",
    },
    "against_history": {
        "action": "store_true",
        "help": "also compare with files checked before",
    },
    "use_file_account": {
        "action": "store_true",
        "help": "post cash to each report's own account",
    },
    "methods": {
        "type": int,
        "nargs": "+",
        "help": "card methods to charge; all by default",
    },
    "threshold": {"type": Decimal, "help": "least debt to charge; 100.00 by default"},
    "names": {
        "nargs": "+",
        "help": "responses to settle, by name; all new ones by default",
    },
    "job": {"required": True, "choices": _TABLE_STREAMS},
    "feed": {
        "required": True,
        "help": "folder with a subfolder of Parquet files for each table",
    },
    "interval": {
        "help": 'keep running, such as every "1 minute"; by default stop when done'
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
    "report_type": {
        "help": "G for foreign prefixes, C for foreign groups; both by default"
    },
    "prgcode": {"help": "the price group to audit; all by default"},
    "file_id": {"type": int, "help": "the request to list; all by default"},
    "name": {"required": True, "choices": catalog(), "metavar": "QUERY"},
    "as_of": {"type": datetime.fromisoformat, "help": "business time of the query"},
    "table": {"required": True, "choices": TABLES, "metavar": "TABLE"},
    "tables": {"nargs": "+", "required": True, "choices": TABLES, "metavar": "TABLE"},
    "version": {"type": int, "help": "version of the store; the latest by default"},
    "since": {
        "required": True,
        "type": int,
        "help": "version of the store to compare with",
    },
}

# Command name -> (handler function, parameters supplied by the CLI).
_COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "init": (create_store, ["spark", "data_dir", "into", "also"]),
    "load": (
        load.ingest_cash_files,
        ["store", "landing", "run", "layouts", "keep_discards", "skip_stray_ids"],
    ),
    "check": (shop_cash.check_duplicate_files, ["store", "run", "against_history"]),
    "resolve": (shop_cash.resolve_customers, ["store", "run"]),
    "assign": (shop_cash.assign_payments, ["store", "run", "use_file_account"]),
    "request": (
        request.create_requests,
        ["store", "outbox", "run", "methods", "threshold", "skip_stray_ids"],
    ),
    "resend": (resend, ["store", "outbox"]),
    "settle": (settle.settle_responses, ["store", "landing", "run", "names"]),
    "shop-cash": (nightly.shop_cash_end_to_end, ["store", "landing", "run", "layouts"]),
    "close": (
        nightly.daily_close,
        ["store", "landing", "outbox", "run", "layouts", "threshold"],
    ),
    "retry": (
        nightly.retry_failed_items,
        ["store", "landing", "outbox", "run", "layouts", "threshold"],
    ),
    "reverse": (reverse.reverse_wrong_receipts, ["store", "run"]),
    "journal": (journal.journalize, ["store", "run"]),
    "watch-reports": (
        watch_reports,
        ["store", "landing", "layouts", "interval", "files_per_batch"],
    ),
    "watch-responses": (
        watch_responses,
        ["store", "landing", "interval", "files_per_batch"],
    ),
    "follow": (follow, ["store", "job", "feed", "interval", "files_per_batch"]),
    "audit": (
        card_requests.audit_customers,
        ["spark", "data_dir", "report_type", "prgcode"],
    ),
    "request-report": (card_requests.request_report, ["spark", "data_dir", "file_id"]),
    "query": (run_query, ["spark", "name", "data_dir", "as_of"]),
    "show": (show_table, ["store", "table", "version"]),
    "reconcile": (reconcile, ["store", "since"]),
    "compact": (compact, ["store", "tables"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then show the first rows of its result or write it in full as Parquet."""
    arguments = vars(_build_parser().parse_args(argv))
    handler, parameters = _COMMANDS[arguments.pop("command")]
    output_path = arguments.pop("output", None)
    config = dict(option.split("=", 1) for option in arguments.pop("conf", []))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(cashloom.__name__).setLevel(logging.INFO)

    spark = spark or build_session(config=config)
    if "spark" in parameters:
        arguments["spark"] = spark
    if "store" in parameters:
        arguments["store"] = Store(spark, arguments["store"])
    if "landing" in parameters:
        arguments["landing"] = LandingTree(spark, arguments["landing"])

    result = handler(**arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=cashloom.__name__, description=cashloom.__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, parameters) in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        # Suppress omitted options so that the handler's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for parameter in parameters:
            if parameter != "spark":
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            metavar="NAME=VALUE",
            help="a Spark option; may be repeated",
        )
    return parser
