"""Row factories for the billing tables, and helpers to write, collect and compare test data."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.queries import sql
from cashloom.schemas import BILLING_TABLES, HISTORY_TABLES
from cashloom.sources.store import Run

EXPORTED_TABLES = BILLING_TABLES | HISTORY_TABLES

CURRENT_RUN = Run(datetime(2024, 12, 31, 23))
NEXT_RUN = Run(datetime(2025, 1, 1, 23))

# Synthetic prefix for tests: no card issuer uses it.
CARD_PREFIX = "999002"

LEDGER_CURRENCY = {
    "kind": "currency",
    "code": "UAH",
    "versions": [{"version": 1, "gl_curr": "X"}],
}
CARD_METHOD = {
    "pm_id": 2,
    "card_type": "V",
    "card_prefix": CARD_PREFIX,
    "fbpath": "bank/out",
    "fipath": "bank/in",
    "prgcode": "2",
    "glacode": "2013002",
    "cagldis": "9999970",
}


def make_card_number(customer_id: int) -> str:
    return f"{CARD_PREFIX}{customer_id:010d}"


def make_customer(customer_id: int, **columns) -> dict:
    defaults = {
        "custcode": f"1.{customer_id}",
        "prgcode": "2",
        "cscurbalance": 0,
        "paymntresp": "X",
    }
    return {"customer_id": customer_id, **defaults, **columns}


def card(customer_id: int, **columns) -> dict:
    defaults = {
        "seq_id": 1,
        "payment_type": -4,
        "bankaccno": make_card_number(customer_id),
    }
    return {"customer_id": customer_id, **defaults, **columns}


def make_invoice(
    ohxact: int, customer_id: int | None, amount: int | str, **columns
) -> dict:
    amounts = dict.fromkeys(["ohopnamt_gl", "ohopnamt_doc"], Decimal(amount))
    defaults = {"ohstatus": "IN", "ohinvtype": 5, "ohglar": "3610005", **amounts}
    return {"ohxact": ohxact, "customer_id": customer_id, **defaults, **columns}


def make_staged_file(file_id: int, file_status: str, **columns) -> dict:
    defaults = {
        "file_name": f"{file_id}.txt",
        "entdate": datetime(2024, 12, 1),
        "gl_code": "2012050",
    }
    return {"file_id": file_id, "file_status": file_status, **defaults, **columns}


def make_staged_line(file_id: int, line_num: int, amount: int | str, **columns) -> dict:
    return {
        "file_id": file_id,
        "line_num": line_num,
        "amount": Decimal(amount),
        **columns,
    }


def response_name(file_id: int) -> str:
    return f"IV4340{file_id:02d}.UMC"


def make_request_file(file_id: int, **columns) -> dict:
    file_names = {
        "fbname": f"BV4340{file_id:02d}.UMC",
        "finame": response_name(file_id),
    }
    totals = dict.fromkeys(["fbcount", "fbamount", "ficount", "fiamount"], 0)
    defaults = {
        "pm_id": 2,
        "entdate": date(2024, 12, 5),
        "seq_id": file_id,
        **file_names,
        **totals,
    }
    return {"file_id": file_id, **defaults, **columns}


def make_charge(
    file_id: int, line_num: int, customer_id: int, amount: int, **columns
) -> dict:
    return {
        "file_id": file_id,
        "line_num": line_num,
        "customer_id": customer_id,
        "cardnum": make_card_number(customer_id),
        "amount": amount,
        "entdate": date(2024, 12, 5),
        "amount_paid": 0,
        "err_id": "0",
        **columns,
    }


def make_receipt(
    caxact: int, customer_id: int | None, amount: int | str, **columns
) -> dict:
    defaults = {"caentdate": datetime(2024, 11, 1), "cachkamt": Decimal(amount)}
    return {"caxact": caxact, "customer_id": customer_id, **defaults, **columns}


def make_cash_detail(caxact: int, ohxact: int, amount: int | str) -> dict:
    return {"cadxact": caxact, "cadoxact": ohxact, "cadamt_gl": Decimal(amount)}


def write_table(path: Path, table_name: str, records: Iterable[dict]) -> None:
    """Write billing table records to a Parquet file. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), _ddl_to_arrow_schema(EXPORTED_TABLES[table_name].ddl)
        ),
        path,
    )


def write_export(export_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all billing tables, empty by default except for one card method and one currency."""
    tables = {
        "card_config": [CARD_METHOD],
        "billing_codes": [LEDGER_CURRENCY],
        **tables,
    }
    for name in EXPORTED_TABLES:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def make_df(
    spark: SparkSession, ddl: str, records: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from tuples or dicts."""
    schema = _ddl_to_arrow_schema(ddl)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, schema), StructType.fromDDL(ddl)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a statement in DuckDB over the billing tables of an export."""
    connection = duckdb.connect(config={"threads": 2})
    for name in EXPORTED_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(statement)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> int:
    """Assert that ``df`` has the same columns and rows as the named SQL; return the row count."""
    cursor = run_sql(data_dir, sql.build_statement(query_name))
    columns = [column[0] for column in cursor.description]
    assert sorted(df.columns) == sorted(columns)
    expected = _to_multiset(cursor.fetchall())
    actual = _to_multiset(df.select(*columns).collect())
    assert (
        actual == expected
    ), f"missing {[*expected - actual][:5]}, unexpected {[*actual - expected][:5]}"
    return actual.total()


def _to_multiset(records: Iterable[Sequence]) -> Counter:
    return Counter(
        tuple(round(value, 10) if isinstance(value, float) else value for value in row)
        for row in records
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
