"""Referential integrity and uniqueness checks for constraints that Parquet does not enforce."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from cashloom.sources.snapshot import Snapshot


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the key column of the target table."""

    table: str
    column: str
    target: str
    target_key: str

    def audit(self, tables: Snapshot) -> DataFrame:
        key_counts = tables[self.table].groupBy(col(self.column).alias("value")).count()
        target_keys = tables[self.target].select(col(self.target_key).alias("target"))
        joined = key_counts.join(target_keys, col("value") == col("target"), "left")
        orphan_count = expr("IF(value IS NOT NULL AND target IS NULL, count, 0)")
        return _summarize_violations(
            joined, self.table, self.column, "orphan", orphan_count
        )


@dataclass(frozen=True)
class UniqueKey:
    """A column that must be unique, across the table or per group of ``within`` columns."""

    table: str
    column: str
    within: tuple[str, ...] = ()

    def audit(self, tables: Snapshot) -> DataFrame:
        key_cols = [*self.within, self.column]
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
        duplicates = expr(f"IF({key_not_null}, count - 1, 0)")
        key_counts = tables[self.table].groupBy(*key_cols).count()
        return _summarize_violations(
            key_counts, self.table, self.column, "repeated", duplicates
        )


RULES = (
    ForeignKey("ledger", "customer_id", "customers", "customer_id"),
    ForeignKey("payment_methods", "customer_id", "customers", "customer_id"),
    ForeignKey("contacts", "customer_id", "customers", "customer_id"),
    ForeignKey("phone_services", "customer_id", "customers", "customer_id"),
    ForeignKey("payment_lines", "customer_id", "customers", "customer_id"),
    ForeignKey("request_lines", "customer_id", "customers", "customer_id"),
    ForeignKey("customers", "parent_id", "customers", "customer_id"),
    ForeignKey("payment_lines", "file_id", "payment_files", "file_id"),
    ForeignKey("request_lines", "file_id", "request_files", "file_id"),
    UniqueKey("customers", "custcode"),
    UniqueKey("request_files", "finame"),
    UniqueKey("payment_methods", "seq_id", within=("customer_id",)),
    UniqueKey("contacts", "ccseq", within=("customer_id",)),
)


def audit(tables: Snapshot) -> DataFrame:
    """Return one row per rule with its violation count and the table's row count."""
    return reduce(DataFrame.unionByName, (rule.audit(tables) for rule in RULES))


def _summarize_violations(
    key_counts: DataFrame, table: str, column: str, kind: str, violations: Column
) -> DataFrame:
    return key_counts.select(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(kind).alias("kind"),
        zeroifnull(F.sum(violations)).alias("violations"),
        zeroifnull(F.sum("count")).alias("table_rows"),
    )
