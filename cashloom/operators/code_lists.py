"""Lookups against the small code lists in ``billing_codes``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from cashloom import codes


class LedgerCurrencyError(ValueError):
    """Raised when the code lists do not define exactly one ledger currency."""


def select_code_list(
    billing_codes: DataFrame, kind: str, code_col: str, label_col: str
) -> DataFrame:
    """Return one code list, with its columns aliased to ``code_col`` and ``label_col``."""
    return billing_codes.filter(col("kind") == kind).select(
        col("code").alias(code_col), col("label").alias(label_col)
    )


def with_error_text(df: DataFrame, billing_codes: DataFrame) -> DataFrame:
    """Add ``err_desc``, the description of the bank's ``err_id``; null for an unknown code."""
    return df.join(
        select_code_list(billing_codes, "bank_error", "err_id", "err_desc"),
        "err_id",
        "left",
    )


def with_status_text(df: DataFrame, billing_codes: DataFrame) -> DataFrame:
    """Add the ``description`` of each ``file_status``; null for an unknown status."""
    statuses = select_code_list(
        billing_codes, "file_status", "file_status", "description"
    )
    return df.join(statuses, "file_status", "left")


def get_ledger_currency(billing_codes: DataFrame) -> str:
    """Return the ledger currency code. Raise `LedgerCurrencyError` unless exactly one is set."""
    ledger_currencies = billing_codes.filter(
        (col("kind") == "currency") & array_contains("versions.gl_curr", codes.FLAG)
    )
    rows = ledger_currencies.select("code").take(2)
    if len(rows) != 1:
        raise LedgerCurrencyError(
            f"{'more than one' if rows else 'no'} ledger currency is set"
        )
    return rows[0].code
