"""General ledger journal entries for posted payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.money import total


class UnbalancedJournalError(ValueError):
    """Raised when a channel's debits and credits do not balance."""


def build_journal(debits: DataFrame, credits: DataFrame) -> DataFrame:
    """Sum (channel, account, debit) and (channel, account, credit) rows by channel and account."""
    return (
        debits.unionByName(credits, allowMissingColumns=True)
        .fillna("unknown", "account")
        .groupBy("channel", "account")
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
        .filter("debit != 0 OR credit != 0")
    )


def require_balanced(entries: DataFrame) -> None:
    """Raise `UnbalancedJournalError` unless each channel's debits equal its credits."""
    balances = entries.groupBy("channel").agg(expr("sum(debit - credit) AS difference"))
    mismatch = balances.filter("difference != 0").first()
    if mismatch is not None:
        raise UnbalancedJournalError(
            f"{mismatch.channel} debits exceed credits by {mismatch.difference}"
        )
