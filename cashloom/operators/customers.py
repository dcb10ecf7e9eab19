"""Selection of current records from customers' payment method and contact history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from cashloom.functions.columns import is_flagged
from cashloom.operators.joins import skew_aware_join
from cashloom.settings import Settings


def get_latest_methods(payment_methods: DataFrame) -> DataFrame:
    """Return each customer's methods with the highest ``seq_id``, of any type, including ties."""
    return _filter_to_max_sequence(payment_methods, "seq_id", among=payment_methods)


def get_current_contacts(contacts: DataFrame) -> DataFrame:
    """Return all contacts, flagged or not, that share the latest contract contact's ``ccseq``."""
    return _filter_to_max_sequence(
        contacts, "ccseq", among=contacts.filter(is_flagged("cccontract"))
    )


def get_latest_contract_contacts(contacts: DataFrame) -> DataFrame:
    """Return each customer's latest contract contacts, including ties."""
    return get_current_contacts(contacts.filter(is_flagged("cccontract")))


def card_prefix(card_number_col: str) -> Column:
    """Extract the issuer prefix from a card number column."""
    return substring(card_number_col, 1, Settings.current().card_prefix_length)


def find_eligible_cards(
    customers: DataFrame, payment_methods: DataFrame, card_config: DataFrame
) -> DataFrame:
    """Return the cards that each method may debit, as (pm_id, customer_id, cardnum, unbilled).

    The card must be the customer's latest payment method and match the configured prefix, and the
    customer must be in the configured price group.
    """
    cards = (
        get_latest_methods(payment_methods)
        .filter(col("payment_type") == Settings.current().card_payment_type)
        .selectExpr("customer_id", "bankaccno AS cardnum")
        .distinct()
        .withColumn("card_prefix", card_prefix("cardnum"))
    )
    cardholders = skew_aware_join(cards, customers, "customer_id", "inner")
    return cardholders.join(card_config, ["prgcode", "card_prefix"]).select(
        "pm_id", "customer_id", "cardnum", "unbilled"
    )


def with_responsible(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``responsible``: whether the row's customer exists and is responsible for payment."""
    payers = customers.filter(is_flagged("paymntresp")).selectExpr(
        "customer_id", "true AS responsible"
    )
    return skew_aware_join(df, payers, "customer_id").fillna(False, "responsible")


def _filter_to_max_sequence(
    df: DataFrame, sequence_col: str, among: DataFrame
) -> DataFrame:
    # Unlike a ranking window, this avoids shuffling all of a customer's rows to a single task.
    max_sequences = among.groupBy("customer_id").agg(
        F.max(sequence_col).alias(sequence_col)
    )
    return skew_aware_join(
        df, max_sequences, ["customer_id", sequence_col], "left_semi"
    )
