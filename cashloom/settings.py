"""Configuration that varies between billing systems.

Settings are stored in the Spark session config, so all jobs, streams and reports in an application
share the same values.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

# Session config key: a JSON object that overrides the defaults of `Settings` fields.
SETTINGS_OPTION = "spark.cashloom.settings"


@dataclass(frozen=True)
class Settings:
    """Settings for payment matching and posting.

    ``area_code``: the area code that shops omit when entering a phone number.
    ``payable_invoice_types``: the invoice types that payments can settle.
    ``shop_cash_account``, ``shop_discount_account``, ``advance_account``: general ledger accounts.
    ``card_payment_type``, ``card_prefix_length``: used to identify a card and its issuer.
    ``unbilled_usage_method``: the card payment method that also collects unbilled usage.
    ``keep_zero_allocations``: whether a payment that is exactly used up by settling an invoice
    still produces a zero-amount cash detail for the next invoice.
    """

    area_code: str = "50"
    payable_invoice_types: Sequence[int] = (5, 8)
    shop_cash_account: str = "2012010"
    shop_discount_account: str = "9999984"
    advance_account: str = "9999994"
    card_payment_type: int = -4
    card_prefix_length: int = 6
    unbilled_usage_method: int = 1
    keep_zero_allocations: bool = True

    @classmethod
    def current(cls) -> "Settings":
        """Load the settings from the active Spark session."""
        return cls(**json.loads(SparkSession.active().conf.get(SETTINGS_OPTION, "{}")))

    def apply(self, spark: SparkSession) -> None:
        """Save these settings to the session config, for all queries built afterwards."""
        spark.conf.set(SETTINGS_OPTION, json.dumps(asdict(self)))
