"""Status and result codes shared by the billing system and the bank."""

from dataclasses import dataclass
from decimal import Decimal

# A flag column is set only when it holds exactly this value.
FLAG = "X"

# Statuses of a staged shop file.
FILE_LOADED = "00"
FILE_CHECKED = "01"
FILE_PROCESSED = "02"
FILE_DUPLICATE = "10"

# Ledger row statuses.
INVOICE = "IN"
ADVANCE = "CO"

# Default minimum debt to charge to a card; can be overridden per run.
DEBIT_THRESHOLD = Decimal("100.00")

# Result codes for debit requests and bank responses. Other results have no code.
REQUEST_RESULT_CODES = {
    "created": 0,
    "empty": 0,
    "unknown_method": -1,
    "unwritable": -12,
}
RESPONSE_RESULT_CODES = {
    "accepted": 0,
    "posting_failed": -1,
    "wrong_name": -11,
    "bad_path": -12,
    "misplaced": -13,
    "unreadable": -13,
    "already_processed": -14,
}


@dataclass(frozen=True)
class ReceiptKind:
    """Classification of a cash receipt in the billing system."""

    catype: int
    careasoncode: int
    carem: str
    causername: str | None = None


CARD_RECEIPT = ReceiptKind(1, 17, "Automatic card payment", "IT")
SHOP_PAYMENT_RECEIPT = ReceiptKind(1, 17, "Automatic payment")
SHOP_ADVANCE_RECEIPT = ReceiptKind(3, 19, "Automatic advance")
