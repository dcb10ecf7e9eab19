"""Fixed-width layouts of shop reports. Positions are 1-based byte offsets."""

import json
from dataclasses import dataclass

# The fields of a payment line.
FIELDS = ("line_num", "custcode", "phone_number", "amount")


@dataclass(frozen=True)
class CharCheck:
    """A check that ``char`` is present or absent at ``position``. Short lines are space-padded."""

    position: int
    char: str
    present: bool = True


@dataclass(frozen=True)
class FieldSpan:
    """The inclusive start and end positions of a field."""

    first: int
    last: int


@dataclass(frozen=True)
class DetailFormat:
    """The character checks that identify a payment line, and the positions of its fields."""

    marks: tuple[CharCheck, ...]
    line_num: FieldSpan
    custcode: FieldSpan
    phone_number: FieldSpan
    amount: FieldSpan
    phone_in_free_text: bool = False


@dataclass(frozen=True)
class Layout:
    """The cash account, header checks and payment line format for one landing folder."""

    source: str
    gl_code: str
    header: tuple[CharCheck, ...]
    detail: DetailFormat


# Built-in shop report formats and their general ledger cash accounts.
CENTER_DETAIL = DetailFormat(
    marks=(
        CharCheck(1, "|"),
        CharCheck(7, " ", present=False),
        CharCheck(51, "0", present=False),
        CharCheck(62, " "),
    ),
    line_num=FieldSpan(3, 5),
    custcode=FieldSpan(28, 47),
    phone_number=FieldSpan(54, 60),
    amount=FieldSpan(62, 71),
)
EAST_DETAIL = DetailFormat(
    marks=(CharCheck(7, ":"), CharCheck(8, " ")),
    line_num=FieldSpan(3, 5),
    custcode=FieldSpan(37, 46),
    phone_number=FieldSpan(48, 73),
    amount=FieldSpan(91, 97),
    phone_in_free_text=True,
)
CENTER_1 = Layout(
    "center/shop_1", "2012010", (CharCheck(7, "U"), CharCheck(11, "1")), CENTER_DETAIL
)
CENTER_2 = Layout(
    "center/shop_2", "2012050", (CharCheck(7, "U"), CharCheck(11, "3")), CENTER_DETAIL
)
CENTER_3 = Layout(
    "center/shop_3", "2012020", (CharCheck(7, "U"), CharCheck(11, "4")), CENTER_DETAIL
)
EAST_1 = Layout(
    "east/shop_1", "2062010", (CharCheck(55, "3"), CharCheck(56, "3")), EAST_DETAIL
)

LAYOUTS = (CENTER_1, CENTER_2, CENTER_3, EAST_1)


def parse_layouts(json_text: str) -> list[Layout]:
    """Parse report layouts from a JSON array of objects such as::

        {"source": "west/shop_1", "gl_code": "2042010",
         "header": [[1, "#"]], "detail": [[4, ";"], [3, " ", false]],
         "line_num": [1, 3], "custcode": [5, 20], "phone_number": [22, 28], "amount": [30, 38]}

    ``header`` and ``detail`` list `CharCheck` arguments. ``phone_in_free_text`` is an optional
    boolean that defaults to false.
    """
    return [
        Layout(
            entry["source"],
            entry["gl_code"],
            header=tuple(CharCheck(*check) for check in entry["header"]),
            detail=DetailFormat(
                marks=tuple(CharCheck(*check) for check in entry["detail"]),
                phone_in_free_text=entry.get("phone_in_free_text", False),
                **{field: FieldSpan(*entry[field]) for field in FIELDS},
            ),
        )
        for entry in json.loads(json_text)
    ]
