"""Builders for synthetic shop reports and bank responses, plus a local landing zone."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from cashloom.sources.landing import BANK_AREA, SHOP_AREA, LandingTree

EAST_HEADER = (
    "         daily cash report                       till 33                   *"
)

# Custom report layout for a source folder with no built-in layout.
WEST_LAYOUT = """[{
    "source": "west/shop_1", "gl_code": "2042010",
    "header": [[1, "#"]], "detail": [[3, ";"], [2, " ", false]],
    "line_num": [1, 2], "custcode": [4, 7], "phone_number": [9, 15], "amount": [17, 22]
}]"""


def make_center_header(unit: int = 1) -> str:
    return f"      UNIT{unit}  daily cash report"


def center_line(number: object, amount: object, code: str = "", phone: str = "") -> str:
    return f"| {number:>3}|{'Плательщик':<20}|{code:<20}|  50 {phone:<7}|{amount:>10} |"


def east_line(number: object, amount: object, code: str = "", phone: str = "") -> str:
    return f"  {number:>3} : {'Payer':<27}:{code:<10}:{phone:<26}:{'':<15}:{amount:>7}:"


def make_cash_report(*amounts: int | str, code: str = "1.1") -> list[str]:
    """Build a report for center/shop_1 with one valid payment per amount."""
    return [
        make_center_header(),
        *(center_line(n, amount, code) for n, amount in enumerate(amounts, 1)),
    ]


def make_response(name: str, *entries: tuple[int, int, str]) -> list[str]:
    """Build a well-formed bank response from (line number, unpaid amount, error code) entries."""
    return [
        f"{name.lower()}:{len(entries)};",
        *(
            f"{line_num}::{unpaid}:{error_code};"
            for line_num, unpaid, error_code in entries
        ),
        f"{name.lower()}:{sum(unpaid for _, unpaid, _ in entries)}:control_group;",
    ]


def encode(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode("cp866")


class LocalLandingZone(LandingTree):
    """Local landing zone where file arrival times are one minute apart by default."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, str(folder))
        self.folder = folder
        self.now = datetime(2024, 12, 10)

    def land(
        self, path: str, content: list[str] | bytes, at: datetime | None = None
    ) -> None:
        self.now += timedelta(minutes=1)
        target = self.folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content if isinstance(content, bytes) else encode(content))
        timestamp = (at or self.now).timestamp()
        os.utime(target, (timestamp, timestamp))

    @contextmanager
    def unopenable(self, *paths: str) -> Iterator[None]:
        """Temporarily move the given files so they cannot be opened but still appear in listings."""
        listings = {area: self.listing(area) for area in (SHOP_AREA, BANK_AREA)}
        temp_paths = {
            self.folder / path: self.folder / f"away-{n}"
            for n, path in enumerate(paths)
        }
        for original_path, temp_path in temp_paths.items():
            original_path.rename(temp_path)
        with patch.object(self, "listing", listings.get):
            yield
        for original_path, temp_path in temp_paths.items():
            temp_path.rename(original_path)
