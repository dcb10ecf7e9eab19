"""Generator for a small synthetic export with frequent edge cases.

Values are sampled from small sets, so ties, duplicates, nulls, dangling references and exactly
matching amounts are common. The data is skewed: one customer has a third of the rows. Landing
files are deliberately malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import files
from tests.support.tables import LEDGER_CURRENCY

_HOT_CUSTOMER_ID = 7
_CUSTOMER_IDS = [-3, 0, *range(1, 40), 2**40]
_FLAGS = ["X", "X", "X", "x", "", None]
_CODES = [f"1.{n}" for n in range(25)] + ["k.1", "K.1", " 1.2", "Ж.7", "", None]
_ENTERED_CODES = [*_CODES, "1.99", "k.2 ", "ж.7", "11", "-", "9.9", "9.9", None, None]
_PHONES = [f"100000{n}" for n in range(10)] + ["12", "", None]
_GROUPS = ["1", "1", "2", "2", "3", "9", None]
_CARD_NUMBERS = [
    f"99900{group}{n:010d}" for group in (1, 1, 2, 2, 3) for n in range(15)
]
_MALFORMED_CARD_NUMBERS = ["999001", " 9990010000000001", "9990", "", None]
_AMOUNTS = [
    Decimal(text) for text in "0 0.01 10 10 20 30 50 99.99 100 100 250 2500 -10".split()
]
_ERROR_CODES = ["0", "00", "5", "05", "51", "ЖЖ", None]
_NAMES = ["Иванов", " Petrenko ", "O'Neil", "é😀" * 30, "", None]
_EDGE_CASE_LINE_NUMBERS = ["", "-1", "+1", "1 2", "00", "1\t"]
_EDGE_CASE_AMOUNTS = [
    ".60",
    "45.",
    "-.5",
    ".",
    "-",
    "2e2",
    "8.125",
    "2 7",
    "123456",
    "",
]
_FOLDERS = ["center/shop_1", "center/shop_2", "center/shop_3", "east/shop_1"]
_OTHER_PATH_TEMPLATES = [
    "center/shop_1/old/{}",
    "Center/shop_1/{}",
    "west/shop_1/{}",
    "{}",
]


class EdgeCaseExportGenerator:
    """Generate the export tables deterministically from a random seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._any = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        methods = self._card_config()
        requests = [
            self._request_file(file_id, self._any(methods)) for file_id in range(1, 50)
        ]
        charges = [
            line for file_id in range(3, 52) for line in self._request_lines(file_id)
        ]
        landing_files = {
            path: self._report(path) for path in map(self._report_path, range(60))
        }
        landing_files |= {
            f"{path}.again": content
            for path, content in list(landing_files.items())[:8]
        }
        landing_files |= dict(
            self._response(n, self._any(requests), charges) for n in range(130)
        )
        return {
            "card_config": methods,
            "billing_codes": self._billing_codes(),
            "customers": [self._customer(customer_id) for customer_id in _CUSTOMER_IDS],
            "payment_methods": self._with_repeats(
                [self._payment_method() for _ in range(260)]
            ),
            "contacts": self._with_repeats([self._contact() for _ in range(120)]),
            "phone_services": self._with_repeats(
                [self._phone_service() for _ in range(40)]
            ),
            "ledger": [self._ledger_row(ohxact) for ohxact in range(-20, 2000, 5)],
            "payment_files": [self._payment_file(file_id) for file_id in range(-2, 90)],
            "payment_lines": self._payment_lines(range(92)),
            "request_files": requests,
            "request_lines": charges,
            "landing_files": [
                {"path": path, "arrived_at": self._moment(), "content": content}
                for path, content in landing_files.items()
            ],
            "receipts": [
                self._receipt(caxact, self._any(charges)) for caxact in range(-3, 300)
            ],
            "cash_details": [
                row for caxact in range(310) for row in self._cash_details(caxact)
            ],
        }

    def _sometimes(self, alternative, default, probability: float = 0.1):
        return alternative if self._random.random() < probability else default

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.sample(rows, len(rows) // 5)

    def _customer_id(self) -> int:
        return self._sometimes(
            _HOT_CUSTOMER_ID, self._any([*_CUSTOMER_IDS, 404]), 1 / 3
        )

    def _day(self) -> date:
        days_ago = self._any(
            [-1, 0, 0, 1, 5, 6, 7, 8, 14, 30, 31, 37, 60, 61, 90, 91, 300, 400]
        )
        return date(2024, 12, 31) - timedelta(days_ago)

    def _moment(self) -> datetime:
        return datetime.fromisoformat(
            f"{self._day()} {self._any(['00:00:00', '23:59:59'])}"
        )

    def _card_config(self) -> list[dict]:
        methods = [
            {
                "pm_id": pm_id,
                "card_type": card_type,
                "card_prefix": f"99900{group}",
                "fbpath": f"bank/out_{card_type}",
                "fipath": f"bank/in_{card_type}",
                "prgcode": group,
                "glacode": self._sometimes(None, f"201300{pm_id}", 0.3),
                "cagldis": "9999970",
            }
            for pm_id, (card_type, group) in enumerate(
                zip("EVBMMCGDAK", "1212231212"), 1
            )
        ]
        for method, column in zip(
            methods[5:], ["fipath", "fbpath", "card_type", "prgcode"]
        ):
            method[column] = None
        return methods

    def _billing_codes(self) -> list[dict]:
        codes_by_kind = {
            "price_group": "1 2 3",
            "bank_error": "0 05 51",
            "file_status": "00 01 10",
        }
        labelled_codes = [
            {
                "kind": kind,
                "code": code,
                "label": self._any([code, "same", None]),
                "versions": [],
            }
            for kind, codes in codes_by_kind.items()
            for code in codes.split()
        ]
        other_currency = {
            "kind": "currency",
            "code": "1",
            "versions": [{"version": 1}, {"gl_curr": "x"}],
        }
        return [*labelled_codes, LEDGER_CURRENCY, other_currency]

    def _customer(self, customer_id: int) -> dict:
        return {
            "customer_id": customer_id,
            "custcode": self._any(_CODES),
            "prgcode": self._any(_GROUPS),
            "cscurbalance": self._any([*_AMOUNTS, None]),
            "paymntresp": "X" if customer_id == _HOT_CUSTOMER_ID else self._any(_FLAGS),
            "parent_id": self._sometimes(
                None, self._any([*_CUSTOMER_IDS, 404, customer_id])
            ),
            "unbilled": self._any([*_AMOUNTS, None]),
        }

    def _payment_method(self) -> dict:
        return {
            "customer_id": self._customer_id(),
            "seq_id": self._any([1, 2, 2, None]),
            "payment_type": self._sometimes(self._any([-1, None]), -4),
            "bankaccno": self._sometimes(
                self._any(_MALFORMED_CARD_NUMBERS), self._any(_CARD_NUMBERS)
            ),
        }

    def _contact(self) -> dict:
        return {
            "customer_id": self._customer_id(),
            "ccseq": self._any([1, 2, 3, None]),
            "cccontract": self._any(_FLAGS),
            "cclname": self._any(_NAMES),
            "ccfname": self._any(_NAMES),
        }

    def _phone_service(self) -> dict:
        phone = self._any(_PHONES)
        return {
            "co_id": self._random.randrange(20),
            "customer_id": self._sometimes(None, self._customer_id(), 0.25),
            "dn_id": self._random.randrange(20),
            "dn_num": None if phone is None else self._sometimes("67", "50") + phone,
            "cs_activ_date": self._sometimes(None, self._day(), 0.3),
            "cs_deactiv_date": self._sometimes(None, self._day(), 0.4),
        }

    def _ledger_row(self, ohxact: int) -> dict:
        status = self._any(["IN"] * 8 + ["CO", "CO", "CM", "in", None])
        amount = self._any(_AMOUNTS) * (-1 if status == "CO" else 1)
        return {
            "ohxact": ohxact,
            "customer_id": self._sometimes(None, self._customer_id(), 0.05),
            "ohstatus": status,
            "ohinvtype": self._sometimes(self._any([2, None]), self._any([5, 8])),
            "ohopnamt_gl": self._sometimes(None, amount),
            "ohopnamt_doc": self._any([amount, Decimal(1), None]),
            "ohglar": self._any(["3610005", "2012010", None]),
            "entdate": self._sometimes(None, self._moment()),
        }

    def _payment_file(self, file_id: int) -> dict:
        return {
            "file_id": file_id,
            "file_name": self._any(["a.txt", "A.txt", ""]),
            "entdate": self._moment(),
            "gl_code": self._any(["2012010", "2062010"]),
            "file_status": self._any(["00", "00", "00", "01", "01", "02", "10", "1"]),
        }

    def _payment_lines(self, file_ids: range) -> list[dict]:
        payments_per_file: list[list[dict]] = [[]]
        for _ in file_ids:
            new_payments = [
                self._payment() for _ in range(self._any([0, 1, 1, 2, 6, 9, 20]))
            ]
            resent_payments = self._any(payments_per_file) + self._any(
                [[], new_payments[:2]]
            )
            payments_per_file.append(
                self._sometimes(resent_payments, new_payments, 0.4)
            )
        return [
            {"file_id": file_id, "line_num": line_num, **payment}
            for file_id, payments in zip(file_ids, payments_per_file)
            for line_num, payment in zip(self._line_numbers(len(payments)), payments)
        ]

    def _line_numbers(self, count: int) -> list[int]:
        return self._random.sample(range(-1, count + 2), count)

    def _payment(self) -> dict:
        return {
            "amount": self._any(_AMOUNTS),
            "phone_number": self._any(_PHONES),
            "custcode": self._any(_ENTERED_CODES),
            "customer_id": self._sometimes(None, self._customer_id(), 0.4),
            "processed": self._sometimes(self._any(_FLAGS), None, 0.2),
        }

    def _request_file(self, file_id: int, method: dict) -> dict:
        seq_id = self._sometimes(1, file_id)
        stem = f"{self._any([method['card_type'], 'V', 'E', 'B'])}4366{seq_id:02d}.UMC"
        return {
            "file_id": file_id,
            "pm_id": self._sometimes(404, method["pm_id"]),
            "entdate": self._day(),
            "seq_id": seq_id,
            "fbname": f"B{stem}",
            "fbcount": self._any([1, 3]),
            "fbamount": 1000,
            "finame": f"I{stem}",
            "ficount": self._any([0, None]),
            "fiamount": self._any([0, None]),
            "processed": self._sometimes(self._any(_FLAGS), None, 0.4),
        }

    def _request_lines(self, file_id: int) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "line_num": line_num,
                "customer_id": self._customer_id(),
                "cardnum": self._any(_CARD_NUMBERS[:2]),
                "amount": (amount := int(self._any(_AMOUNTS) * 100)),
                "entdate": self._day(),
                "amount_paid": self._any([0, amount]),
                "err_id": self._any(_ERROR_CODES),
                "status": self._any(_FLAGS),
            }
            for line_num in self._line_numbers(self._any([0, 1, 3, 10, 25]))
        ]

    def _receipt(self, caxact: int, charge: dict) -> dict:
        shop_line = {
            "payment_file_id": self._any(range(70, 95)),
            "line_num": self._any([1, None]),
        }
        card_line = {
            "request_file_id": charge["file_id"],
            "line_num": charge["line_num"],
        }
        out_of_range_timestamp = datetime(self._any([2021, 2026]), 6, 1)
        return {
            "caxact": caxact,
            "customer_id": self._sometimes(None, self._customer_id()),
            "caentdate": self._sometimes(out_of_range_timestamp, self._moment()),
            "cachkamt": self._payment()["amount"],
            **self._any([shop_line, card_line, shop_line | card_line, {}]),
        }

    def _cash_details(self, caxact: int) -> list[dict]:
        paid_ledger_ids = {
            self._any(range(1500, 2100, 5)) for _ in range(self._any(range(4)))
        }
        return [
            {
                "cadxact": caxact,
                "cadoxact": ohxact,
                "cadamt_gl": self._payment()["amount"],
            }
            for ohxact in sorted(paid_ledger_ids)
        ]

    def _report_path(self, index: int) -> str:
        edge_case_names = [
            "{}.proc",
            "_{}",
            ".{}",
            "a b%20+#[1]*{}.gz",
            "отчёт за декабрь {}.txt",
        ]
        name_template = self._sometimes(
            self._any([*edge_case_names, "payments.fifo"]), "{}.txt", 0.3
        )
        path_template = self._sometimes(
            self._any(_OTHER_PATH_TEMPLATES), self._any(_FOLDERS) + "/{}", 0.15
        )
        return "cash/" + path_template.format(name_template.format(index))

    def _report(self, path: str) -> bytes:
        is_east = "east" in path
        unit = {"2": 3, "3": 4}.get(path.partition("shop_")[2][:1], 1)
        header = files.EAST_HEADER if is_east else files.make_center_header(unit)
        lines = self._sometimes([], [header])
        for _ in range(self._any([0, 2, 5, 20])):
            detail = (files.east_line if is_east else files.center_line)(
                self._sometimes(self._any(_EDGE_CASE_LINE_NUMBERS), len(lines) % 9),
                self._sometimes(
                    self._any(_EDGE_CASE_AMOUNTS), self._any(_AMOUNTS), 0.3
                ),
                self._any(_ENTERED_CODES) or "",
                self._sometimes(
                    self._any(["\t12 x", "100000033", " 1"]), self._any(_PHONES) or ""
                ),
            )
            header_like_detail = f"{detail[:6]}UNIT{unit}{detail[11:]}"
            edge_case_lines = [
                header,
                header_like_detail,
                "",
                "-" * 73,
                f" {detail}",
                detail[:58],
                "\f\x00\r ",
            ]
            lines.append(self._sometimes(self._any(edge_case_lines), detail, 0.25))
        return self._encode(lines)

    def _response(
        self, index: int, request: dict, charges: list[dict]
    ) -> tuple[str, bytes]:
        name = self._sometimes(request["finame"].lower(), request["finame"], 0.03)
        request_lines = [
            line for line in charges if line["file_id"] == request["file_id"]
        ]
        request_lines = [line for line in request_lines if line["line_num"] >= 0] + [
            {"line_num": 77, "amount": 5}
        ]
        entries = [
            self._entry(self._any(request_lines))
            for _ in range(self._any([0, 1, 3, 8]))
        ]
        declared_count = len(entries) + self._sometimes(self._any([-1, 1, 10**14]), 0)
        trailer_suffix = self._any(["control_group;", "", ":", "control group:x", "x;"])
        lines = [
            f"{self._sometimes(name.upper(), name.lower(), 0.05)}:{declared_count};",
            *entries,
            f"{self._sometimes('', name.lower(), 0.05)}:{self._any([0, 0, -5, 1000])}:"
            + self._sometimes("control_group:", trailer_suffix, 0.05),
            *self._sometimes(["", "1::5:51;"], []),
        ]
        folder = self._sometimes(
            self._any(["bank/in", "bank/in_Vx"]), f"bank/in_{name[1]}", 0.05
        )
        content = self._encode(lines)
        truncate_at = self._sometimes(
            self._any([0, len(content) // 2]), len(content), 0.06
        )
        return f"{folder}/{index}/{name}", content[:truncate_at]

    def _entry(self, line: dict) -> str:
        fields = [
            self._sometimes("00", "") + str(line["line_num"]),
            self._sometimes(
                "9" * 17, self._any([*_CARD_NUMBERS[:2], "", "****"]), 0.01
            ),
            self._sometimes(
                self._any([7, "1.5"]), self._any([line["amount"], 0, -1]), 0.04
            ),
            self._any(_ERROR_CODES) or "",
        ]
        return ":".join(map(str, fields)) + self._sometimes("; more: text;", ";")

    def _encode(self, lines: list[str]) -> bytes:
        line_ending = self._any(["\n", "\r\n"])
        final_line_ending = (
            self._any([line_ending, line_ending, "", "\r"]) if lines else ""
        )
        return (line_ending.join(lines) + final_line_ending).encode("cp866")
