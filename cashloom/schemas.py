"""Schemas and keys of every table that the library reads or writes.

Monetary amounts are ``decimal(18,2)`` in major units, except in requests and bank files, where
they are ``bigint`` in minor units.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's DDL schema and optional merge key for upserts.

    Jobs generate new IDs for the ``serial`` column. Files are sorted by the ``clustered`` column
    to enable data skipping on range filters.
    """

    ddl: str
    key: tuple[str, ...] = ()
    serial: str | None = None
    clustered: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(column.split(maxsplit=1) for column in self.ddl.split(", "))


# Source tables from the billing system. Trailing lineage columns record the source report line in
# the two staging tables, and the originating run in request_lines. They are null for rows created
# outside this library.
BILLING_TABLES = {
    "landing_files": Table("path string, arrived_at timestamp_ntz, content binary"),
    "payment_files": Table(
        "file_id bigint, file_name string, entdate timestamp_ntz, gl_code string, "
        "file_status string, path string, header_line_no bigint, run_id string",
        key=("file_id",),
    ),
    "payment_lines": Table(
        "file_id bigint, line_num bigint, amount decimal(18,2), phone_number string, "
        "custcode string, customer_id bigint, processed string, err_message string, "
        "line_no bigint",
        key=("file_id", "line_num"),
        clustered="file_id",
    ),
    "request_files": Table(
        "file_id bigint, pm_id bigint, entdate date, seq_id int, fbname string, fbcount bigint, "
        "fbamount bigint, finame string, ficount bigint, fiamount bigint, processed string",
        key=("file_id",),
    ),
    "request_lines": Table(
        "file_id bigint, line_num bigint, customer_id bigint, cardnum string, amount bigint, "
        "entdate date, amount_paid bigint, err_id string, status string, requested_by string",
        key=("file_id", "line_num"),
        clustered="file_id",
    ),
    "ledger": Table(
        "ohxact bigint, customer_id bigint, ohstatus string, ohinvtype int, "
        "ohopnamt_gl decimal(18,2), ohopnamt_doc decimal(18,2), ohglar string, "
        "reference string, entdate timestamp_ntz",
        key=("ohxact",),
        serial="ohxact",
        clustered="customer_id",
    ),
    "customers": Table(
        "customer_id bigint, custcode string, prgcode string, cscurbalance decimal(18,2), "
        "paymntresp string, parent_id bigint, unbilled decimal(18,2)",
        key=("customer_id",),
        clustered="customer_id",
    ),
    "payment_methods": Table(
        "customer_id bigint, seq_id int, payment_type int, bankaccno string"
    ),
    "contacts": Table(
        "customer_id bigint, ccseq int, cccontract string, cclname string, ccfname string"
    ),
    "phone_services": Table(
        "co_id bigint, customer_id bigint, dn_id bigint, dn_num string, cs_activ_date date, "
        "cs_deactiv_date date"
    ),
    "card_config": Table(
        "pm_id bigint, card_type string, card_prefix string, fbpath string, fipath string, "
        "prgcode string, glacode string, cagldis string"
    ),
    "billing_codes": Table(
        "kind string, code string, label string, "
        "versions array<struct<version:int,gl_curr:string>>"
    ),
}

# Posting history. Jobs append to these tables, which start empty unless included in an export.
# Each receipt references the shop payment line or request line that it was posted from.
HISTORY_TABLES = {
    "receipts": Table(
        "caxact bigint, customer_id bigint, caentdate timestamp_ntz, cachknum string, "
        "cachkamt decimal(18,2), caglcash string, cagldis string, catype int, carem string, "
        "causername string, careasoncode int, payment_file_id bigint, request_file_id bigint, "
        "line_num bigint, run_id string",
        serial="caxact",
    ),
    "cash_details": Table(
        "cadxact bigint, cadassocxact bigint, cadoxact bigint, cadglar string, "
        "cadamt_doc decimal(18,2), cadamt_gl decimal(18,2), cadamt_pay decimal(18,2), "
        "cadcuramt_doc decimal(18,2), cadcuramt_gl decimal(18,2), cadcuramt_pay decimal(18,2), "
        "caddisamt_doc decimal(18,2), caddisamt_gl decimal(18,2), caddisamt_pay decimal(18,2), "
        "payment_currency string, document_currency string, gl_currency string, "
        "cadexpconvdate_exchange timestamp_ntz, cadconvdate_exchange_gl date, "
        "cadconvdate_exchange_doc date, cadglar_exchange string, cadjcid_exchange bigint, "
        "glacode_diff string, jobcost_id_diff bigint, cadamt_exchange_gl decimal(18,2), "
        "taxamt_diff_gl decimal(18,2), rec_version int"
    ),
}

# Job output tables, initially empty.
JOB_TABLES = {
    "reversals": Table(
        "caxact bigint, customer_id bigint, reason string, amount decimal(18,2), "
        "restored decimal(18,2), unplaced decimal(18,2), run_id string"
    ),
    "failed_items": Table(
        "kind string, item string, error string, run_id string", key=("kind", "item")
    ),
    "journal": Table(
        "channel string, account string, debit decimal(18,2), credit decimal(18,2), run_id string"
    ),
    "load_log": Table(
        "path string, lines_read bigint, headers bigint, loaded bigint, bad bigint, "
        "discarded bigint, amount decimal(18,2), outcome string, run_id string"
    ),
    "skipped_reports": Table(
        "path string, source string, run_id string", key=("path",)
    ),
    "bad_lines": Table(
        "path string, line_no bigint, reason string, line string, run_id string"
    ),
    "discarded_lines": Table("path string, line_no bigint, line string, run_id string"),
    "duplicate_log": Table(
        "file_id bigint, file_status string, amount decimal(18,2), quantity bigint, "
        "kept_file_id bigint, run_id string"
    ),
    "payer_log": Table(
        "file_id bigint, line_num bigint, customer_id bigint, matched_by string, run_id string"
    ),
    "shop_outcomes": Table(
        "file_id bigint, line_num bigint, customer_id bigint, amount decimal(18,2), "
        "outcome string, applied decimal(18,2), advance decimal(18,2), err_message string, "
        "run_id string"
    ),
    "request_log": Table(
        "pm_id bigint, outcome string, code int, file_id bigint, seq_id int, fbname string, "
        "finame string, fbcount bigint, fbamount bigint, run_id string"
    ),
    "response_log": Table(
        "path string, arrived_at timestamp_ntz, file_id bigint, result string, code int, "
        "run_id string"
    ),
    "card_outcomes": Table(
        "file_id bigint, line_num bigint, customer_id bigint, amount_paid bigint, err_id string, "
        "applied decimal(18,2), advance decimal(18,2), caxact bigint, run_id string"
    ),
    "resolved_payments": Table(
        "path string, line_no bigint, amount decimal(18,2), customer_id bigint, matched_by string"
    ),
    "suspense_payments": Table(
        "path string, line_no bigint, amount decimal(18,2), custcode string, phone_number string"
    ),
    "section_verdicts": Table(
        "path string, line_no bigint, amount decimal(18,2), quantity bigint, file_status string, "
        "first_path string, first_line_no bigint"
    ),
    "daily_cash_totals": Table(
        "arrival_date date, gl_code string, reports bigint, payments bigint, "
        "amount decimal(18,2), bad bigint",
        key=("arrival_date", "gl_code"),
    ),
    "debit_candidates": Table(
        "pm_id bigint, customer_id bigint, cardnum string, debt decimal(18,2), ledger_rows bigint",
        key=("pm_id", "customer_id", "cardnum"),
    ),
    "response_arrivals": Table(
        "finame string, arrival_date date, deliveries bigint, first_arrival timestamp_ntz"
    ),
    "request_verdicts": Table(
        "file_id bigint, finame string, entdate date, deliveries bigint, "
        "first_arrival timestamp_ntz, verdict string",
        key=("file_id",),
    ),
}

TABLES = BILLING_TABLES | HISTORY_TABLES | JOB_TABLES
