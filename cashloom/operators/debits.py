"""Calculation of card charges and registration of the corresponding debit requests."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dayofyear,
    explode,
    expr,
    format_string,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from cashloom import codes
from cashloom.functions.columns import map_values
from cashloom.functions.money import to_money, money_or_zero, to_minor
from cashloom.operators.identifiers import max_id_subquery
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.running import with_row_number
from cashloom.settings import Settings

# Bank file name format: direction letter, card type, last digit of the year, three-digit day of
# the year, two-digit daily sequence number, suffix.
REQUEST_LETTER = "B"
RESPONSE_LETTER = "I"
MAX_DAILY_SEQUENCE = 99
FILE_SUFFIX = ".UMC"


def with_card_debt(cards: DataFrame, ledger_debts: DataFrame) -> DataFrame:
    """Add ``debt`` to eligible cards: ledger debt, plus unbilled usage if the method charges it."""
    collects_usage = col("pm_id") == Settings.current().unbilled_usage_method
    unbilled_usage = when(collects_usage, col("unbilled"))
    return skew_aware_join(cards, ledger_debts, "customer_id").withColumn(
        "debt", to_money(money_or_zero("debt") + money_or_zero(unbilled_usage))
    )


def build_charges(
    card_debts: DataFrame, threshold: Decimal = codes.DEBIT_THRESHOLD
) -> DataFrame:
    """Return card debts at or above the threshold, with the ``amount`` to charge in minor units."""
    if threshold < 0:
        raise ValueError(f"the threshold must not be negative, got {threshold}")
    return card_debts.filter(col("debt") >= threshold).withColumn(
        "amount", to_minor("debt")
    )


def select_methods(
    card_config: DataFrame, method_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the config of the given methods (default: all); ``known`` is false if unconfigured."""
    configured = card_config.withColumn("known", lit(True))
    if method_ids is None:
        return configured
    id_array = lit(sorted(set(method_ids))).cast("array<bigint>")
    requested = card_config.sparkSession.range(1).select(
        explode(id_array).alias("pm_id")
    )
    return requested.join(configured, "pm_id", "left").fillna(False, "known")


def with_next_sequence(
    methods: DataFrame, request_files: DataFrame, today: date
) -> DataFrame:
    """Add ``entdate`` and ``seq_id``, the method's next daily request sequence number."""
    daily_counts = (
        request_files.filter(col("entdate") == today).groupBy("pm_id").count()
    )
    return (
        methods.join(daily_counts, "pm_id", "left")
        .withColumns(
            {"entdate": lit(today), "seq_id": (zeroifnull("count") + 1).cast("int")}
        )
        .drop("count")
    )


def with_file_names(requests: DataFrame) -> DataFrame:
    """Add ``fbname`` and ``finame``, derived from ``card_type``, ``entdate`` and ``seq_id``."""
    year_digit = year("entdate") % 10
    day_of_year = dayofyear("entdate")
    digits = format_string("%d%03d%02d", year_digit, day_of_year, "seq_id")
    stem = concat("card_type", digits, lit(FILE_SUFFIX))
    return requests.withColumns(
        {
            "fbname": concat(lit(REQUEST_LETTER), stem),
            "finame": concat(lit(RESPONSE_LETTER), stem),
        }
    )


def compute_control_totals(lines: DataFrame, key: str) -> DataFrame:
    """Return the count (``fbcount``) and total (``fbamount``) of the charges per ``key``."""
    return lines.groupBy(key).agg(
        count("*").alias("fbcount"), F.sum("amount").alias("fbamount")
    )


def register_requests(
    methods: DataFrame,
    charges: DataFrame,
    request_files: DataFrame,
    today: date,
    unwritable_method_ids: Sequence[int] = (),
) -> DataFrame:
    """Return one request per method, with its ``outcome``, ``code``, id, file names and totals.

    A request is ``refused`` if it has no valid, unused file name or no output path. Methods in
    ``unwritable_method_ids`` get the ``unwritable`` outcome and no file id.
    """
    existing_names = request_files.selectExpr("fbname", "true AS taken").distinct()
    candidates = (
        with_file_names(with_next_sequence(methods, request_files, today))
        .join(compute_control_totals(charges, "pm_id"), "pm_id", "left")
        .join(existing_names, "fbname", "left")
        .fillna(0, ["fbcount", "fbamount"])
    )
    is_valid = expr(
        "fbcount > 0 AND fbname IS NOT NULL AND fbpath IS NOT NULL AND taken IS NULL"
        f" AND seq_id <= {MAX_DAILY_SEQUENCE}"
    )
    # Both windows process one row per card method, regardless of the number of charges.
    min_valid_pm_id = F.min(when(is_valid, col("pm_id"))).over(
        Window.partitionBy("fbname")
    )
    outcome = (
        when(~col("known"), "unknown_method")
        .when(col("fbcount") == 0, "empty")
        .when(col("pm_id").isin(*unwritable_method_ids), "unwritable")
        .when(col("pm_id") == min_valid_pm_id, "created")
        .otherwise("refused")
    )
    is_created = col("outcome") == "created"
    id_offset = row_number().over(Window.partitionBy("outcome").orderBy("pm_id"))
    return candidates.withColumn("outcome", outcome).select(
        "pm_id",
        "outcome",
        map_values("outcome", codes.REQUEST_RESULT_CODES).alias("code"),
        when(is_created, max_id_subquery(request_files, "file_id") + id_offset).alias(
            "file_id"
        ),
        "entdate",
        "seq_id",
        when(is_created, col("fbname")).alias("fbname"),
        when(is_created, col("finame")).alias("finame"),
        "fbcount",
        "fbamount",
    )


def build_request_files(registered: DataFrame) -> DataFrame:
    """Return header rows for the created requests, with no response recorded yet."""
    return registered.filter("outcome = 'created'").withColumns(
        {"ficount": lit(0), "fiamount": lit(0), "processed": lit(None)}
    )


def with_line_numbers(charges: DataFrame) -> DataFrame:
    """Add a 1-based ``line_num`` within each method, ordered by customer and card."""
    return with_row_number(charges, ["pm_id"], ["customer_id", "cardnum"], "line_num")


def build_request_lines(charges: DataFrame, registered: DataFrame) -> DataFrame:
    """Build unsettled lines for the created requests from the output of `with_line_numbers`."""
    requests = build_request_files(registered).select("pm_id", "file_id", "entdate")
    return skew_aware_join(charges, requests, "pm_id", "inner").withColumns(
        {"amount_paid": lit(0), "err_id": lit("0"), "status": lit(None)}
    )
