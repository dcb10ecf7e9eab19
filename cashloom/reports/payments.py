"""Reports on customers' shop and card payments."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    trunc,
    unix_date,
    xxhash64,
)

from cashloom import codes
from cashloom.functions.columns import is_flagged, format_month
from cashloom.functions.money import to_money, to_major, to_minor, total
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.duplicates import filter_by_status
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.running import WindowPass, previous, running, running_sum
from cashloom.session import materialize_with_metrics
from cashloom.sources.snapshot import Snapshot

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_shop_payments(payment_files: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Return positive lines with a known payer from checked or posted files, with the file date."""
    files = filter_by_status(payment_files, codes.FILE_CHECKED, codes.FILE_PROCESSED)
    lines = payment_lines.filter("customer_id IS NOT NULL AND amount > 0")
    return lines.join(files, "file_id").selectExpr(
        "'shop' AS channel",
        *LINE_KEY,
        "customer_id",
        "to_date(entdate) AS pay_date",
        "amount",
    )


def get_card_payments(request_lines: DataFrame) -> DataFrame:
    """Return settled card charges with a positive paid amount."""
    return request_lines.filter(is_flagged("status") & (col("amount_paid") > 0)).select(
        lit("card").alias("channel"),
        *LINE_KEY,
        "customer_id",
        col("entdate").alias("pay_date"),
        to_major("amount_paid").alias("amount"),
    )


def recorded_payments(tables: Snapshot) -> DataFrame:
    """Union both channels as (channel, file_id, line_num, customer_id, pay_date, amount)."""
    shop_payments = get_shop_payments(tables["payment_files"], tables["payment_lines"])
    return shop_payments.unionByName(get_card_payments(tables["request_lines"]))


def build_customer_statement(payments: DataFrame) -> DataFrame:
    """Add per-customer ``running_total`` and ``days_since_previous`` columns to the payments."""
    window_pass = WindowPass(
        ["pay_date", "channel", *LINE_KEY],
        {"so_far": running_sum("amount"), "previous_date": previous("pay_date")},
    )
    materialized, metrics = materialize_with_metrics(payments, rows=count("*"))
    return running(
        materialized, ["customer_id"], window_pass, at_most=metrics["rows"]
    ).select(
        *payments.columns,
        to_money("so_far").alias("running_total"),
        datediff("pay_date", "previous_date").alias("days_since_previous"),
    )


def roll_up_collections(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up payment counts, distinct payers and amounts by month, channel and price group."""
    payer_totals = payments.groupBy(
        "customer_id", "channel", trunc("pay_date", "month").alias("month")
    ).agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    levels = ["pay_month", "channel", "prgcode"]
    return (
        payer_totals.join(customers, "customer_id", "left")
        .withColumn("pay_month", format_month("month"))
        .fillna("unknown", "prgcode")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("payments").alias("payments"),
            count_distinct("customer_id").alias("payers"),
            total("amount").alias("amount"),
        )
        .select(
            "depth", *map(_label_rollup_level, levels), "payments", "payers", "amount"
        )
    )


def find_double_payments(
    shop_payments: DataFrame, card_payments: DataFrame, max_days: int = 7
) -> DataFrame:
    """Find shop payments matching a card payment on customer and amount within ``max_days``.

    Card payments are aggregated by day and exploded into the date bins that their match window
    overlaps. This limits the range join to a few weeks of daily rows per shop payment.
    """
    bin_days = 2 * max_days + 1
    daily_charges = (
        card_payments.groupBy(
            "customer_id", "amount", col("pay_date").alias("card_date")
        )
        .agg(count("*").alias("charges"), F.min(struct(*LINE_KEY)).alias("first"))
        .selectExpr(
            "*",
            f"""explode(sequence(floor((unix_date(card_date) - {max_days}) / {bin_days}),
                                 floor((unix_date(card_date) + {max_days}) / {bin_days}))) AS era""",
        )
    )
    nearest = "min(struct(abs(days_apart), days_apart, first.file_id, first.line_num)) AS nearest"
    return (
        shop_payments.withColumn("era", floor(unix_date("pay_date") / bin_days))
        .join(daily_charges, ["customer_id", "amount", "era"])
        .withColumn("days_apart", datediff("card_date", "pay_date"))
        .filter(F.abs("days_apart") <= max_days)
        .groupBy(*LINE_KEY, "customer_id", "amount")
        .agg(F.sum("charges").alias("matches"), expr(nearest))
        .selectExpr(
            "* EXCEPT (nearest)",
            "nearest.file_id AS card_file_id",
            "nearest.line_num AS card_line_num",
            "nearest.days_apart",
        )
    )


def find_unusual_amounts(
    shop_payments: DataFrame, factor: int = 10, min_payments: int = 5
) -> DataFrame:
    """Find payments of at least ``factor`` times the customer's exact lower median amount."""
    amount_counts = shop_payments.groupBy("customer_id", "amount").agg(
        count("*").alias("times")
    )
    ascending_pass = WindowPass(["amount"], {"at_most": running_sum("times")})
    descending_pass = WindowPass(
        ["amount"], {"at_least": running_sum("times")}, descending=True
    )
    medians = (
        running(amount_counts, ["customer_id"], ascending_pass, descending_pass)
        .withColumn("payments", expr("at_most + at_least - times"))
        .filter("2 * at_most >= payments AND 2 * (at_most - times) < payments")
        .filter(col("payments") >= min_payments)
        .selectExpr("customer_id", "amount AS usual_amount", "payments")
    )
    return (
        skew_aware_join(shop_payments, medians, "customer_id", "inner")
        .filter(col("amount") >= factor * col("usual_amount"))
        .select(*LINE_KEY, "customer_id", "amount", "usual_amount", "payments")
    )


def estimate_distinct_phones(
    payment_files: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Estimate distinct paying phone numbers by account and month, with subtotals and a total.

    One HyperLogLog sketch is built per account and month, then merged to produce the totals.
    """
    files = payment_files.filter(col("file_status") != codes.FILE_DUPLICATE).select(
        "file_id", "gl_code", format_month("entdate").alias("pay_month")
    )
    levels = ["gl_code", "pay_month"]
    return (
        payment_lines.filter("phone_number IS NOT NULL")
        .join(files, "file_id")
        .groupBy(*levels)
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(xxhash64("phone_number"), _SKETCH_BITS).alias("sketch"),
        )
        .cube(*levels)
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("phones"),
        )
        .select(*map(_label_rollup_level, levels), "payments", "phones")
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per channel and month."""
    sketch = percentile_approx(
        to_minor("amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return payments.groupBy(
        "channel", trunc("pay_date", "month").alias("pay_month")
    ).agg(
        count("*").alias("payments"),
        *(to_major(sketch[index]).alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_frequent_codes(
    payment_lines: DataFrame, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return exact counts for customer codes with a frequency of at least ``min_support``.

    Lines without a code are ignored. A fixed-size frequent-items summary selects the candidates.
    Only those are counted, which avoids shuffling the long tail of rare codes.
    """
    customer_codes = payment_lines.select("custcode").dropna()
    frequent_items = customer_codes.freqItems(
        ["custcode"], float(min_support) / 2
    ).toDF("codes")
    candidates = frequent_items.select(explode("codes").alias("custcode"))
    total_lines = customer_codes.select(count("*")).scalar()
    return (
        customer_codes.join(broadcast(candidates), "custcode", "left_semi")
        .groupBy("custcode")
        .agg(count("*").alias("line_count"))
        .filter(
            col("line_count") * min_support.denominator
            >= total_lines * min_support.numerator
        )
    )


def _label_rollup_level(level: str) -> Column:
    return coalesce(level, lit("all")).alias(level)
