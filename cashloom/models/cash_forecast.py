"""Forecast daily shop cash as each account's level times weekly and monthly seasonal factors.

Seasonality is estimated from report counts across all accounts. Counts follow the same calendar
pattern as cash, but are not distorted by a single large report or mistyped amount. The level is
the daily mean with such outliers capped.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    median,
    sequence,
    to_date,
    try_divide,
    weekday,
    when,
)

from cashloom import codes
from cashloom.functions.money import MONEY, money_or_zero, total

# Pseudo-counts, in reports, that shrink each seasonal factor towards 1 (no effect).
_WEEKDAY_PRIOR = 10
_MONTH_DAY_PRIOR = 60
# Maximum weight, in reports, of each adjacent day when smoothing a day-of-month factor.
_NEIGHBOUR_PRIOR = 40
# When estimating the level, cash per report is capped at this multiple of the account's median.
_MAX_CASH_RATIO = 10


def aggregate_daily_cash(
    payment_files: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Count ``reports`` and sum ``cash`` per account and day, excluding duplicate files."""
    file_totals = payment_lines.groupBy("file_id").agg(F.sum("amount").alias("amount"))
    return (
        payment_files.filter(col("file_status") != codes.FILE_DUPLICATE)
        .join(file_totals, "file_id", "left")
        .groupBy("gl_code", to_date("entdate").alias("cash_date"))
        .agg(count("*").alias("reports"), total("amount").alias("cash"))
    )


@dataclass(frozen=True)
class Rhythm:
    """Seasonal factors by weekday (Monday first) and day of month, fitted on ``days`` days."""

    weekdays: list[float]
    month_days: list[float]
    days: int

    @classmethod
    def learn(cls, history: DataFrame, cutoff_date: date) -> "Rhythm":
        """Fit on `aggregate_daily_cash` rows that precede ``cutoff_date``. Missing days count as 0."""
        report_counts = dict(
            history.groupBy("cash_date").agg(F.sum("reports")).collect()
        )
        start_date = min(report_counts, default=cutoff_date)
        dates = [
            start_date + timedelta(offset)
            for offset in range((cutoff_date - start_date).days)
        ]
        daily_mean = sum(report_counts.values()) / max(len(dates), 1)

        observed, expected = Counter(), Counter()
        for day in dates:
            observed[day.weekday()] += report_counts.get(day, 0)
            expected[day.weekday()] += daily_mean
        weekday_factors = [
            (observed[n] + _WEEKDAY_PRIOR) / (expected[n] + _WEEKDAY_PRIOR)
            for n in range(7)
        ]

        observed, expected = Counter(), Counter()
        for day in dates:
            observed[day.day] += report_counts.get(day, 0)
            expected[day.day] += daily_mean * weekday_factors[day.weekday()]
        return cls(
            weekday_factors,
            [_smoothed_ratio(observed, expected, n) for n in range(1, 32)],
            len(dates),
        )

    def factor(self, date_col: str) -> Column:
        """Return the combined seasonal factor for each date, relative to an average day."""
        weekday_factor = get(lit(self.weekdays), weekday(date_col))
        return weekday_factor * element_at(lit(self.month_days), dayofmonth(date_col))


def forecast(daily_cash: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forecast each account's cash over a date range from earlier `aggregate_daily_cash` rows.

    ``actual`` is the cash recorded for the day; ``baseline`` is the account's unadjusted daily mean.
    """
    history = daily_cash.filter(col("cash_date") < start_date)
    seasonality = Rhythm.learn(history, start_date)
    predicted_cash = col("level") * seasonality.factor("cash_date")
    # Each account has one row per day, so window partition size is bounded by the number of days.
    cash_per_report = when(col("cash") > 0, col("cash") / col("reports"))
    median_per_report = median(cash_per_report).over(Window.partitionBy("gl_code"))
    cash_cap = (_MAX_CASH_RATIO * median_per_report * col("reports")).try_cast(MONEY)
    return (
        history.withColumn("credible", least("cash", cash_cap))
        .groupBy("gl_code")
        .agg(
            (F.sum("cash").cast("double") / seasonality.days).alias("baseline"),
            (F.sum("credible").cast("double") / seasonality.days).alias("level"),
        )
        .withColumn("cash_date", explode(sequence(lit(start_date), lit(end_date))))
        .join(daily_cash, ["gl_code", "cash_date"], "left")
        .select(
            "gl_code",
            "cash_date",
            money_or_zero("cash").alias("actual"),
            greatest(predicted_cash, lit(0.0)).alias("forecast"),
            "baseline",
        )
    )


def compute_metrics(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the sum of squared errors for the forecast and the baseline, and their ratio."""
    errors = forecasts.selectExpr(
        "sum(pow(forecast - actual, 2)) AS model_error",
        "sum(pow(baseline - actual, 2)) AS baseline_error",
    )
    ratio = try_divide("model_error", "baseline_error")
    return errors.withColumn("ratio", ratio).first().asDict()


def _smoothed_ratio(observed: Counter, expected: Counter, day: int) -> float:
    """Return a day's smoothed observed/expected ratio. Adjacent days weigh less as counts grow."""
    weights = {day: 1.0}
    for neighbour in (day - 1, day + 1):
        weights[neighbour] = _NEIGHBOUR_PRIOR / (_NEIGHBOUR_PRIOR + expected[neighbour])
    weighted_observed = sum(weight * observed[n] for n, weight in weights.items())
    weighted_expected = sum(weight * expected[n] for n, weight in weights.items())
    return (weighted_observed + _MONTH_DAY_PRIOR) / (
        weighted_expected + _MONTH_DAY_PRIOR
    )
