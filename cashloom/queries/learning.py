"""Queries that train models on earlier data and evaluate them on later data."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from cashloom.models import (
    cash_forecast,
    decline_risk,
    layout_inference,
    payer_matching,
    segments,
)
from cashloom.models.quality import publish_metrics
from cashloom.operators import payers
from cashloom.operators.allocation import LINE_KEY
from cashloom.queries.rehearsal import (
    read_archive_by_path,
    get_business_run,
    read_tables,
)
from cashloom.reports.payments import recorded_payments
from cashloom.session import materialize, new_scratch_path


def predict_card_declines(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the decline probability of this year's charges with a model trained on prior years.

    Charges that are likely to fail can be deferred or preceded by a reminder. This year's outcomes
    do not leak into the scores. The model and its metrics on this year's settled charges are saved
    to ``model_dir``, which defaults to a scratch directory.
    """
    tables = read_tables(spark, data_dir)
    output_dir = model_dir or new_scratch_path(spark, "model")
    charges = decline_risk.with_method(tables["request_lines"], tables["request_files"])
    in_training_period = col("entdate") < date(get_business_run(spark).at.year, 1, 1)
    model = decline_risk.DeclineModel.train(
        charges.filter(in_training_period), output_dir
    )
    predictions = materialize(model.score(charges.filter(~in_training_period)))
    publish_metrics(spark, output_dir, decline_risk.quality(predictions))
    return predictions.select(*LINE_KEY, "customer_id", "p_decline")


def forecast_daily_cash(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each account's daily shop cash for the current month from previous months.

    Treasury uses the forecast for planning, and a day far below it suggests missing reports. Error
    metrics, with each account's daily mean as the baseline, are saved to ``model_dir``.
    """
    tables = read_tables(spark, data_dir)
    output_dir = model_dir or new_scratch_path(spark, "model")
    today = get_business_run(spark).at.date()
    last_day = today.replace(day=monthrange(today.year, today.month)[1])
    daily_cash = materialize(
        cash_forecast.aggregate_daily_cash(
            tables["payment_files"], tables["payment_lines"]
        )
    )
    forecasts = cash_forecast.forecast(daily_cash, today.replace(day=1), last_day)
    publish_metrics(spark, output_dir, cash_forecast.compute_metrics(forecasts))
    return forecasts.drop("baseline")


def segment_payers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each payer's features and segment, and save the segment centroids and sizes.

    Customers are clustered into six segments by payment frequency, amount, recency and channel, so
    that collections can treat regular card payers and lapsed cash payers differently.
    """
    tables = read_tables(spark, data_dir)
    output_dir = model_dir or new_scratch_path(spark, "model")
    features = segments.build_payer_features(
        recorded_payments(tables), get_business_run(spark).at.date()
    )
    segmented_payers = segments.assign_segments(features)
    segments.describe_segments(segmented_payers).write.parquet(f"{output_dir}/segments")
    return segmented_payers.drop("point")


def learned_payer_matching(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest a payer for each line that no rule matches, using a model trained on data through Q1.

    Clerks repeatedly resolve the same incorrect codes and borrowed phone numbers, and the model
    learns from their matches. Later lines are scored without using their payer label. The model and
    its match metrics against a nearest-code baseline are saved to ``model_dir``.
    """
    tables = read_tables(spark, data_dir)
    output_dir = model_dir or new_scratch_path(spark, "model")
    files = tables["payment_files"]
    lines = tables["payment_lines"]
    lookup_tables = tables["customers"], tables["phone_services"]
    in_training_period = to_date("entdate") < date(
        get_business_run(spark).at.year, 4, 1
    )
    train_lines = lines.join(files.filter(in_training_period), "file_id", "left_semi")
    test_lines = lines.join(files.filter(~in_training_period), "file_id", "left_semi")

    matcher = payer_matching.PayerMatcher.train(train_lines, *lookup_tables, output_dir)
    unmatched_lines = materialize(
        payers.find_unmatched_lines(test_lines, *lookup_tables)
    )
    suggestions = materialize(matcher.suggest(unmatched_lines, *lookup_tables))
    publish_metrics(
        spark, output_dir, payer_matching.quality(suggestions, tables["customers"])
    )
    return suggestions.select(*LINE_KEY, "suggested_id", "confidence")


def infer_report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the payment field positions for each report type in directories without a layout.

    These reports are skipped, so their cash is not posted. Fields are detected by their content,
    and ``agreement`` indicates how reliable a position is when defining the directory's layout.
    """
    tables = read_tables(spark, data_dir)
    tokens = layout_inference.tokenize_unrouted_reports(read_archive_by_path(tables))
    return layout_inference.infer_fields(
        tokens, tables["customers"], tables["phone_services"]
    )


def load_inferred_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payments in directories without a layout, using the inferred field positions.

    Shows how much cash remains unloaded. Lines that cannot be parsed have a ``reason``. Nothing is
    staged.
    """
    tables = read_tables(spark, data_dir)
    tokens = layout_inference.tokenize_unrouted_reports(read_archive_by_path(tables))
    fields = layout_inference.infer_fields(
        tokens, tables["customers"], tables["phone_services"]
    )
    return layout_inference.read_payments(tokens, fields)
