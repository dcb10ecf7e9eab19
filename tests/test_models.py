"""Evaluate the models on held-out data, recomputing every metric outside Spark."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cashloom.models import (
    cash_forecast,
    decline_risk,
    layout_inference,
    payer_matching,
    segments,
)
from cashloom.operators.layouts import CENTER_DETAIL, EAST_1, FIELDS
from cashloom.operators.payers import find_unmatched_lines
from cashloom.queries import learning, sql
from cashloom.schemas import BILLING_TABLES
from cashloom.sources.landing import CHUNK_BYTES_OPTION, SHOP_AREA
from cashloom.sources.store import open_tables
from tests.support.awkward import EdgeCaseExportGenerator
from tests.support.files import make_center_header, center_line, east_line, encode
from tests.support.tables import (
    CURRENT_RUN,
    make_customer,
    make_df,
    rows,
    run_sql,
    make_staged_file,
    make_staged_line,
    write_export,
)

HARD_LINES_SQL = """
    SELECT file_id, line_num, customer_id,
           (SELECT arg_min(c.customer_id, (levenshtein(known, typed), c.customer_id))
            FROM (SELECT customer_id, upper(trim(custcode)) AS known FROM customers) c
            WHERE levenshtein(known, typed) <= 1) AS nearest_id
    FROM (SELECT *, upper(trim(custcode)) AS typed FROM payment_lines) l
    JOIN payment_files USING (file_id)
    WHERE entdate >= '2024-04-01'
      AND NOT EXISTS (FROM customers c WHERE c.custcode = l.custcode)
      AND NOT EXISTS (FROM phone_services p
                      WHERE dn_num = '50' || phone_number
                        AND cs_deactiv_date IS NULL AND p.customer_id IS NOT NULL)
"""


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def copy_export_replacing_table(
    data_dir: str, target_dir: Path, table: str, statement: str
) -> str:
    """Symlink an export into ``target_dir``, replacing one table with a SQL statement's result."""
    target_dir.mkdir()
    for name in BILLING_TABLES.keys() - {table}:
        (target_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    run_sql(data_dir, f"COPY ({statement}) TO '{target_dir}/{table}.parquet'")
    return str(target_dir)


def read_quality_metrics(model_dir: Path) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()[labels]
    num_positive = labels.sum()
    return (ranks.sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (~labels).sum()
    )


def test_decline_risk_beats_customer_history_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = learning.predict_card_declines(spark, data_dir, str(tmp_path))

    lines = run_sql(
        data_dir, "SELECT *, amount_paid = 0 AS declined FROM request_lines"
    ).df()
    before_cutoff = lines.entdate < "2024-01-01"
    is_settled = lines.status == "X"
    train = lines[before_cutoff & is_settled]
    held_out = lines[is_settled].merge(scores_df.toPandas())
    base_rate = train.declined.mean()
    baseline = held_out.customer_id.map(
        train.groupby("customer_id").declined.mean()
    ).fillna(base_rate)
    auc = compute_roc_auc(held_out.p_decline, held_out.declined)
    mse = ((held_out.p_decline - held_out.declined) ** 2).mean()
    assert (
        scores_df.where("p_decline BETWEEN 0 AND 1").count() == (~before_cutoff).sum()
    )
    assert auc > compute_roc_auc(baseline, held_out.declined)
    assert mse < ((base_rate - held_out.declined) ** 2).mean()
    saved = read_quality_metrics(tmp_path)["p_decline"]
    assert saved == pytest.approx({"approx_auc": auc, "mse": mse}, abs=1e-3)

    mask_outcomes_sql = """
        FROM request_lines WHERE entdate < '2024-01-01'
        UNION ALL BY NAME
        SELECT * EXCLUDE (err_id, status) REPLACE (0 AS amount_paid)
        FROM request_lines WHERE entdate >= '2024-01-01'"""
    masked_dir = copy_export_replacing_table(
        data_dir, tmp_path / "blind", "request_lines", mask_outcomes_sql
    )
    assert rows(learning.predict_card_declines(spark, masked_dir)) == rows(scores_df)

    tables = open_tables(spark, masked_dir)
    charges_df = decline_risk.with_method(
        tables["request_lines"], tables["request_files"]
    )
    saved = decline_risk.DeclineModel.load(spark, str(tmp_path))
    rescored_df = saved.score(charges_df.where("year(entdate) >= 2024"))
    assert rows(rescored_df, *scores_df.columns) == rows(scores_df)


def test_payer_matching_beats_edit_distance_without_label_leakage(
    spark, data_dir, tmp_path
):
    suggestions_df = learning.learned_payer_matching(spark, data_dir, str(tmp_path))

    unmatched = sorted(run_sql(data_dir, HARD_LINES_SQL).fetchall())
    predictions = rows(suggestions_df)
    assert [row[:2] for row in predictions] == [row[:2] for row in unmatched]
    assert all(
        confidence is None if payer is None else 0 <= confidence <= 1
        for _, _, payer, confidence in predictions
    )
    labeled = [
        (*line[2:], prediction[2])
        for line, prediction in zip(unmatched, predictions)
        if line[2] is not None
    ]
    model_hits = sum(payer == prediction for payer, _, prediction in labeled)
    baseline_hits = sum(payer == nearest for payer, nearest, _ in labeled)
    assert model_hits > 2 * baseline_hits > 0
    expected_metrics = {
        "lines": len(labeled),
        "model_hits": model_hits,
        "baseline_hits": baseline_hits,
    }
    assert read_quality_metrics(tmp_path) == expected_metrics

    mask_payers_sql = """
        SELECT l.* REPLACE (IF(entdate < '2024-04-01', customer_id, NULL) AS customer_id,
                            IF(entdate < '2024-04-01', processed, NULL) AS processed,
                            IF(entdate < '2024-04-01', err_message, NULL) AS err_message)
        FROM payment_lines l JOIN payment_files USING (file_id)"""
    masked_dir = copy_export_replacing_table(
        data_dir, tmp_path / "blind", "payment_lines", mask_payers_sql
    )
    assert rows(learning.learned_payer_matching(spark, masked_dir)) == predictions

    tables = open_tables(spark, masked_dir)
    lookup_tables = tables["customers"], tables["phone_services"]
    saved_model = payer_matching.PayerMatcher.load(spark, str(tmp_path))
    rescored_df = saved_model.suggest(
        find_unmatched_lines(tables["payment_lines"], *lookup_tables), *lookup_tables
    )
    assert set(rows(rescored_df, *suggestions_df.columns)) >= set(predictions)


def test_cash_forecast_beats_account_mean_baseline(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    forecasts = learning.forecast_daily_cash(spark, data_dir, str(tmp_path)).collect()

    daily_sql = """SELECT gl_code, entdate::DATE, coalesce(sum(amount), 0)
               FROM payment_files LEFT JOIN payment_lines USING (file_id)
               WHERE file_status != '10' GROUP BY ALL"""
    cash = {
        (account, day): total
        for account, day, total in run_sql(data_dir, daily_sql).fetchall()
    }
    cutoff = date(2024, 12, 1)
    start_date = min(day for _, day in cash)
    train_days = [
        start_date + timedelta(days) for days in range((cutoff - start_date).days)
    ]
    accounts = {account for account, _ in cash}
    means = {
        a: np.mean([float(cash.get((a, day), 0)) for day in train_days])
        for a in accounts
    }
    assert len(forecasts) == 31 * len(accounts)
    assert all(
        row.actual == cash.get(row[:2], 0) and row.forecast >= 0 for row in forecasts
    )
    model_sse = sum((row.forecast - float(row.actual)) ** 2 for row in forecasts)
    baseline_sse = sum(
        (means[row.gl_code] - float(row.actual)) ** 2 for row in forecasts
    )
    assert model_sse < baseline_sse
    assert read_quality_metrics(tmp_path)["ratio"] == pytest.approx(
        model_sse / baseline_sse
    )


def test_cash_forecast_learns_weekly_seasonality_without_lookahead(spark):
    def get_report_count(day: date) -> int:
        return 100 if day.weekday() == 6 else 1000

    days = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    history = [
        ("a", day, get_report_count(day), Decimal(5 * get_report_count(day)))
        for day in days[:-31]
    ]
    future_outliers = [("a", day, 7, Decimal(10**9)) for day in days[-31:]]
    schema = "gl_code string, cash_date date, reports bigint, cash decimal(18,2)"
    forecast_df = cash_forecast.forecast(
        make_df(spark, schema, history + future_outliers), days[-31], days[-1]
    )
    expected = {day: 5 * get_report_count(day) for day in days[-31:]}
    assert dict(rows(forecast_df, "cash_date", "forecast")) == pytest.approx(
        expected, rel=0.01
    )


def test_cash_forecast_beats_baseline_by_20_percent_on_10k_files_with_outliers(
    spark, tmp_path
):
    rng = random.Random(1)
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(366)]
    weights = [
        (0.5 if d.weekday() > 4 else 1) * (1.5 if 10 <= d.day <= 20 else 1)
        for d in days
    ]
    files = [
        make_staged_file(n, "02", entdate=day, gl_code=rng.choice("aabcd"))
        for n, day in enumerate(rng.choices(days, weights, k=11_000))
    ]
    # Simulate data entry errors: inflate 0.1% of amounts by 100x and add one extreme outlier.
    lines = [
        make_staged_line(
            n, line, rng.randrange(20, 300) * (100 if rng.random() < 0.001 else 1)
        )
        for n in range(len(files))
        for line in range(rng.randrange(1, 30))
    ]
    outlier_file_id = next(
        file["file_id"] for file in files if file["entdate"].month == 3
    )
    data_dir = write_export(
        tmp_path,
        payment_files=files,
        payment_lines=[*lines, make_staged_line(outlier_file_id, 99, 9_999_999)],
    )
    assert sum(file["entdate"].month < 12 for file in files) >= 10_000
    learning.forecast_daily_cash(spark, data_dir, str(tmp_path))
    assert read_quality_metrics(tmp_path)["ratio"] <= 0.8


def test_segments_are_compact_deterministic_and_saved(spark, data_dir, tmp_path):
    segments_df = learning.segment_payers(spark, data_dir, str(tmp_path))

    features_sql = f"""SELECT customer_id, count(*), avg(amount), avg((channel = 'card')::INT),
                        DATE '2024-12-31' - max(pay_date)
                 FROM ({sql.build_statement("recorded_payments")}) GROUP BY 1 ORDER BY 1"""
    actual = np.array(rows(segments_df))
    np.testing.assert_allclose(
        actual[:, :5], run_sql(data_dir, features_sql).fetchall(), rtol=1e-12
    )

    features, labels = np.c_[np.log(actual[:, 1:3]), actual[:, 3:5]], actual[
        :, 5
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()

    saved = rows(
        spark.read.parquet(str(tmp_path / "segments")), "segment", "size", "centre"
    )
    assert [size for _, size, _ in saved] == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        [centroid for _, _, centroid in saved], centroids, atol=1e-4
    )
    assert rows(learning.segment_payers(spark, data_dir)) == rows(segments_df)


def test_customers_with_identical_features_share_a_segment(spark):
    schema = "customer_id int, " + ", ".join(
        f"{name} double" for name in segments.FEATURE_COLUMNS
    )
    features_df = make_df(spark, schema, [(n, 3, 9.99, 0.5, 7) for n in range(20)])
    assert set(rows(segments.assign_segments(features_df), "segment")) == {(0,)}


def test_parses_reports_with_inferred_layout(spark, tmp_path):
    payments = [
        (n, f"7.{n}.0", f"{1000000 + n}", Decimal(n * 137) / 100) for n in range(1, 121)
    ]
    details = [
        center_line(n, f"{amount:.2f}", code, phone)
        for n, code, phone, amount in payments
    ]
    noise = ["-" * 73, f"   {details[5]}", "total 9946.20"]
    content = encode([make_center_header(), *details, *noise])
    data_dir = write_export(
        tmp_path,
        landing_files=[
            {"path": "cash/north/a", "arrived_at": CURRENT_RUN.at, "content": content}
        ],
        customers=[make_customer(n, custcode=code) for n, code, _, _ in payments[::3]],
        phone_services=[{"dn_num": f"50{phone}"} for _, _, phone, _ in payments[::4]],
    )

    fields = learning.infer_report_layouts(spark, data_dir).collect()
    assert sorted(row.field for row in fields) == sorted(FIELDS)
    for row in fields:
        span = getattr(CENTER_DETAIL, row.field)
        assert span.first <= row.first_position <= row.last_position <= span.last
    parsed_df = learning.load_inferred_reports(spark, data_dir)
    assert rows(parsed_df.where("reason IS NULL"), *FIELDS) == payments
    rejected_rows = rows(parsed_df.where("reason IS NOT NULL"), "line_no", "reason")
    assert rejected_rows == [(123, "misaligned"), (124, "misaligned")]


def test_infers_two_layouts_in_one_folder_with_and_without_chunking(
    make_store, landing, set_option
):
    payments = [
        (n, f"7.{n}.0", f"{2000000 + n}", Decimal(n * 137) / 100) for n in range(1, 13)
    ]
    for name, format_line in {
        "a": center_line,
        "b": east_line,
        "c": center_line,
    }.items():
        lines = [
            format_line(n, f"{amount:.2f}", code, phone)
            for n, code, phone, amount in payments
        ]
        landing.land(f"cash/north/{name}", [*lines, format_line(13, "1x.00")])
    store = make_store(
        customers=[make_customer(n, custcode=code) for n, code, _, _ in payments],
        phone_services=[{"dn_num": f"50{phone}"} for _, _, phone, _ in payments],
    )

    def infer_and_parse() -> tuple[list[tuple], list[tuple]]:
        tokens_df = layout_inference.tokenize_unrouted_reports(
            landing.read(landing.listing(SHOP_AREA))
        )
        fields_df = layout_inference.infer_fields(
            tokens_df, store["customers"], store["phone_services"]
        )
        return rows(fields_df), rows(
            layout_inference.read_payments(tokens_df, fields_df), *FIELDS, "reason"
        )

    fields, parsed_rows = infer_and_parse()
    expected = [
        *((*payment, None) for payment in payments),
        (13, None, None, None, "no_amount"),
    ]
    assert parsed_rows == sorted(expected * 3)
    formats = {"cash/north/a": CENTER_DETAIL, "cash/north/b": EAST_1.detail}
    assert len(fields) == 2 * len(FIELDS)
    for _, layout, field, first, last, *_ in fields:
        span = getattr(formats[layout], field)
        assert span.first <= first <= last <= span.last
    set_option(CHUNK_BYTES_OPTION, 100)
    assert infer_and_parse() == (fields, parsed_rows)


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (learning.predict_card_declines, "p_decline BETWEEN 0 AND 1"),
        (learning.forecast_daily_cash, "forecast BETWEEN 0 AND 1e9"),
        (learning.segment_payers, "segment BETWEEN 0 AND 5"),
        (learning.learned_payer_matching, "isnull(confidence) = isnull(suggested_id)"),
        (learning.infer_report_layouts, "agreement BETWEEN 0 AND 1"),
    ],
)
def test_models_handle_edge_cases_and_empty_tables(spark, tmp_path, query, sound):
    result_df = query(
        spark,
        write_export(tmp_path / "awkward", **EdgeCaseExportGenerator(seed=3).tables()),
    )
    assert set(rows(result_df.selectExpr(sound))) == {(True,)}
    assert query(spark, write_export(tmp_path / "empty")).isEmpty()
