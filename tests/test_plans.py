"""Check the physical plan properties that let the reports scale to large tables."""

import re
from unittest.mock import patch

import pytest

from cashloom.operators import running
from cashloom.queries import analysis, card_requests, card_responses, loading, shop_cash
from tests.support.plans import get_physical_plan


@pytest.fixture
def data_dir(sample_data, set_option) -> str:
    # Disable automatic broadcast joins so Spark plans as if every table were large.
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (loading.route_layouts, 0),
        (loading.load_center_reports, 0),
        (loading.check_constraints, 1),
        (shop_cash.line_number_gaps, 1),
        (analysis.receivables_aging, 1),
        (analysis.apply_credits_to_invoices, 1),
        (analysis.open_balance, 2),
        (card_requests.request_totals_audit, 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, data_dir, query, shuffles):
    assert get_physical_plan(query(spark, data_dir)).count(") Exchange") == shuffles


@pytest.mark.parametrize(
    "query",
    [
        card_requests.audit_customers,
        card_requests.request_report,
        card_requests.threshold_sensitivity,
        shop_cash.allocate_fifo_many,
        shop_cash.resolve_by_phone_as_of,
        analysis.cross_channel_double_payments,
        analysis.decline_recovery,
        analysis.top_debtors,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert re.findall("Cartesian|Broadcast|SinglePartition|EvalPython", plan) == []


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(analysis.receivables_aging(spark, data_dir))
    assert "EqualTo(ohstatus,IN), GreaterThan(ohopnamt_gl,0.00)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["customer_id", "ohstatus", "ohopnamt_gl", "entdate"]


def test_request_report_pushes_down_file_id_filter(spark, data_dir):
    assert "EqualTo(file_id,7)" in get_physical_plan(
        card_requests.request_report(spark, data_dir, file_id=7)
    )


def test_top_debtors_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(analysis.top_debtors(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query", [shop_cash.file_fingerprints, shop_cash.rank_duplicate_files]
)
def test_filters_to_new_files_before_aggregating_lines(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "GreaterThanOrEqual(file_id" in plan
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum")


def test_responses_are_parsed_once_for_validation_and_entries(spark, data_dir):
    assert "landing_files" not in get_physical_plan(
        card_responses.read_response_file(spark, data_dir)
    )


def test_charges_are_numbered_once_for_table_and_file(spark, data_dir):
    with patch.object(running, "running", wraps=running.running) as running_spy:
        card_requests.create_requests(spark, data_dir)
    assert running_spy.call_count == 1
