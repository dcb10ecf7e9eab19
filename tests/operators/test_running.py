from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from cashloom.operators.running import (
    GROUP_LIMIT_OPTION,
    WindowPass,
    latest,
    running_min,
    with_row_number,
    position,
    previous,
    running,
    running_sum,
)
from tests.support.tables import make_df, rows

INPUT_SCHEMA = "account string, step int, value bigint"


def make_sample_rows() -> list[tuple]:
    """Generate two large groups (one with a null key) and a few small ones, with mostly null values."""
    rng = Random(1)
    accounts = rng.choices(["hot", None, "a", "b", "c"], [50, 30, 1, 1, 1], k=150)
    return [
        (account, step, rng.randint(-9, 9) if rng.random() < 0.2 else None)
        for step, account in enumerate(accounts)
    ]


def reference_running_aggregates(
    input_rows: list[tuple], descending: bool
) -> dict[int, tuple]:
    expected = {}
    for account, step, value in input_rows:
        group = sorted(
            (row[1:] for row in input_rows if row[0] == account), reverse=descending
        )
        prior_rows = group[: group.index((step, value))]
        prior_values = [v for _, v in prior_rows if v is not None]
        values = prior_values if value is None else [*prior_values, value]
        aggregates = (
            (sum(values), min(values), values[-1]) if values else (None, None, None)
        )
        expected[step] = (
            *aggregates,
            prior_values[-1] if prior_values else None,
            len(prior_rows) + 1,
        )
    return expected


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_reference_implementation(
    spark, any_group_size, descending
):
    input_rows = make_sample_rows()
    columns = {
        "sum": running_sum("value"),
        "min": running_min("value"),
        "latest": latest("value"),
        "previous": previous("value"),
        "position": position(),
    }
    result_df = running(
        make_df(spark, INPUT_SCHEMA, input_rows),
        ["account"],
        WindowPass(["step"], columns, descending),
    )
    actual = {row[0]: row[1:] for row in rows(result_df, "step", *columns)}
    assert actual == reference_running_aggregates(input_rows, descending)


def test_window_pass_can_order_by_output_of_earlier_pass(spark, any_group_size):
    df = make_df(spark, INPUT_SCHEMA, [("a", step, -1) for step in range(20)])
    first_pass = WindowPass(["step"], {"balance": running_sum("value")})
    second_pass = WindowPass(["balance"], {"place": position()})
    result_df = running(df, ["account"], first_pass, second_pass)
    assert rows(result_df, "step", "place") == [(step, 20 - step) for step in range(20)]


def test_row_number_is_global_without_partition_keys(spark, any_group_size):
    result_df = with_row_number(
        make_df(spark, INPUT_SCHEMA, make_sample_rows()), [], ["step"], "place"
    )
    assert rows(result_df, "step", "place") == [(step, step + 1) for step in range(150)]


def test_hot_key_is_split_across_partitions(spark, set_option):
    set_option(GROUP_LIMIT_OPTION, 2_000)
    # Simulate a cluster: many shuffle partitions, none small enough for AQE to coalesce.
    set_option("spark.sql.shuffle.partitions", 100)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS account"
    )
    hot_key_df = with_row_number(skewed_df, ["account"], ["id"], "place").filter(
        "account = -1"
    )
    partition_sizes = [
        count for _, count in hot_key_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) <= 2_000
    assert hot_key_df.filter("place != id div 3 + 1").count() == 0
