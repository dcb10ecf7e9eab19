import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cashloom.operators import joins
from cashloom.operators.identifiers import check_orphan_lines, serial_number
from cashloom.operators.joins import Batch, skew_aware_join, salted_join
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, rows


def ids(spark, *values: int | None) -> DataFrame:
    return make_df(spark, "file_id bigint", zip(values))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, how):
    keys = [(0, ""), (None, ""), (1, None)]
    left = make_df(spark, "a int, b string", [*keys, (1, "k")])
    right = make_df(
        spark, "a int, b string, c int", [(*key, n) for n, key in enumerate(keys * 2)]
    )
    assert rows(skew_aware_join(left, right, ["a", "b"], how)) == rows(
        left.join(right, ["a", "b"], how)
    )


def test_skew_aware_join_splits_hot_key_against_aggregated_table(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 30)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS account")
    joined_df = skew_aware_join(
        skewed_df, skewed_df.groupBy("account").count(), "account"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("limit", "tasks"), [(10, range(6, 21)), (1_000, [1])])
def test_salted_join_salts_only_hot_keys(spark, set_option, monkeypatch, limit, tasks):
    set_option("spark.sql.shuffle.partitions", 20)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_UNSALTED_PARTNERS", limit)
    left = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id div 2, 5)) AS number"
    )
    right = left.withColumnRenamed("id", "other_id")
    joined_df = salted_join(left, right, "number")
    expected_df = left.join(right, "number")
    assert rows(joined_df, *expected_df.columns) == rows(expected_df)
    key_partitions = rows(joined_df.select("number", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == 0}) in tasks
    )


@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_batch_broadcasts_keys_only_within_limit(
    spark, set_option, monkeypatch, limit, broadcasts
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    filtered_df = Batch.of(ids(spark, 2, 2, 4, None), "file_id").part_of(
        ids(spark, None, 1, 2, 3, 4, 4)
    )
    assert rows(filtered_df) == [(2,), (4,), (4,)]
    assert ("Broadcast" in get_physical_plan(filtered_df)) == broadcasts


def test_batch_key_range_is_pushed_down_to_scan(spark, tmp_path):
    ids(spark, 1, 5, 9).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    filtered_df = Batch.of(ids(spark, 4, 6), "file_id").part_of(df)
    assert (
        "GreaterThanOrEqual(file_id,4), LessThanOrEqual(file_id,6)"
        in get_physical_plan(filtered_df)
    )


def test_empty_batch_matches_no_rows(spark):
    assert rows(Batch.of(ids(spark), "file_id").part_of(ids(spark, 1, None))) == []


def test_serial_numbers_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(40_000)
    original_serials, repartitioned_serials = (
        dict(df.select("id", serial_number(["id"])).collect())
        for df in (keys_df, keys_df.repartition(7))
    )
    assert original_serials == repartitioned_serials
    assert len(set(original_serials.values())) == 40_000
    assert min(original_serials.values()) > 0


def test_orphan_line_id_collision_is_logged_and_offsets_ids_only_with_skip_ids(
    spark, caplog
):
    def get_header_ids(orphan_id: int, **options) -> list:
        headers_df, _ = check_orphan_lines(
            ids(spark, 11, 12, None), ids(spark, orphan_id, 500), **options
        )
        return [file_id for (file_id,) in rows(headers_df)]

    assert get_header_ids(10, skip_ids=True) == [None, 11, 12]
    assert "without a header" not in caplog.text
    assert get_header_ids(12) == [None, 11, 12]
    assert "without a header" in caplog.text
    assert get_header_ids(12, skip_ids=True) == [None, 501, 502]
