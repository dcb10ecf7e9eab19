from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from cashloom.session import (
    LoopState,
    materialize,
    new_scratch_path,
    get_shared_folder,
    apply_runtime_defaults,
)


def make_mock_cluster_session(**options: str) -> Mock:
    """Create a mock SparkSession on YARN whose context has no checkpoint directory yet."""
    context = Mock(master="yarn")
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=options)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_cluster_session())


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_materialized_df_is_unaffected_by_source_overwrite(spark):
    source_path = new_scratch_path(spark, "source")
    spark.range(5).write.parquet(source_path)
    materialized_df = materialize(spark.read.parquet(source_path))
    spark.range(0).write.mode("overwrite").parquet(source_path)
    assert materialized_df.count() == 5


def test_loop_state_retains_only_latest_iteration(spark):
    loop_state = LoopState()
    df = spark.range(1)
    output_dirs = []
    for _ in range(3):
        df = loop_state.replace(df.selectExpr("id + 1 AS id"))
        output_dirs.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert [path.exists() for path in output_dirs] == [False, False, True]
    assert df.first().id == 3


def test_failed_iteration_preserves_previous_state(spark):
    loop_state = LoopState()
    df = loop_state.replace(spark.range(5))
    with pytest.raises(PySparkException, match="broken"):
        loop_state.replace(df.selectExpr("IF(id = 3, raise_error('broken'), id) AS id"))
    assert df.count() == 5


def test_runtime_defaults_do_not_override_user_config(spark, set_option):
    set_option("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        apply_runtime_defaults(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )
