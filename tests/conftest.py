import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cashloom.operators.running import GROUP_LIMIT_OPTION
from cashloom.session import build_session
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Store
from tests.support.files import LocalLandingZone
from tests.support.options import session_options
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The tests run many tiny jobs, so tune for low memory use and fast startup.
    jvm_options = "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    config = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.buffer.pageSize": "1m",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets session options for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_options(spark, {name: value})
        )


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, set_option) -> None:
    """Run a test twice, the second time treating groups of more than five rows as skewed."""
    if request.param == "sliced groups":
        set_option(GROUP_LIMIT_OPTION, 5)


@pytest.fixture
def make_store(spark, tmp_path_factory) -> Callable[..., Store]:
    """Return a factory for stores seeded with the given rows, keyed by table name."""

    def create_store(**tables) -> Store:
        base_dir = tmp_path_factory.mktemp("store")
        export_dir = write_export(base_dir / "export", **tables)
        return Store.create(
            str(base_dir / "tables"), Snapshot.of_folder(spark, export_dir)
        )

    return create_store


@pytest.fixture
def landing(spark, tmp_path) -> LocalLandingZone:
    return LocalLandingZone(spark, tmp_path / "landing")
