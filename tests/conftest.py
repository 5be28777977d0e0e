import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from stepflow.session import session_builder
from stepflow.sources.store import Draft, Store
from stepflow.streaming.catalog import STREAMS, start_stream
from tests.awkward_tables import (
    make_edge_case_tables,
    make_reference_tables,
    write_tables,
)
from tests.support import LARGE_SCALE_CONF, settings

N_BATCHES = 4


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("stepflow-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, for which the C2 JIT compiler never pays off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def no_patients(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no_patients"), make_reference_tables())


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small_tables", "awkward", "no_patients"])
def folder(request) -> str:
    """Parametrize over realistic, edge-case (with the large-scale config) and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(awkward, store, tmp_path, monkeypatch):
    """Stream a job's source table in batches. By default the second crashes after publishing."""

    original_publish = Store.publish

    def publish_and_crash(self: Store, output: str, number: int, draft: Draft) -> None:
        original_publish(self, output, number, draft)
        raise OSError("lost before the position was saved")

    def run_job(job: str) -> None:
        for query in start_stream(job, str(tmp_path / "inbox"), awkward, store):
            query.awaitTermination()

    def run_in_batches(job: str, crash: bool = True) -> None:
        table = pq.read_table(f"{awkward}/{STREAMS[job][1]}.parquet")
        (tmp_path / "inbox").mkdir()
        for batch in range(N_BATCHES):
            pq.write_table(
                table[batch::N_BATCHES], tmp_path / "inbox" / f"{batch}.parquet"
            )
            if crash and batch == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "publish", publish_and_crash)
                    run_job(job)
            run_job(job)

    return run_in_batches
