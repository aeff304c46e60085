import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from dayvane.catalog import QUERIES
from dayvane.session import build_session
from tests import awkward_data
from tests.settings import only_a_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Results must not depend on the time zone, so use one far from UTC with a 45-minute offset.
    # Retry failed tasks once, as on a cluster. Jobs this short gain nothing from higher JIT tiers.
    session = build_session(
        "dayvane-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def on_a_cluster(spark) -> Iterator[None]:
    """Simulate a cluster by patching the master URL. The shared directory has no URI scheme."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
        yield


@pytest.fixture(scope="module")
def in_a_warehouse(spark, on_a_cluster, tmp_path_factory) -> Iterator[None]:
    """Configure the simulated cluster with a warehouse but no checkpoint directory."""
    with only_a_warehouse(spark, f"file:{tmp_path_factory.mktemp('warehouse')}"):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of captured sample tables, which contain typical dirty data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every table and return their directory."""
    return awkward_data.write_empty_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(spark, request) -> Iterator[dict[str, Future]]:
    """Run the module's selected test queries concurrently, as they mostly wait on tiny inputs."""

    def run_query(name: str, input_dir: str) -> pa.Table:
        return QUERIES[name](spark, input_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    params_by_node_id = {test.nodeid: test.callspec.params for test in selected_tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            node_id: pool.submit(
                run_query, params["name"], request.getfixturevalue(params["data_dir"])
            )
            for node_id, params in params_by_node_id.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(running_queries, request) -> pa.Table:
    """Return the result of query ``name`` on ``data_dir``; both are parameters of the test."""
    return running_queries[request.node.nodeid].result()
