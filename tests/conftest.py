import os

import pytest

from callsheet.operators.graph.cast_graph import MAX_BROADCAST_EDGES
from callsheet.operators.skew import HOT_KEY_ROWS
from callsheet.session import session_builder, session_settings
from tests import odd_catalogue
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("callsheet-tests")
        .master(os.environ.get("TEST_MASTER", "local[*]"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.shuffle.sort.bypassMergeThreshold", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def hot_keys(spark):
    """Force skew handling on small tables: disable broadcasts and use a 12-row hot-key limit."""
    overrides = {
        HOT_KEY_ROWS[0]: "12",
        MAX_BROADCAST_EDGES[0]: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides):
        yield


def data_dir_for_scale(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_catalogue.generate_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, odd_tables):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
