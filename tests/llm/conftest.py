import pytest

from callsheet.llm.grouping import MAX_BROADCAST_KEYS
from callsheet.session import session_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def each_plan(request, spark):
    """Run a test twice: with broadcast joins enabled, then disabled as for a large corpus."""
    no_broadcast_conf = {
        MAX_BROADCAST_KEYS[0]: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_conf if request.param == "shuffled" else {}
    ):
        yield
