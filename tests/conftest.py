import pytest

from shiplag.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_setting(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(session_setting):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as a large table would."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
