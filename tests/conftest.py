import pytest

from tests import odd_rows
from tests.support import LOW_MEMORY_CONF, write_datasets
from wattlake.plans.lake import Lake
from wattlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unusual time zone, which must not affect any result. Failed tasks are retried once."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session that forces the large-input code paths: skewed groups are split and broadcasts are disabled."""
    session = spark.newSession()
    for key, value in LOW_MEMORY_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Parametrize a test over the default and low-memory sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))
