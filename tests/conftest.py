import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.session import build_session
from gleanery.sources.landing import SCHEMAS

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that whole-table tests read",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further Spark setting",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **dict(setting.split("=", 1) for setting in request.config.getoption("--conf")),
    }
    session = build_session("gleanery tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def land(spark, tmp_path_factory):
    """Write lists of dicts as Parquet landing tables. Omitted tables are empty and omitted columns are null."""
    schemas = {
        name: to_arrow_schema(StructType.fromDDL(ddl)) for name, ddl in SCHEMAS.items()
    }

    def write_tables(**tables):
        landing_dir = tmp_path_factory.mktemp("landed")
        for name in schemas | tables:
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schemas[name]),
                landing_dir / f"{name}.parquet",
            )
        return str(landing_dir)

    return write_tables


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
