import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from coldtrail.session import build_session
from coldtrail.sources.folder import Folder
from coldtrail.workspace import scratch_scope
from tests.awkward import build_edge_case_tables
from tests.building import make_arrow_table, write_tables
from tests.model.estate import DatasetModel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession.

    Chunks and Arrow batches are tiny so that small datasets cross their boundaries. The unusual time zone checks
    that results do not depend on the session time zone.
    """
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "250",
        "spark.coldtrail.chunkBits": "6",
        # Whole-stage codegen costs more time than it saves on a few rows.
        "spark.sql.codegen.wholeStage": "false",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DatasetModel:
    return DatasetModel(build_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def out_path(tmp_path) -> Path:
    return tmp_path / "out put"


@pytest.fixture
def out(spark, out_path) -> Folder:
    return Folder.at(spark, str(out_path))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a table name or DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture
def data_dir(spark, tmp_path_factory):
    """Return a factory that writes the input tables to a new directory; omitted tables are written empty."""
    return lambda **tables: str(
        write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def setting(spark):
    @contextmanager
    def override_conf(name, value):
        previous = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            (
                spark.conf.unset(name)
                if previous is None
                else spark.conf.set(name, previous)
            )

    return override_conf
