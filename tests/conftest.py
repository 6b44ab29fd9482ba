import os
import tempfile

import pytest

from rivulet.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    """The small scale used by the query comparisons."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[8]", "rivulet-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "rdd"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_work(spark):
    """A fresh folder for tables written by one test."""
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture()
def tables(spark, tmp_work):
    """Writes small tables, given as ``name=(schema, rows)``, and returns their folder."""
    def write(**given):
        for name, (schema, rows) in given.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_work}/{name}.parquet")
        return tmp_work
    return write
