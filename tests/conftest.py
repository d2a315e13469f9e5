import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fieldfacts.session import BASE_CONF
from fieldfacts.sources.schemas import TABLES


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("fieldfacts-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in BASE_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldfacts-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return folder


@pytest.fixture
def tables(spark, tmp_path, empty_tables):
    """Write small hand-built tables with their declared schemas; return the folder.

    Tables not given are empty.
    """
    def write(**rows_by_table):
        folder = tmp_path / "tables"
        folder.mkdir(exist_ok=True)
        for name, schema in TABLES.items():
            target = folder / f"{name}.parquet"
            if name in rows_by_table:
                spark.createDataFrame(rows_by_table[name], schema).coalesce(1).write.mode(
                    "overwrite").parquet(str(target))
            elif not target.exists():
                target.symlink_to(empty_tables / f"{name}.parquet")
        return str(folder)
    return write
