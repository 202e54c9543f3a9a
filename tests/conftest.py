import os
import tempfile

import duckdb
import pytest

from cartoflow.session import local_session

TABLES = ("osm_nodes", "extract_nodes", "shapes", "country_info", "node_changes",
          "selection_requests", "nearby_requests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    s = local_session("*", shuffle_partitions=8, app_name="cartoflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        work = tempfile.mkdtemp(prefix="cartoflow-tests-")
        s.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield s


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
