"""The command line builds a store and answers a lookup from it."""

import io
import json
import os
import subprocess
import sys
import tempfile
from contextlib import redirect_stdout

from cartoflow.__main__ import main
from cartoflow.sources import readers as RD


def test_build_then_lookup(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="run-cli-") + "/store"
    assert main(["build", "--nodes", f"{d}/osm_nodes.parquet", "--shapes",
                 f"{d}/shapes.parquet", "--country-info", f"{d}/country_info.parquet",
                 "--out", out, "--cell-deg", "0.5"]) == 0
    store = RD.read_store(spark, out)
    first = store.select("country", "condition").first()
    want = store.where((store.country == first["country"])
                       & (store.condition == first["condition"])).count()
    buf = io.StringIO()
    with redirect_stdout(buf):
        assert main(["lookup", "--store", out, "--country", first["country"],
                     "--category", first["condition"]]) == 0
    rows = [json.loads(line) for line in buf.getvalue().splitlines() if line.strip()]
    assert len(rows) == want and set(rows[0]) == {"latitude", "longitude"}


def test_session_keeps_the_submitted_settings():
    """Run apart, since a process has one Spark context."""
    code = ("from cartoflow.__main__ import _session; s = _session(False); "
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=777 "
                        "--conf spark.ui.enabled=false pyspark-shell"}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 777" in out.stdout
