"""Boundary and country tables read from tab-separated files with a header."""

import os
import tempfile

from cartoflow.operators import regions as R
from cartoflow.sources import readers as RD
from tests.helpers import assert_same_multiset, spark_rows


def test_tsv_boundaries_and_country_names_build_the_same_regions(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-tsv-")
    shapes = RD.read_shapes(spark, os.path.join(sf_dir, "shapes.parquet"))
    info = spark.read.parquet(os.path.join(sf_dir, "country_info.parquet"))
    # Header names as the boundary files spell them; extra columns are ignored.
    shapes_tsv = os.path.join(folder, "shapes.txt")
    with open(shapes_tsv, "w", encoding="utf-8") as f:
        f.write("geoNameId\tgeoJSON\n")
        for r in shapes.orderBy("geonameid").collect():
            f.write(f"{r['geonameid']}\t{r['geojson']}\n")
    info_tsv = os.path.join(folder, "country_info.txt")
    with open(info_tsv, "w", encoding="utf-8") as f:
        f.write("ISO\tCountry\tPopulation\tgeonameid\n")
        for r in info.collect():
            f.write(f"{r['iso']}\t{r['country']}\t{r['population']}\t{r['geonameid']}\n")
    from_tsv = R.build_regions(RD.read_shapes(spark, shapes_tsv, "tsv"),
                               RD.read_country_info(spark, info_tsv, "tsv"))
    from_parquet = R.build_regions(shapes, RD.read_country_info(
        spark, os.path.join(sf_dir, "country_info.parquet")))
    assert from_tsv.count() == 42
    assert_same_multiset(spark_rows(from_tsv), spark_rows(from_parquet))
    got = {r["geonameid"]: r["geojson"] for r in RD.read_shapes(spark, shapes_tsv, "tsv").collect()}
    want = {r["geonameid"]: r["geojson"] for r in shapes.collect()}
    assert got == want
