"""Command line: ``python -m cartoflow <command> ...`` (or via spark-submit).

Commands:
  build    run the batch job: nodes + boundaries + country names -> point store
  lookup   print the points of one country and category as JSON lines
  refresh  bring a store up to date with a node change feed
  export   write one JSON record per selection of a store

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``) come from spark-submit; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cartoflow.functions.tags import DEFAULT_CATEGORIES
from cartoflow.operators.regions import DEFAULT_COUNTRIES
from cartoflow.session import local_session


def _session(local: bool) -> SparkSession:
    """The session of ``spark-submit`` with all its settings, or a tuned one on this machine."""
    if local:
        return local_session()
    return SparkSession.builder.appName("cartoflow").getOrCreate()


def _names(path: str | None, default):
    if not path:
        return default
    with open(path, encoding="utf-8") as f:
        return tuple(line.strip() for line in f if line.strip())


def _config(args):
    from cartoflow.plans.pipeline import JobConfig
    return JobConfig(countries=_names(args.countries, DEFAULT_COUNTRIES),
                     categories=_names(args.categories, DEFAULT_CATEGORIES),
                     method=args.method, rings=args.rings, band_deg=args.band_deg,
                     cell_deg=args.cell_deg)


def main(argv=None) -> int:
    """Parse the command line and run one command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="cartoflow")
    parser.add_argument("--local", action="store_true",
                        help="run on this machine with settings for one, not as submitted")
    sub = parser.add_subparsers(dest="command", required=True)

    def job_args(p):
        p.add_argument("--shapes", required=True)
        p.add_argument("--country-info", required=True)
        p.add_argument("--shapes-format", default="parquet", choices=["parquet", "tsv"])
        p.add_argument("--country-info-format", default="parquet", choices=["parquet", "tsv"])
        p.add_argument("--countries", help="file with one lower-case country name per line")
        p.add_argument("--categories", help="file with one category word per line")
        p.add_argument("--method", default="crossing",
                       choices=["crossing", "angle_sum", "segment_ray", "quantized"])
        p.add_argument("--rings", default="holes", choices=["holes", "legacy"])
        p.add_argument("--band-deg", type=float, help="latitude band height of the index")
        p.add_argument("--cell-deg", type=float, help="longitude cell width of the index")

    b = sub.add_parser("build", help="build the point store")
    b.add_argument("--nodes", required=True)
    b.add_argument("--out", required=True)
    job_args(b)

    r = sub.add_parser("refresh", help="apply a change feed to a store")
    r.add_argument("--nodes", required=True, help="node snapshot the store was built from")
    r.add_argument("--changes", required=True)
    r.add_argument("--store", required=True)
    job_args(r)

    lk = sub.add_parser("lookup", help="points of one selection as JSON lines")
    lk.add_argument("--store", required=True)
    lk.add_argument("--country", required=True)
    lk.add_argument("--category", required=True)

    ex = sub.add_parser("export", help="one JSON record per selection")
    ex.add_argument("--store", required=True)
    ex.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.local)
    from cartoflow.plans import pipeline as PL
    from cartoflow.plans import store as ST
    from cartoflow.sources import readers as RD

    if args.command == "build":
        PL.build_poi_store(spark, args.nodes, args.shapes, args.country_info, args.out,
                           _config(args), args.shapes_format, args.country_info_format)
    elif args.command == "refresh":
        from cartoflow.plans.refresh import refresh_poi_store
        config = _config(args)
        shapes = RD.read_shapes(spark, args.shapes, args.shapes_format)
        info = RD.read_country_info(spark, args.country_info, args.country_info_format)
        from cartoflow.sources.schemas import NODE_COLUMNS
        snapshot = RD.read_nodes(spark, args.nodes, NODE_COLUMNS)
        changes = RD.read_node_changes(spark, args.changes)
        refresh_poi_store(spark, snapshot, changes, PL.region_index(shapes, info, config),
                          args.store, config)
    elif args.command == "lookup":
        rows = ST.lookup(spark, args.store, args.country, args.category)
        for line in rows.toJSON().toLocalIterator():
            sys.stdout.write(line + "\n")
    elif args.command == "export":
        ST.write_json_export(ST.export_json(RD.read_store(spark, args.store)), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
