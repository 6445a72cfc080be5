"""Run one job from the command line and write its result.

    python -m shoplens gold.product_performance /data/shop /data/out/product_performance
    python -m shoplens baskets.basket_pair_counts /data/shop /data/out/pairs --format csv --master local[8]

The job is ``<module>.<function>`` from ``shoplens.jobs``; it reads the
folder of input tables and its result is written to the output path.
"""

from __future__ import annotations

import argparse
import importlib

from shoplens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in shoplens.jobs, e.g. gold.product_performance")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master; default: taken from the environment")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"shoplens.jobs.{module_name}"), function_name)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, app_name=f"shoplens {args.job}", conf=conf)
    try:
        job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
