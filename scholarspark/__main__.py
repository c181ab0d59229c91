"""Run one job from the command line and write its result.

    python -m scholarspark wos.citation_history /data/warehouse /data/out/history
    spark-submit scholarspark/__main__.py mag.citation_bfs_levels /data/warehouse /data/out/levels --param k=3

The job is ``<module>.<name>`` under ``scholarspark.jobs``; ``--param`` passes keyword
parameters (integers and floats are converted); ``--format`` is parquet (default), csv
or json. The output folder is overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from scholarspark.session import recommended_conf


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scholarspark", description="Run one scholarspark job.")
    parser.add_argument("job", help="module.name under scholarspark.jobs, e.g. wos.citation_history")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("out", help="output folder (overwritten)")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"scholarspark.jobs.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    builder = SparkSession.builder.appName(f"scholarspark {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    recommended_conf(spark)
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
