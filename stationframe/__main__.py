"""Run one job and write its result.

    python -m stationframe temperature.monthly_means /data/weather /out/monthly_means
    python -m stationframe readings.linear_fit /data/weather /out/fit --format csv

The job is ``<module>.<function>`` of ``stationframe.plans``; the data folder holds
``observations.parquet``, ``obs_lines.parquet`` and ``readings.parquet``. The
result replaces any earlier output at the target path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from stationframe.sources.files import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stationframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of stationframe.plans, e.g. temperature.histogram")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("out", help="path the result is written to")
    parser.add_argument("--format", default="parquet", choices=("parquet", "orc", "csv", "json"))
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"stationframe.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"stationframe {args.job}").getOrCreate()
    write_table(job(spark, args.data_dir), args.out, args.format)


if __name__ == "__main__":
    main()
