"""Run one plan from the command line.

    spark-submit -m playlytics top_titles /data/raw --output /data/reports/top_titles
    python -m playlytics daily_volume /data/raw --show 20

Every public function of the plans modules that takes (spark, raw_dir) is a command.
"""

from __future__ import annotations

import argparse
import inspect

from playlytics.plans import exports, jobs, reports, steps, streams, warehouse


def commands() -> dict:
    found = {}
    for module in (reports, jobs, exports, streams, steps, warehouse):
        for name, fn in vars(module).items():
            own = inspect.isfunction(fn) and fn.__module__ == module.__name__
            if name.startswith("_") or not own:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    table = commands()
    parser = argparse.ArgumentParser(prog="playlytics")
    parser.add_argument("plan", choices=sorted(table))
    parser.add_argument("raw_dir", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession
    from playlytics.session import SESSION_DEFAULTS, use_utc
    builder = SparkSession.builder.appName(f"playlytics-{args.plan}")
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = use_utc(builder.getOrCreate())
    result = table[args.plan](spark, args.raw_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
