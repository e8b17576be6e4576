"""Run one job from the command line.

    python -m biotally JOB ROOT [--show N] [--save PATH]

``ROOT`` is the folder holding the input tables. The job's result is shown
(``--show``) and/or saved as Parquet (``--save``). ``python -m biotally
--list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from biotally.plans import cpu_jobs, message_jobs, occurrence_reports, page_jobs, report_jobs, streaming_jobs


def jobs() -> dict:
    found = {}
    for module in (occurrence_reports, message_jobs, page_jobs, cpu_jobs, report_jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m biotally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show (0: none)")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"give a job ({', '.join(sorted(available))}) and the folder holding its tables")
    spark = SparkSession.builder.appName(f"biotally-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
