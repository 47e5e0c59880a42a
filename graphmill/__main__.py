"""Run one graphmill job from the command line.

    python -m graphmill --list
    python -m graphmill JOB DATA_DIR OUT_DIR
    python -m graphmill degree_file EDGES OUT
    python -m graphmill components_file ADJACENCY OUT WORK
    python -m graphmill matmul_file M N OUT WORK
    spark-submit --py-files graphmill.zip graphmill/__main__.py JOB DATA_DIR OUT_DIR

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  The job's result
is written as Parquet to ``OUT_DIR/result``; jobs that also write their own
outputs (sorted text, quarantine tables, stage tables, stream checkpoints)
write them under ``OUT_DIR/job``.  ``OUT_DIR`` must not exist yet.  On a
cluster, set ``spark.checkpoint.dir`` to a folder on shared storage: the
iterative jobs keep their per-round stage tables there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    """Every job function ``(spark, data_dir, ...)`` of the plan and streaming modules, by name."""
    from graphmill.plans import adjacency_jobs, edge_log, matrix_jobs, text_jobs
    from graphmill.streaming import incremental, streams

    found = {}
    for module in (edge_log, adjacency_jobs, matrix_jobs, text_jobs, incremental, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def run_file_job(argv: list[str]) -> int:
    """Run one of the programs that read and write text files, on the paths given."""
    from pyspark.sql import SparkSession

    from graphmill.plans import file_jobs

    fn = getattr(file_jobs, argv[0])
    names = list(inspect.signature(fn).parameters)[1:]
    if len(argv) - 1 != len(names):
        print(f"usage: graphmill {argv[0]} {' '.join(names).upper()}", file=sys.stderr)
        return 2
    fn(SparkSession.builder.appName(f"graphmill-{argv[0]}").getOrCreate(), *argv[1:])
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("degree_file", "components_file", "matmul_file"):
        return run_file_job(argv)
    parser = argparse.ArgumentParser(prog="graphmill", description="Run one graphmill job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out_dir", nargs="?", help="new folder for the job's outputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for name, fn in known.items():
            print(f"{name:42s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"graphmill-{args.job}").getOrCreate()
    fn = known[args.job]
    out = args.out_dir.rstrip("/")
    kwargs = {}
    if "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = f"{out}/job"
    elif "table_dir" in inspect.signature(fn).parameters:
        kwargs["table_dir"] = f"{out}/job"
    fn(spark, args.data_dir, **kwargs).write.mode("errorifexists").parquet(f"{out}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
