"""Run one job from the command line.

    python -m clvspark <job> <data_dir> [--show N] [--output PATH]

``data_dir`` holds the input tables as Parquet (``invoice_lines``,
``workbook_files``, ``lifetime_summaries``). The result is printed, or written
as Parquet to ``--output``. Tables the job keeps go under the session's
``spark.checkpoint.dir``, which must be set (e.g. with ``--conf`` in
``spark-submit``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clvspark import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clvspark", description="Run a customer lifetime value job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clvspark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
