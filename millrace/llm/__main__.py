"""Run a ready-made job over a corpus folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm.queries import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    parser.add_argument("job", choices=jobs, metavar="job", help="one of: %(choices)s")
    parser.add_argument("folder", help="corpus folder")
    parser.add_argument("output", help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"millrace {args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
