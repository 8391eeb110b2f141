"""Run one named job and write its result as a new run folder.

    python -m vitrine JOB BASE_DIR OUT_DIR [--master URL] [--format parquet|json] [--size-partitions]

BASE_DIR holds the tables as ``<table>.parquet``; the result goes to
``OUT_DIR/run=<UTC time>-<id>`` (nothing in OUT_DIR is overwritten) and the path is printed.
"""

from __future__ import annotations

import argparse

from vitrine.jobs import JOBS
from vitrine.session import build_session, shuffle_partitions_for
from vitrine.sources.outputs import write_run


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--size-partitions", action="store_true",
                        help="set spark.sql.shuffle.partitions from the input size (128 MB each)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"vitrine-{args.job}")
    if args.size_partitions:
        partitions = shuffle_partitions_for(spark, [args.base_dir])
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    path = write_run(JOBS[args.job](spark, args.base_dir), args.out_dir, fmt=args.format)
    print(path)
    return path


if __name__ == "__main__":
    main()
