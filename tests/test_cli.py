"""The command-line runner writes a new run folder and never touches earlier ones."""

from __future__ import annotations

import os

from vitrine.__main__ import main
from vitrine.jobs import JOBS


def test_registry_names_every_job():
    assert len(JOBS) == 52 and all(callable(j) for j in JOBS.values())


def test_cli_writes_new_runs(spark, root, tmp_path):
    out = str(tmp_path / "out")
    first = main(["stack_grid", f"{root}/sf0.001", out])
    second = main(["stack_grid", f"{root}/sf0.001", out])
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count() > 0


def test_partitions_follow_input_size(spark, root, tmp_path):
    from vitrine.session import shuffle_partitions_for

    assert shuffle_partitions_for(spark, [f"{root}/sf0.01"]) == 8
    assert shuffle_partitions_for(spark, [f"{root}/sf0.01"], target_bytes=1 << 20, minimum=1) > 1
    out = main(["mockup_kind", f"{root}/sf0.001", str(tmp_path / "o"), "--size-partitions"])
    assert spark.read.parquet(out).count() > 0
