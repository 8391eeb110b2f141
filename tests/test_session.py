"""Where jobs keep state: the configured checkpoint folder, or one derived consistently."""

from __future__ import annotations

from vitrine.session import checkpoint_root, shared_dir


def test_configured_checkpoint_folder_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")
    assert shared_dir(spark, "tables", "x") == f"{configured.rstrip('/')}/vitrine/tables/x"
    fresh = {shared_dir(spark, "runs", fresh=True) for _ in range(3)}
    assert len(fresh) == 3


def test_fallback_is_stable_without_the_setting(spark):
    # A second session of the same context without the SQL-visible setting: the folder
    # registered on the context is used, and repeated calls agree.
    other = spark.newSession()
    first = checkpoint_root(other)
    assert first == checkpoint_root(other)
    assert first
