"""Folder tables as streams, unfinished output, and strict loading under a filter."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from vitrine.sources.tables import load_catalog


def test_a_filter_does_not_hide_a_broken_row(spark):
    folder = tempfile.mkdtemp(prefix="strict-")
    for rows in ([(1, "a")], [(2, None)]):
        spark.createDataFrame(rows, "id INT, name STRING").coalesce(1).write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema
    with pytest.raises(Exception, match="missing:name"):
        load_catalog(spark, folder, schema).where(F.col("id") == 1).collect()
