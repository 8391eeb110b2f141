"""Relations between jobs that must hold on any input, checked on the medium tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.operators.entries import positioned_entries
from vitrine.plans import catalog
from vitrine.sources.tables import read_table


@pytest.fixture(scope="module")
def base(root):
    return f"{root}/sf0.01"


def test_exploded_rows_equal_summed_list_sizes(spark, base):
    projects = read_table(spark, base, "showcase_projects").dropDuplicates(["entry_id"])
    # A null list adds no rows (size() would report -1 for it).
    sizes = projects.select(sum(F.when(F.col(c).isNotNull(), F.size(c)).otherwise(0)
                                for c in catalog.PROJECT_LISTS).alias("n"))
    assert catalog.project_list_items(spark, base).count() == sizes.agg(F.sum("n")).first()[0]


def test_repartitioning_changes_nothing(spark, base):
    projects = read_table(spark, base, "showcase_projects")
    once = catalog.catalog_positions(spark, base).collect()
    shuffled = projects.repartition(13, F.rand(seed=5)).orderBy(F.rand(seed=9))
    again = positioned_entries(shuffled, []).select("entry_id", "catalog_id", "pos").collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
