"""Connected components: right on any shape of links, in few jobs."""

from __future__ import annotations

import random

import pytest

from vitrine.llm.components import connected_components
from vitrine.session import checkpoint_root

RANDOM = random.Random(8)
SHAPES = {
    "none": [],
    "loops": [(1, 1), (2, 2)],
    "repeated": [(5, 3), (3, 5), (5, 3)],
    "chain": [(i, i + 1) for i in range(60)],
    "hub in the middle": [(50, i) for i in range(100)],
    "sparse": [(RANDOM.randrange(300), RANDOM.randrange(300)) for _ in range(170)],
}


def smallest_reachable(links):
    found = {node: node for a, b in links if a != b for node in (a, b)}
    for _ in found:
        for a, b in links:
            if a != b:
                found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("shape", SHAPES)
def test_components_equal_plain_search(spark, shape):
    checkpoint_root(spark)
    rows = connected_components(spark.createDataFrame(SHAPES[shape], "a long, b long")).collect()
    assert len(rows) == len({row.node for row in rows})
    assert {row.node: row.component for row in rows} == smallest_reachable(SHAPES[shape])


def test_components_take_few_jobs(spark):
    """The driver keeps a record of every job and its tasks, so their number bounds its memory."""
    checkpoint_root(spark)
    links = spark.createDataFrame(SHAPES["hub in the middle"], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("components", "links of one hub")
    try:
        connected_components(links)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("components")) <= 15
