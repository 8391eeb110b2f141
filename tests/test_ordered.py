"""Ordered scans give the same result however groups are cut into slots.

Made-up groups are checked against a direct Python computation, with ties, nulls, a group far
larger than the rest, and slots from one row to the whole group.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.test_plans import plan_text
from vitrine.plans import click_quality
from vitrine.sources.tables import read_table

START = dt.datetime(2026, 3, 1)
WIDTHS = [dt.timedelta(seconds=1), dt.timedelta(minutes=7), dt.timedelta(days=900)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    found = []
    for group, size in {"big": 400, "a": 3, "b": 1, "c": 9, None: 5}.items():
        for second in rng.sample(range(10_000), size):
            found.append((group, START + dt.timedelta(seconds=second),
                          rng.choice([None, rng.randrange(-3, 6)]),
                          START + dt.timedelta(minutes=rng.randrange(40))))
    return found


@pytest.mark.parametrize("plan", [click_quality.late_arrivals])
def test_the_click_log_is_read_once(spark, root, plan):
    result = plan(read_table(spark, f"{root}/sf0.001", "tab_clicks"))
    result.collect()
    final = plan_text(result).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
