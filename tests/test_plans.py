"""Physical plans: everything runs in the JVM, nothing pairs rows, scans are pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from vitrine.jobs import JOBS
from vitrine.plans import catalog, panels

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_pairing(spark, root, name):
    text = plan_text(JOBS[name](spark, f"{root}/sf0.001"))
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in text, f"{name} plans {node}"


def test_list_filter_reaches_the_scan(spark, root):
    text = plan_text(catalog.scraper_listing_cards(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(list_name), EqualTo(list_name,mock_roles)]" in text


def test_positions_read_only_their_columns(spark, root):
    text = plan_text(catalog.catalog_positions(spark, f"{root}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("summary" not in s and "title" not in s for s in schemas)


def test_page_load_view_ranks_nothing(spark, root):
    text = plan_text(panels.page_load_view(spark, f"{root}/sf0.001"))
    assert "Window" not in text
