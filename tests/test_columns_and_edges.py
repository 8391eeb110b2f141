"""Column expressions and operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from vitrine.operators.entries import explode_named_lists, explode_ordered, item_at, with_position
from vitrine.sources.schemas import PROJECTS_SCHEMA
from vitrine.sources.tables import index_range


def test_explode_ordered_edges(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, ["a", "a"]), (4, ["x", None, "y"])],
                               "id INT, xs ARRAY<STRING>")
    got = sorted(tuple(r) for r in explode_ordered(df, "xs", ["id"]).collect())
    assert got == [(3, 0, "a"), (3, 1, "a"), (4, 0, "x"), (4, 1, None), (4, 2, "y")]
    two = spark.createDataFrame([(1, ["p"], None), (2, [], ["q", "r"])],
                                "id INT, a ARRAY<STRING>, b ARRAY<STRING>")
    got = sorted(tuple(r) for r in explode_named_lists(two, ["a", "b"], ["id"]).collect())
    assert got == [(1, "a", 0, "p"), (2, "b", 0, "q"), (2, "b", 1, "r")]


def test_positions_item_at_and_index_range(spark):
    # Gaps and ties in the sort key; the entry id settles ties.
    df = spark.createDataFrame([(10, "s", 5), (11, "s", 5), (3, "s", 9), (7, "s", -2), (1, "t", 0)],
                               "entry_id BIGINT, catalog_id STRING, list_order INT")
    positioned = with_position(df)
    got = sorted((r.catalog_id, r.pos, r.entry_id) for r in positioned.collect())
    assert got == [("s", 0, 7), ("s", 1, 10), ("s", 2, 11), ("s", 3, 3), ("t", 0, 1)]
    assert sorted(r.entry_id for r in item_at(positioned, 1).collect()) == [10]
    assert item_at(positioned, -1).count() == 0 and item_at(positioned, 9).count() == 0
    assert [r.pos for r in index_range(spark, 7).collect()] == list(range(7))


def _project(entry_id, **overrides):
    # A made-up project entry for the tests; every field filled unless overridden.
    row = dict(entry_id=entry_id, catalog_id="pf-0000000000000001", list_order=entry_id,
               title=f"Project {entry_id}", eyebrow="e", summary="s", stack=["Go", "Go"],
               highlights=[], metric="m", accent="#abc", icon="i", visual="tutor",
               deep_dive="d", why_useful="w", workflow=[None], today=["t"])
    row.update(overrides)
    return Row(**row)


def test_generic_strict_loader_reads_json_and_parquet(spark, tmp_path):
    from vitrine.sources.tables import load_catalog

    rows = [_project(1), _project(2, visual="copilot")]
    df = spark.createDataFrame(rows, PROJECTS_SCHEMA)
    df.write.json(str(tmp_path / "ok_json"))
    df.write.parquet(str(tmp_path / "ok_parquet"))
    enums = {"visual": ["scraper", "copilot", "tutor"]}
    for fmt in ("json", "parquet"):
        got = load_catalog(spark, str(tmp_path / f"ok_{fmt}"), PROJECTS_SCHEMA, fmt, enums=enums)
        assert sorted(r.entry_id for r in got.collect()) == [1, 2]
    bad = spark.createDataFrame([_project(3, summary=None)], PROJECTS_SCHEMA)
    bad.write.json(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="breaks rule missing:summary"):
        load_catalog(spark, str(tmp_path / "bad"), PROJECTS_SCHEMA, "json", enums=enums).collect()
    # The title may be absent when only the other columns are required.
    lenient = load_catalog(spark, str(tmp_path / "bad"), PROJECTS_SCHEMA, "json",
                           required=["entry_id", "catalog_id"], enums=enums)
    assert lenient.count() == 1


def test_selected_detail_and_flag_active(spark):
    from vitrine.operators.entries import project_fields
    from vitrine.operators.selection import flag_active, selected_detail

    # Made-up selections against a three-entry site; session 5 points past the end and
    # session 6 names a site with no entries.
    catalog = spark.createDataFrame([("c", 0, 10, "A"), ("c", 1, 11, "B"), ("c", 2, 12, "C")],
                                    "catalog_id STRING, pos INT, entry_id BIGINT, title STRING")
    selection = spark.createDataFrame([(1, "c", 0), (2, "c", 1), (5, "c", 9), (6, "z", 0)],
                                      "session_id BIGINT, catalog_id STRING, selected_pos INT")
    detail = {r.session_id: (r.pos, r.entry_id, r.title)
              for r in selected_detail(selection, catalog).collect()}
    assert detail == {1: (0, 10, "A"), 2: (1, 11, "B"), 5: (9, None, None), 6: (0, None, None)}

    tabs = flag_active(selection, catalog).collect()
    per_session = {}
    for r in tabs:
        per_session.setdefault(r.session_id, []).append((r.pos, r.is_active))
    assert sorted(per_session[2]) == [(0, False), (1, True), (2, False)]
    assert sum(active for _, active in per_session[5]) == 0 and len(per_session[5]) == 3
    assert 6 not in per_session

    fields = project_fields(catalog, "title").collect()
    assert sorted(tuple(r) for r in fields) == [("c", 0, "A"), ("c", 1, "B"), ("c", 2, "C")]
