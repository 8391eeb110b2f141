"""The stored selection table under any split of the log, and the site snapshot round trip."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import ddl, diff, duck, duck_rows, spark_rows
from vitrine.plans.catalog import numbered_lists
from vitrine.plans.snapshot import site_documents
from vitrine.plans.upsert import apply_batches, merge_selection, read_version
from vitrine.operators.entries import positioned_entries
from vitrine.sources.tables import read_table

LATEST_SQL = """WITH counted AS (
  SELECT DISTINCT event_id, session_id, ts, pos FROM tab_clicks
  WHERE session_id IS NOT NULL AND pos IS NOT NULL)
SELECT session_id, pos AS selected_pos, ts AS last_ts, event_id AS last_event_id FROM counted
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC, pos DESC) = 1"""


def _split(clicks, parts: int, column: str):
    bucket = F.pmod(F.xxhash64(column), F.lit(parts))
    return [clicks.where(bucket == i) for i in range(parts)]


def test_any_split_and_order_gives_latest_click(spark, root):
    base = f"{root}/odd"
    clicks = read_table(spark, base, "tab_clicks")
    _, expected = duck_rows(duck(base), LATEST_SQL)
    for parts, column, reverse in [(1, "event_id", False), (4, "event_id", False),
                                   (3, "received_at", True)]:
        batches = _split(clicks, parts, column)
        if reverse:
            batches = batches[::-1]
        table = apply_batches(spark, batches, tempfile.mkdtemp(prefix="upsert-"))
        assert ddl(table) == "session_id BIGINT, selected_pos INT, last_ts TIMESTAMP, last_event_id BIGINT"
        got = spark_rows(table)
        assert got == expected, diff(got, expected)


def test_reapplying_a_batch_changes_nothing(spark, root):
    clicks = read_table(spark, f"{root}/sf0.001", "tab_clicks")
    table_dir = tempfile.mkdtemp(prefix="upsert-")
    once = apply_batches(spark, [clicks], table_dir)
    twice = merge_selection(once, clicks)
    assert spark_rows(once) == spark_rows(twice)
    assert read_version(spark, table_dir, 0).count() == 0


def test_site_documents_hold_every_entry_once_in_order(spark, root):
    base = f"{root}/sf0.01"
    tables = [read_table(spark, base, t) for t in (
        "showcase_projects", "showcase_stack", "showcase_experiences", "showcase_lists")]
    docs = site_documents(*tables)
    assert docs.columns == ["catalog_id", "projects", "stack", "experiences", "lists"]
    assert docs.count() == docs.select("catalog_id").distinct().count()
    flat_projects = docs.select("catalog_id", F.posexplode("projects").alias("i", "p"))
    got = {(r.catalog_id, r.p.pos): (r.p.entry_id, r.i) for r in flat_projects.collect()}
    want = {(r.catalog_id, r.pos): r.entry_id
            for r in positioned_entries(tables[0], []).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(i == pos for (_, pos), (_, i) in got.items())
    flat_lists = docs.select("catalog_id", F.explode("lists").alias("x"))
    got_lists = sorted((r.catalog_id, r.x.list_name, r.x.pos, r.x.entry_id) for r in flat_lists.collect())
    want_lists = sorted((r.catalog_id, r.list_name, r.pos, r.entry_id)
                        for r in numbered_lists(tables[3]).collect())
    assert got_lists == want_lists
    for name in ("stack", "experiences"):
        total = docs.select(F.sum(F.size(name))).first()[0]
        assert total == tables[1 if name == "stack" else 2].select("entry_id").distinct().count()
