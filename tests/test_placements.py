"""Past project lists against a plain replay of the change log, and rules that reports on them keep.

The logs are made up for the tests: several sites, withdrawals and returns, writes that replace each
other within one export, writes that change nothing, and visits before, at and after exports.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vitrine.operators.placements import entry_writes, list_versions, placement_periods, version_lists
from vitrine.plans.placements import attributed_clicks, placed_counts
from vitrine.plans.sites import unseen_changes
from vitrine.plans.upsert import (
    LISTING_TABLE_SCHEMA,
    apply_batches,
    current_listing,
    merge_listing,
)

CHANGES = "change_id BIGINT, catalog_id STRING, entry_id BIGINT, exported_at TIMESTAMP, list_order INT"
VISITS = "session_id BIGINT, catalog_id STRING, started_at TIMESTAMP"
CLICKS = "event_id BIGINT, session_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, pos INT"
START = dt.datetime(2026, 1, 1)


def day(number: float) -> dt.datetime:
    return START + dt.timedelta(days=number)


def made_up_log(seed: int, size: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), size)
    return [(change, rng.choice("ab"), rng.randrange(6), day(rng.randrange(60)),
             rng.choice([None, 1, 2, 2, 3])) for change in ids]


def list_at(log: list[tuple], site: str, moment: dt.datetime) -> list[int]:
    """The site's entries in order, by reading its whole log up to ``moment``."""
    newest: dict[int, tuple] = {}
    for change, catalog, entry, exported, order in log:
        if catalog == site and exported <= moment:
            newest[entry] = max(newest.get(entry, (START, -1, None)), (exported, change, order),
                                key=lambda write: write[:2])
    return [entry for _, entry in sorted(
        (order, entry) for entry, (_, _, order) in newest.items() if order is not None)]


def periods(spark, log):
    writes = entry_writes(spark.createDataFrame(log, CHANGES))
    versions = list_versions(writes)
    return placement_periods(version_lists(writes, versions), versions).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_periods_match_a_replay(spark, seed):
    log = made_up_log(seed)
    found = periods(spark, log)
    assert all(row.valid_to is None or row.valid_from < row.valid_to for row in found)
    for site in "ab":
        for number in range(-1, 62):
            now = {row.pos: row.entry_id for row in found if row.catalog_id == site
                   and row.valid_from <= day(number) and (row.valid_to is None or day(number) < row.valid_to)}
            assert now == dict(enumerate(list_at(log, site, day(number))))
    # Neighbouring periods of an entry differ in position, or have a gap between them.
    ends = {(row.catalog_id, row.entry_id, row.pos, row.valid_to) for row in found}
    assert not any((row.catalog_id, row.entry_id, row.pos, row.valid_from) in ends for row in found)


def test_clicks_name_the_entry_that_was_there(spark):
    log = made_up_log(3)
    rng = random.Random(4)
    visits = [(session, rng.choice(["a", "b", "A", None]), day(rng.randrange(-2, 62)))
              for session in range(80)]
    clicks = [(event, rng.randrange(90), day(rng.randrange(99)), day(99), rng.choice([None, -1, 0, 1, 2, 9]))
              for event in range(300)]
    tables = spark.createDataFrame(visits, VISITS), spark.createDataFrame(clicks + clicks[:9], CLICKS)
    found = {row.event_id: row.entry_id for row in attributed_clicks(
        *tables, spark.createDataFrame(log, CHANGES)).collect()}
    sites = {session: (site, started) for session, site, started in visits}
    want, shown, hit = {}, {}, {}
    for event, session, _, _, pos in clicks:
        if session in sites and pos is not None:
            listed = dict(enumerate(list_at(log, *sites[session])))
            want[event] = listed.get(pos)
    assert found == want

    for session, (site, started) in sites.items():
        for pos, entry in enumerate(list_at(log, site, started)):
            key = site, entry, pos
            shown[key] = shown.get(key, 0) + 1
            hit[key] = hit.get(key, 0) + any(c[1] == session and c[4] == pos for c in clicks)
    counts = placed_counts(*tables, spark.createDataFrame(log, CHANGES)).collect()
    assert {tuple(row)[:3]: (row.shown_visits, row.clicked_visits) for row in counts} == {
        key: (shown[key], hit[key]) for key in shown}


def test_later_exports_never_change_past_clicks(spark):
    log = made_up_log(5)
    visits = spark.createDataFrame([(n, "a", day(n)) for n in range(30)], VISITS)
    clicks = spark.createDataFrame([(n, n % 30, day(n), day(n), n % 4) for n in range(90)], CLICKS)
    until = [row for row in log if row[3] <= day(29)]
    both = [sorted(map(str, attributed_clicks(visits, clicks, spark.createDataFrame(part, CHANGES)).collect()))
            for part in (log, until)]
    assert both[0] == both[1]


def test_stale_sites_by_kind_of_change(spark):
    before = [(site, entry, entry, 0) for site in ("swapped", "undone", "shorter", "spread", "longer")
              for entry in (1, 2, 3)]
    after = [("swapped", 3, 0, 20), ("undone", 3, 0, 20), ("undone", 3, 3, 21), ("shorter", 1, None, 20),
             ("spread", 3, 90, 20), ("longer", 4, 1, 20), ("new", 1, 1, 20), ("unvisited", 1, 1, 20)]
    log = [(n, site, entry, day(at), order) for n, (site, entry, order, at) in enumerate(before + after)]
    visits = [(n, site, day(10)) for n, site in enumerate(
        ["swapped", "undone", "shorter", "spread", "longer", "new", "nowhere", None])]
    found = unseen_changes(spark.createDataFrame(visits, VISITS), spark.createDataFrame(log, CHANGES))
    assert {(r.catalog_id, r.added_entries, r.reordered) for r in found.collect()} == {
        ("swapped", 0, True), ("longer", 1, False), ("new", 1, False)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_listing_is_the_same_for_every_split_and_order(spark, tmp_path, seed):
    log = made_up_log(6, size=120)
    random.Random(seed).shuffle(log)
    parts = [log[i::seed + 1] for i in range(seed + 1)]
    batches = [spark.createDataFrame(part, CHANGES) for part in parts + parts[:1]]
    table = apply_batches(spark, batches, str(tmp_path), merge=merge_listing, schema=LISTING_TABLE_SCHEMA)
    found = {(r.catalog_id, r.list_order, r.entry_id) for r in current_listing(table).collect()}
    for site in "ab":
        assert [e for s, _, e in sorted(found) if s == site] == list_at(log, site, day(99))


def test_no_tables_no_rows(spark):
    empty = [spark.createDataFrame([], schema) for schema in (VISITS, CLICKS, CHANGES)]
    assert attributed_clicks(*empty).count() == placed_counts(*empty).count() == 0
    assert periods(spark, []) == []
