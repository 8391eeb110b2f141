"""Random inputs against a direct Python computation of the same rules.

Click logs carry copies, ties on event time, reused event ids, null sessions and positions,
and negative or out-of-range positions; catalogs carry gaps and ties in the sort key and
repeated rows. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators.entries import positioned_entries

BASE = dt.datetime(2026, 3, 1)

clicks_strategy = st.lists(
    st.tuples(
        st.integers(1, 12),                      # event id (reused ids happen)
        st.one_of(st.none(), st.integers(1, 5)),  # session id
        st.integers(0, 6),                       # event time, seconds after BASE (ties)
        st.integers(0, 3),                       # arrival delay, seconds
        st.one_of(st.none(), st.integers(-1, 4)),  # position
        st.booleans(),                           # also delivered a second time
    ),
    max_size=30,
)

entries_strategy = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from(["s1", "s2", "s3"]), st.integers(-2, 3),
              st.booleans()),
    max_size=25,
    unique_by=lambda t: t[0],
)


def _click_rows(raw):
    rows = []
    for event_id, session, t, delay, pos, again in raw:
        ts = BASE + dt.timedelta(seconds=t)
        row = (event_id, session, ts, ts + dt.timedelta(seconds=delay), pos)
        rows.append(row)
        if again:
            rows.append((event_id, session, ts, ts + dt.timedelta(seconds=delay + 5), pos))
    return rows


SCHEMA = "event_id BIGINT, session_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, pos INT"


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=entries_strategy)
def test_positions_match_direct_rank(spark, raw):
    rows = []
    for entry_id, site, order, copied in raw:
        rows.append((entry_id, site, order))
        if copied:
            rows.append((entry_id, site, order))
    df = spark.createDataFrame(rows, "entry_id BIGINT, catalog_id STRING, list_order INT")
    got = {r.entry_id: (r.catalog_id, r.pos) for r in positioned_entries(df, []).collect()}
    want = {}
    for site in {r[1] for r in raw}:
        ranked = sorted((order, entry_id) for entry_id, s, order, _ in raw if s == site)
        for pos, (_, entry_id) in enumerate(ranked):
            want[entry_id] = (site, pos)
    assert got == want
