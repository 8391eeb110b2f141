"""Click-log operators: which clicks count, one row per event, and each session's latest click.

A click counts when it names a session and a position. Delivery is at least once, so one
event can appear in several rows. Rows that agree on event id, session, event time and
position are copies of one event; a row that reuses an event id with other values is a
different event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event order within a session: event time, then the event id to break ties, then the
# position (only events that reuse an id at the same instant need it).
EVENT_ORDER = ("ts", "event_id", "pos")

# The columns that identify one event; rows equal on all of them are copies.
EVENT_IDENTITY = ("event_id", "session_id", "ts", "pos")


def counting_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that can move a selection: ``session_id`` and ``pos`` are both present."""
    return clicks.where(F.col("session_id").isNotNull() & F.col("pos").isNotNull())


def distinct_events(clicks: DataFrame, columns=EVENT_IDENTITY) -> DataFrame:
    """One row per event (copies dropped), keeping ``columns``. The map-side phase of the
    aggregate drops copies before the shuffle, so a heavily redelivered event costs one
    row per task, not one per copy, and the hash spreads a hot session's events."""
    return clicks.select(*columns).distinct()


def event_arrivals(clicks: DataFrame) -> DataFrame:
    """One row per event with its arrival, the earliest ``received_at`` over its copies."""
    return clicks.groupBy(*EVENT_IDENTITY).agg(F.min("received_at").alias("received_at"))


def latest_click_struct() -> Column:
    """Aggregate giving the newest click as ``struct(ts, event_id, pos)``: the greatest ts,
    then the greatest event id (then position). Copies of one event are equal, so they
    need no dedupe."""
    return F.max(F.struct("ts", "event_id", "pos"))


def latest_clicks(clicks: DataFrame) -> DataFrame:
    """Per session with a counting click: ``selected_pos``, ``last_ts``, ``last_event_id``.

    A grouped max with a partial (map-side) phase: a crawler session with a large share of
    all clicks is reduced to one row per task before the shuffle."""
    return (counting_clicks(clicks)
            .groupBy("session_id")
            .agg(latest_click_struct().alias("_last"))
            .select("session_id",
                    F.col("_last.pos").alias("selected_pos"),
                    F.col("_last.ts").alias("last_ts"),
                    F.col("_last.event_id").alias("last_event_id")))


def clicked_session_positions(clicks: DataFrame) -> DataFrame:
    """Distinct events of counting clicks, reduced to per (session_id, pos) event counts.

    The first aggregate hashes on the event id, so neither a hot session nor a hot group
    of copies lands in one task; the second collapses each session's events map-side."""
    events = distinct_events(counting_clicks(clicks))
    return events.groupBy("session_id", "pos").agg(F.count(F.lit(1)).alias("clicks"))
