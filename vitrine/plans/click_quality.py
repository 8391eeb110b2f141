"""Data-quality reports over the click log and the visits.

The collector delivers at least once and browsers' clocks drift, so events repeat, arrive
out of order, or name no session or position. These jobs find such rows without removing
any from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import first_problem
from vitrine.operators.clicks import counting_clicks, distinct_events, event_arrivals
from vitrine.operators.ordered import running_max
from vitrine.session import shared_dir
from vitrine.sources.outputs import write_run
from vitrine.sources.tables import read_table


def late_arrivals(clicks: DataFrame) -> DataFrame:
    """Counting clicks that arrived after a newer click of their session had arrived.

    A click is late exactly when the greatest (ts, event_id) among the session's clicks
    that arrived strictly earlier is greater than its own; that click is the newest one
    that overtook it. Arrival is the earliest ``received_at`` over an event's copies."""
    scanned = running_max(event_arrivals(counting_clicks(clicks)), ["session_id"], "received_at",
                          F.struct("ts", "event_id", "pos"), "_newer")
    newer = F.struct(F.col("_newer.ts"), F.col("_newer.event_id"))
    return (scanned.where(newer > F.struct("ts", "event_id"))
            .select("event_id", "session_id", "ts", "received_at",
                    F.col("_newer.event_id").alias("newer_event_id")))


def late_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find clicks that arrived after a newer click of the same session had arrived."""
    return late_arrivals(read_table(spark, base_dir, "tab_clicks"))


LATE_CLICKS_SQL = """WITH counted AS (
  SELECT event_id, session_id, ts, pos, min(received_at) AS received_at
  FROM tab_clicks WHERE session_id IS NOT NULL AND pos IS NOT NULL GROUP BY event_id, session_id, ts, pos),
pairs AS (
  SELECT c.event_id, c.session_id, c.ts, c.pos, c.received_at,
         arg_max(d.event_id, (d.ts, d.event_id, d.pos)) AS newer_event_id
  FROM counted c JOIN counted d
    ON d.session_id = c.session_id AND (d.ts, d.event_id) > (c.ts, c.event_id) AND d.received_at < c.received_at
  GROUP BY c.event_id, c.session_id, c.ts, c.pos, c.received_at)
SELECT event_id, session_id, ts, received_at, newer_event_id FROM pairs"""


def redeliveries(clicks: DataFrame) -> DataFrame:
    """Events delivered more than once, with copy count and arrival spread."""
    return (clicks.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") >= 2))


def redelivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """List click events delivered more than once."""
    return redeliveries(read_table(spark, base_dir, "tab_clicks"))


REDELIVERED_EVENTS_SQL = """SELECT event_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM tab_clicks GROUP BY event_id HAVING count(*) >= 2"""


def unusable(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """Events that cannot move any visit's selection, with the first reason that applies:
    no session, a session that names no visit, or no position.

    Unknown sessions are found on the distinct session ids (map-side collapsed, so a
    crawler session is one row per task) and only they are joined back to the events.
    Busy sessions are known ones, so the side joined back holds no hot key and is
    usually small enough for adaptive execution to broadcast."""
    events = distinct_events(clicks, ("event_id", "session_id", "pos"))
    sessions = events.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    unknown = (sessions.join(visits.select("session_id"), "session_id", "left_anti")
               .withColumn("_unknown", F.lit(True)))
    reason = first_problem([
        (F.col("session_id").isNull(), "null_session"),
        (F.col("_unknown").isNotNull(), "unknown_session"),
        (F.col("pos").isNull(), "null_pos"),
    ])
    return (events.join(unknown, "session_id", "left")
            .select("event_id", "session_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_clicks(clicks: DataFrame, visits: DataFrame, folder: str) -> DataFrame:
    """Write the unusable events as a new run of the quarantine table in ``folder`` (the
    newest run is the table; nothing is deleted) and return the run as written."""
    path = write_run(unusable(clicks, visits), folder)
    return clicks.sparkSession.read.parquet(path)


def unusable_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine click events that cannot move any visit's selection, with the reason."""
    path = shared_dir(spark, "tables", "tab_clicks_quarantine")
    return quarantine_clicks(read_table(spark, base_dir, "tab_clicks"),
                             read_table(spark, base_dir, "visits"), path)


UNUSABLE_CLICKS_SQL = """WITH ev AS (SELECT DISTINCT event_id, session_id, pos FROM tab_clicks),
r AS (
  SELECT e.event_id, e.session_id,
         CASE WHEN e.session_id IS NULL THEN 'null_session'
              WHEN NOT EXISTS (SELECT 1 FROM visits v WHERE v.session_id = e.session_id) THEN 'unknown_session'
              WHEN e.pos IS NULL THEN 'null_pos' END AS reason
  FROM ev e)
SELECT * FROM r WHERE reason IS NOT NULL"""


def known_sites(projects: DataFrame, stack: DataFrame, experiences: DataFrame,
                lists: DataFrame) -> DataFrame:
    """Every site id found in any catalog table, flagged when it has project rows."""
    flagged = [projects.select("catalog_id", F.lit(True).alias("has_projects"))]
    for table in (stack, experiences, lists):
        flagged.append(table.select("catalog_id", F.lit(False).alias("has_projects")))
    unioned = flagged[0]
    for part in flagged[1:]:
        unioned = unioned.unionByName(part)
    return unioned.groupBy("catalog_id").agg(F.max("has_projects").alias("has_projects"))


def visits_without_site(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Visits whose site is null, unknown to every catalog, or has no projects.

    The reason is settled per distinct site id first (one row per site), and only the
    problem sites are joined back to the visits: popular sites are real ones, so the
    joined-back side holds no hot key."""
    visited = visits.where(F.col("catalog_id").isNotNull()).select("catalog_id").distinct()
    site_reason = first_problem([
        (F.col("has_projects").isNull(), "unknown_catalog"),
        (~F.col("has_projects"), "no_projects"),
    ])
    problems = (visited.join(sites, "catalog_id", "left")
                .select("catalog_id", site_reason.alias("_site_reason"))
                .where(F.col("_site_reason").isNotNull()))
    reason = F.when(F.col("catalog_id").isNull(), F.lit("null_catalog")).otherwise(F.col("_site_reason"))
    return (visits.select("session_id", "catalog_id")
            .join(problems, "catalog_id", "left")
            .select("session_id", "catalog_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unmatched_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """List visits whose site cannot be found, or has no projects, with the reason."""
    sites = known_sites(*(read_table(spark, base_dir, name) for name in (
        "showcase_projects", "showcase_stack", "showcase_experiences", "showcase_lists")))
    return visits_without_site(read_table(spark, base_dir, "visits"), sites)


UNMATCHED_VISITS_SQL = """WITH r AS (
  SELECT session_id, catalog_id,
         CASE WHEN catalog_id IS NULL THEN 'null_catalog'
              WHEN catalog_id NOT IN (SELECT catalog_id FROM showcase_projects UNION SELECT catalog_id FROM showcase_stack
                                      UNION SELECT catalog_id FROM showcase_experiences UNION SELECT catalog_id FROM showcase_lists)
                THEN 'unknown_catalog'
              WHEN catalog_id NOT IN (SELECT catalog_id FROM showcase_projects) THEN 'no_projects' END AS reason
  FROM visits)
SELECT * FROM r WHERE reason IS NOT NULL"""

