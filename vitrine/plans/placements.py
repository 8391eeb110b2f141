"""What visitors saw: the project lists of the past, and how well projects did in them.

A visit loads its site's list when it starts and keeps it. The change log of the catalogs gives
every version of every list, so clicks and visits are judged against the list of their moment,
not against today's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.clicks import counting_clicks, distinct_events
from vitrine.operators.placements import (
    entry_writes,
    list_versions,
    loaded_versions,
    placement_periods,
    version_lists,
)
from vitrine.sources.tables import read_table

# The lists of every moment: ``versions`` numbers the moments of each site, ``lists`` holds each
# version's entries in order, and ``loads`` the version that each visit loaded.
LISTS_SQL = """WITH states AS (
  SELECT catalog_id, entry_id, exported_at, list_order,
         lead(exported_at) OVER (PARTITION BY catalog_id, entry_id ORDER BY exported_at) AS next_at
  FROM (SELECT * FROM project_changes QUALIFY row_number() OVER (
          PARTITION BY catalog_id, entry_id, exported_at ORDER BY change_id DESC) = 1)),
versions AS (
  SELECT catalog_id, exported_at AS since,
         lead(exported_at) OVER (PARTITION BY catalog_id ORDER BY exported_at) AS until,
         row_number() OVER (PARTITION BY catalog_id ORDER BY exported_at) AS version
  FROM (SELECT DISTINCT catalog_id, exported_at FROM project_changes)),
lists AS (
  SELECT v.catalog_id, v.version, v.since, v.until, s.entry_id,
         CAST(row_number() OVER (PARTITION BY v.catalog_id, v.version
                                 ORDER BY s.list_order, s.entry_id) - 1 AS INTEGER) AS pos
  FROM versions v JOIN states s ON s.catalog_id = v.catalog_id AND s.exported_at <= v.since
   AND (s.next_at IS NULL OR s.next_at > v.since)
  WHERE s.list_order IS NOT NULL),
loads AS (
  SELECT t.session_id, t.catalog_id, t.started_at, v.version
  FROM visits t LEFT JOIN versions v ON v.catalog_id = t.catalog_id AND v.since <= t.started_at
   AND (v.until IS NULL OR v.until > t.started_at)),
clicked AS (SELECT DISTINCT session_id, pos FROM tab_clicks)"""


def placement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods during which each project stood at each tab position. A period goes on through
    changes that leave the position as it was, and ends when neighbours shift it."""
    writes = entry_writes(read_table(spark, base_dir, "project_changes"))
    versions = list_versions(writes)
    return placement_periods(version_lists(writes, versions), versions)


PLACEMENT_HISTORY_SQL = f"""{LISTS_SQL},
runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY catalog_id, entry_id, pos ORDER BY version) AS run
  FROM lists)
SELECT catalog_id, entry_id, pos, min(since) AS valid_from,
       CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to
FROM runs GROUP BY catalog_id, entry_id, pos, run"""


def attributed_clicks(visits: DataFrame, clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Every click of a known visit with the entry that the visit's list had at its position.

    Visits find their version first, so a busy session's clicks meet one visit row and then the
    entries by key; the join of clicks and entries is on (site, version, position)."""
    writes = entry_writes(changes)
    versions = list_versions(writes)
    loads = loaded_versions(visits, versions)
    return (distinct_events(counting_clicks(clicks)).join(loads, "session_id")
            .join(version_lists(writes, versions), ["catalog_id", "version", "pos"], "left")
            .select("event_id", "session_id", "ts", "pos", "catalog_id", "entry_id"))


def clicks_as_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute every tab click to the project the visitor saw there when the page loaded."""
    return attributed_clicks(*(read_table(spark, base_dir, name)
                               for name in ("visits", "tab_clicks", "project_changes")))


CLICKS_AS_SEEN_SQL = f"""{LISTS_SQL}
SELECT c.event_id, c.session_id, c.ts, c.pos, t.catalog_id, l.entry_id
FROM (SELECT DISTINCT event_id, session_id, ts, pos FROM tab_clicks WHERE pos IS NOT NULL) c
JOIN loads t ON t.session_id = c.session_id
LEFT JOIN lists l ON l.catalog_id = t.catalog_id AND l.version = t.version AND l.pos = c.pos"""


def placed_counts(visits: DataFrame, clicks: DataFrame, changes: DataFrame,
                  period: dict | None = None) -> DataFrame:
    """``(catalog_id, entry_id, pos, shown_visits, clicked_visits)``, also split by the columns
    that ``period`` derives from a visit.

    Visits are counted by the version they loaded and clicks by version and position; only these
    counts meet the entries of a version, so no row stands for one visit and one entry."""
    period = period or {}
    writes = entry_writes(changes)
    versions = list_versions(writes)
    loads = loaded_versions(visits, versions).where("version IS NOT NULL").withColumns(period)
    version = ["catalog_id", "version", *period]
    shown = loads.groupBy(*version).agg(F.count("*").alias("_shown"))
    clicked = (counting_clicks(clicks).select("session_id", "pos").distinct()
               .join(loads.select("session_id", *version), "session_id")
               .groupBy(*version, "pos").agg(F.count("*").alias("_clicked")))
    return (version_lists(writes, versions).join(shown, ["catalog_id", "version"])
            .join(clicked, [*version, "pos"], "left")
            .groupBy("catalog_id", "entry_id", "pos", *period)
            .agg(F.sum("_shown").alias("shown_visits"),
                 F.coalesce(F.sum("_clicked"), F.lit(0)).alias("clicked_visits")))


def placement_click_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every project and each tab position at which a visit saw it, how often it was clicked
    there."""
    counts = placed_counts(*(read_table(spark, base_dir, name)
                             for name in ("visits", "tab_clicks", "project_changes")))
    return counts.withColumn("click_rate", F.col("clicked_visits") / F.col("shown_visits"))


PLACEMENT_CLICK_RATES_SQL = f"""{LISTS_SQL}
SELECT l.catalog_id, l.entry_id, l.pos, count(*) AS shown_visits, count(c.pos) AS clicked_visits,
       count(c.pos) / count(*) AS click_rate
FROM loads t JOIN lists l ON l.catalog_id = t.catalog_id AND l.version = t.version
LEFT JOIN clicked c ON c.session_id = t.session_id AND c.pos = l.pos
GROUP BY l.catalog_id, l.entry_id, l.pos"""


def appeal(counts: DataFrame) -> DataFrame:
    """How often each project was clicked against what its positions lead to expect.

    A position's usual rate is taken over all sites; there are as many of them as the longest
    list has places."""
    usual = (counts.groupBy("pos")
             .agg((F.sum("clicked_visits") / F.sum("shown_visits")).alias("_rate")))
    return (counts.join(usual, "pos").groupBy("catalog_id", "entry_id")
            .agg(F.sum("shown_visits").alias("shown_visits"),
                 F.sum("clicked_visits").alias("clicked_visits"),
                 F.sum(F.col("shown_visits") * F.col("_rate")).alias("expected_visits"))
            .withColumn("appeal", F.try_divide("clicked_visits", "expected_visits")))


def project_appeal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare how much each project attracts clicks once the advantage of its position is taken
    out, to decide which projects a site should put first."""
    return appeal(placed_counts(*(read_table(spark, base_dir, name)
                                  for name in ("visits", "tab_clicks", "project_changes"))))


PROJECT_APPEAL_SQL = f"""{LISTS_SQL},
seen AS (
  SELECT l.catalog_id, l.entry_id, l.pos, count(*) AS shown, count(c.pos) AS hits
  FROM loads t JOIN lists l ON l.catalog_id = t.catalog_id AND l.version = t.version
  LEFT JOIN clicked c ON c.session_id = t.session_id AND c.pos = l.pos
  GROUP BY l.catalog_id, l.entry_id, l.pos),
usual AS (SELECT pos, sum(hits) / sum(shown) AS rate FROM seen GROUP BY pos)
SELECT catalog_id, entry_id, CAST(sum(shown) AS BIGINT) AS shown_visits,
       CAST(sum(hits) AS BIGINT) AS clicked_visits, sum(shown * rate) AS expected_visits,
       CASE WHEN sum(shown * rate) > 0 THEN sum(hits) / sum(shown * rate) END AS appeal
FROM seen JOIN usual USING (pos) GROUP BY catalog_id, entry_id"""


def monthly_report(visits: DataFrame, clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Per site and month: visits, those of the month before, the project that most visits
    clicked, and how many listed projects nobody opened."""
    known = visits.where("catalog_id IS NOT NULL")
    month = {"month": F.trunc("started_at", "month")}
    entries = (placed_counts(known, clicks, changes, month).groupBy("catalog_id", "month", "entry_id")
               .agg(F.sum("clicked_visits").alias("clicked"), F.min("pos").alias("_first_pos")))
    clicked = F.col("clicked") > 0
    best = F.min(F.when(clicked, F.struct((-F.col("clicked")).alias("less"), "entry_id")))
    projects = entries.groupBy("catalog_id", "month").agg(
        best.alias("_best"), F.count_if(~clicked & (F.col("_first_pos") > 0)).alias("_unopened"))
    months = F.year("month") * 12 + F.month("month")
    month_before = Window.partitionBy("catalog_id").orderBy(months).rangeBetween(-1, -1)
    return (known.withColumns(month).groupBy("catalog_id", "month").agg(F.count("*").alias("visits"))
            .withColumn("prev_visits", F.coalesce(F.sum("visits").over(month_before), F.lit(0)))
            .join(projects, ["catalog_id", "month"], "left")
            .select("catalog_id", "month", "visits", "prev_visits",
                    F.col("_best.entry_id").alias("top_entry_id"),
                    F.coalesce(-F.col("_best.less"), F.lit(0)).alias("top_visits"),
                    F.coalesce("_unopened", F.lit(0)).alias("unopened_entries")))


def monthly_site_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report for every site's owner."""
    return monthly_report(*(read_table(spark, base_dir, name)
                            for name in ("visits", "tab_clicks", "project_changes")))


MONTHLY_SITE_REPORT_SQL = f"""{LISTS_SQL},
months AS (
  SELECT catalog_id, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS visits
  FROM visits WHERE catalog_id IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT t.catalog_id, CAST(date_trunc('month', t.started_at) AS DATE) AS month, l.entry_id,
         count(c.pos) AS hits, min(l.pos) AS first_pos
  FROM loads t JOIN lists l ON l.catalog_id = t.catalog_id AND l.version = t.version
  LEFT JOIN clicked c ON c.session_id = t.session_id AND c.pos = l.pos GROUP BY ALL),
top AS (SELECT * FROM seen WHERE hits > 0 QUALIFY row_number() OVER (
          PARTITION BY catalog_id, month ORDER BY hits DESC, entry_id) = 1),
unopened AS (SELECT catalog_id, month, count(*) AS n FROM seen WHERE hits = 0 AND first_pos > 0 GROUP BY ALL)
SELECT m.catalog_id, m.month, m.visits, coalesce(p.visits, 0) AS prev_visits,
       t.entry_id AS top_entry_id, coalesce(t.hits, 0) AS top_visits, coalesce(u.n, 0) AS unopened_entries
FROM months m LEFT JOIN months p ON p.catalog_id = m.catalog_id AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN top t ON t.catalog_id = m.catalog_id AND t.month = m.month
LEFT JOIN unopened u ON u.catalog_id = m.catalog_id AND u.month = m.month"""
