"""What each visit's page shows: the open project, its tabs, and project-level reach.

Entries are project case studies, one per ``entry_id``, numbered 0, 1, 2, ... inside their
site by ``(list_order, entry_id)``. A visit's entry is the one of the visit's own site (exact
text match) at its selected position; none when the site is unknown, empty, or the position
is out of range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import join_list, mockup_for
from vitrine.operators.clicks import clicked_session_positions
from vitrine.operators.entries import distinct_entries, positioned_entries
from vitrine.operators.selection import flag_active, selected_detail
from vitrine.plans._sql import CLICK_SELECTION_PRELUDE, COUNTED_CLICKS_CTE, entries_cte
from vitrine.plans.selection import selection_counts_of, visit_selection
from vitrine.sources.tables import read_table

_PROJECTS_PRELUDE = f"{CLICK_SELECTION_PRELUDE},\n{entries_cte('showcase_projects')}"


def _open_entry(selection: DataFrame, projects: DataFrame, fields: list[str]) -> DataFrame:
    """Each visit beside the entry at its selected position, with the entry's ``fields``
    (left joins, so every visit stays; without an entry the fields are null).

    Positions are computed on narrow keys and resolved to an ``entry_id`` first; the
    entry's fields are then joined by ``entry_id`` from the deduplicated table, whose
    shuffle on ``entry_id`` the join reuses. Wide project rows are thus shuffled once."""
    keys = positioned_entries(projects, []).select("catalog_id", "pos", "entry_id")
    resolved = selected_detail(selection, keys)
    wide = distinct_entries(projects, ["entry_id", *fields], keyed=True)
    return resolved.join(wide, "entry_id", "left")


def open_detail(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Per visit: selected position, its entry's id and title, highlights on one line."""
    return (_open_entry(visit_selection(visits, clicks), projects, ["title", "highlights"])
            .select("session_id", "pos", "entry_id", "title",
                    join_list("highlights").alias("tag_line")))


def entry_selected_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every visit, the project its page shows now, with title and joined highlights."""
    return open_detail(read_table(spark, base_dir, "visits"),
                       read_table(spark, base_dir, "tab_clicks"),
                       read_table(spark, base_dir, "showcase_projects"))


ENTRY_SELECTED_DETAIL_SQL = f"""{_PROJECTS_PRELUDE}
SELECT s.session_id, s.selected_pos AS pos, e.entry_id, e.title,
       array_to_string(list_transform(e.highlights, lambda x: coalesce(x, '')), ' / ') AS tag_line
FROM selection s LEFT JOIN entries e ON e.catalog_id = s.catalog_id AND e.pos = s.selected_pos"""


_PANEL_FIELDS = ["eyebrow", "title", "summary", "metric", "accent", "highlights", "stack",
                 "deep_dive", "why_useful", "workflow", "today", "visual"]


def open_panel(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Every field of each visit's open project, lists in order, plus its mock-up kind."""
    found = F.col("entry_id").isNotNull()
    return (_open_entry(visit_selection(visits, clicks), projects, _PANEL_FIELDS)
            .select("session_id", F.col("pos").alias("selected_pos"), "entry_id",
                    "eyebrow", "title", "summary", "metric", "accent",
                    join_list("highlights").alias("highlights_line"),
                    "stack", "deep_dive", "why_useful", "workflow", "today",
                    F.when(found, mockup_for("visual")).alias("mockup")))


def project_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data for each visit's open case-study panel."""
    return open_panel(read_table(spark, base_dir, "visits"),
                      read_table(spark, base_dir, "tab_clicks"),
                      read_table(spark, base_dir, "showcase_projects"))


PROJECT_PANEL_SQL = f"""{_PROJECTS_PRELUDE}
SELECT s.session_id, s.selected_pos, e.entry_id, e.eyebrow, e.title, e.summary, e.metric, e.accent,
       array_to_string(list_transform(e.highlights, lambda x: coalesce(x, '')), ' / ') AS highlights_line,
       e.stack, e.deep_dive, e.why_useful, e.workflow, e.today,
       CASE WHEN e.entry_id IS NULL THEN NULL
            WHEN e.visual = 'scraper' THEN 'scraper' WHEN e.visual = 'copilot' THEN 'copilot'
            ELSE 'tutor' END AS mockup
FROM selection s LEFT JOIN entries e ON e.catalog_id = s.catalog_id AND e.pos = s.selected_pos"""


def first_entries(visits: DataFrame, projects: DataFrame) -> DataFrame:
    """Per visit, the entry at position 0 of its site, as shown on page load.

    Position 0 is the least (list_order, entry_id) of the site, found with a grouped
    ``min_by`` (map-side partial aggregation) rather than ranking every entry."""
    first = (projects.groupBy("catalog_id")
             .agg(F.min_by(F.struct("entry_id", "title", "eyebrow", "summary"),
                           F.struct("list_order", "entry_id")).alias("_first")))
    return (visits.select("session_id", "catalog_id")
            .join(first, "catalog_id", "left")
            .select("session_id", "catalog_id", "_first.entry_id", "_first.title",
                    "_first.eyebrow", "_first.summary"))


def page_load_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before any click, every visit shows the first project of its site's catalog."""
    return first_entries(read_table(spark, base_dir, "visits"),
                         read_table(spark, base_dir, "showcase_projects"))


PAGE_LOAD_VIEW_SQL = f"""WITH {entries_cte('showcase_projects')}
SELECT v.session_id, v.catalog_id, e.entry_id, e.title, e.eyebrow, e.summary
FROM visits v LEFT JOIN entries e ON e.catalog_id = v.catalog_id AND e.pos = 0"""


def tab_strip(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Every visit's tabs (one per entry of its site) with the selected one active.

    The output has one row per visit and entry of its site; adaptive execution splits
    the partitions of very popular sites when it shuffles this join."""
    entries = positioned_entries(projects, ["title"]).select("catalog_id", "pos", "entry_id", "title")
    return (flag_active(visit_selection(visits, clicks), entries)
            .select("session_id", "pos", "entry_id", "title", "is_active"))


def project_tabs(spark: SparkSession, base_dir: str) -> DataFrame:
    """List each visit's project tabs in order with exactly the selected tab active."""
    return tab_strip(read_table(spark, base_dir, "visits"),
                     read_table(spark, base_dir, "tab_clicks"),
                     read_table(spark, base_dir, "showcase_projects"))


PROJECT_TABS_SQL = f"""{_PROJECTS_PRELUDE}
SELECT s.session_id, e.pos, e.entry_id, e.title, e.pos = s.selected_pos AS is_active
FROM selection s JOIN entries e ON e.catalog_id = s.catalog_id"""


def catalog_sizes(projects: DataFrame) -> DataFrame:
    """Distinct entries per site."""
    return (distinct_entries(projects, ["entry_id", "catalog_id"])
            .groupBy("catalog_id").agg(F.count(F.lit(1)).alias("catalog_size")))


def selections_without_entry(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Visits whose selected position names no entry, with the reason.

    Validity depends only on (catalog_id, selected_pos), so it is settled on the distinct
    pairs first and only the invalid pairs are joined back to the visits. The busiest pair,
    position 0 of a popular site, is valid and never on the joined-back side."""
    selection = visit_selection(visits, clicks)
    pos = F.col("selected_pos")
    size = F.coalesce(F.col("catalog_size"), F.lit(0)).cast("long")
    invalid = (selection.select("catalog_id", "selected_pos").distinct()
               .join(catalog_sizes(projects), "catalog_id", "left")
               .withColumn("catalog_size", size)
               .where((pos < 0) | (pos >= F.col("catalog_size")))
               .withColumn("reason",
                           F.when(F.col("catalog_size") == 0, "no_entries")
                            .when(pos < 0, "negative").otherwise("past_end"))
               .select(F.col("catalog_id").alias("_catalog"), F.col("selected_pos").alias("_pos"),
                       "catalog_size", "reason"))
    matches = F.col("catalog_id").eqNullSafe(F.col("_catalog")) & (F.col("selected_pos") == F.col("_pos"))
    return (selection.join(invalid, matches)
            .select("session_id", "catalog_id", "selected_pos", "catalog_size", "reason"))


def invalid_selections(spark: SparkSession, base_dir: str) -> DataFrame:
    """List visits whose current selection names no project (an empty panel)."""
    return selections_without_entry(read_table(spark, base_dir, "visits"),
                                    read_table(spark, base_dir, "tab_clicks"),
                                    read_table(spark, base_dir, "showcase_projects"))


INVALID_SELECTIONS_SQL = f"""{CLICK_SELECTION_PRELUDE},
sizes AS (SELECT catalog_id, count(DISTINCT entry_id) AS catalog_size FROM showcase_projects GROUP BY catalog_id)
SELECT s.session_id, s.catalog_id, s.selected_pos, CAST(coalesce(z.catalog_size, 0) AS BIGINT) AS catalog_size,
       CASE WHEN coalesce(z.catalog_size, 0) = 0 THEN 'no_entries'
            WHEN s.selected_pos < 0 THEN 'negative' ELSE 'past_end' END AS reason
FROM selection s LEFT JOIN sizes z ON z.catalog_id = s.catalog_id
WHERE s.selected_pos < 0 OR s.selected_pos >= coalesce(z.catalog_size, 0)"""


def open_counts(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Per entry: the number of visits that have it open now (0 when none)."""
    counts = (selection_counts_of(visits, clicks)
              .withColumnRenamed("selected_pos", "pos"))
    entries = positioned_entries(projects, ["title"])
    return (entries.join(counts, ["catalog_id", "pos"], "left")
            .select("entry_id", "catalog_id", "pos", "title",
                    F.coalesce("visits", F.lit(0)).cast("long").alias("open_visits")))


def selected_entry_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every project entry, how many visits have it open now."""
    return open_counts(read_table(spark, base_dir, "visits"),
                       read_table(spark, base_dir, "tab_clicks"),
                       read_table(spark, base_dir, "showcase_projects"))


SELECTED_ENTRY_POPULARITY_SQL = f"""{_PROJECTS_PRELUDE}
SELECT e.entry_id, e.catalog_id, e.pos, e.title,
       (SELECT count(*) FROM selection s WHERE s.catalog_id = e.catalog_id AND s.selected_pos = e.pos) AS open_visits
FROM entries e"""


def reach_counts(visits: DataFrame, clicks: DataFrame, projects: DataFrame) -> DataFrame:
    """Per entry: distinct visits that showed it, the first tab counting for every visit.

    Position 0 is shown to every visit of the site, so its reach is the site's visit
    count; any other position is reached by the distinct visits that clicked it. Both are
    small aggregates joined to the entries, so no visit is paired with every entry."""
    site_visits = visits.select("session_id", "catalog_id").where(F.col("catalog_id").isNotNull())
    per_site = site_visits.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("_site_visits"))
    per_tab = (clicked_session_positions(clicks)
               .join(site_visits, "session_id")
               .groupBy("catalog_id", "pos").agg(F.count(F.lit(1)).alias("_tab_visits")))
    entries = positioned_entries(projects, [])
    reached = F.when(F.col("pos") == 0, F.col("_site_visits")).otherwise(F.col("_tab_visits"))
    return (entries.join(per_site, "catalog_id", "left")
            .join(per_tab, ["catalog_id", "pos"], "left")
            .select("entry_id", "catalog_id", "pos",
                    F.coalesce(reached, F.lit(0)).cast("long").alias("reached_visits")))


def entry_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every project entry, how many visits showed it at some moment."""
    return reach_counts(read_table(spark, base_dir, "visits"),
                        read_table(spark, base_dir, "tab_clicks"),
                        read_table(spark, base_dir, "showcase_projects"))


ENTRY_REACH_SQL = f"""WITH {COUNTED_CLICKS_CTE},
{entries_cte('showcase_projects')},
shown AS (
  SELECT DISTINCT v.session_id, e.entry_id
  FROM visits v JOIN entries e ON e.catalog_id = v.catalog_id
  WHERE e.pos = 0 OR EXISTS (SELECT 1 FROM counted c WHERE c.session_id = v.session_id AND c.pos = e.pos))
SELECT e.entry_id, e.catalog_id, e.pos,
       (SELECT count(*) FROM shown s WHERE s.entry_id = e.entry_id) AS reached_visits
FROM entries e"""
