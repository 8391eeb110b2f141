"""Reports for the owners of sites: traffic by day, stale catalogs, gaps in the change log, and
skills without evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.clicks import counting_clicks, distinct_events
from vitrine.operators.placements import newest_writes
from vitrine.plans._sql import COUNTED_CLICKS_CTE
from vitrine.session import shared_dir
from vitrine.sources.outputs import write_run
from vitrine.sources.tables import read_table


def traffic_by_day(visits: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per site and UTC day with visits: visits, those that clicked, their clicks on any day, and
    the visits of the week that ends on this day. Clicks are summed per visit first, so a busy
    session is one row in the join; a site has at most one row a day in the window."""
    per_visit = (distinct_events(counting_clicks(clicks)).groupBy("session_id")
                 .agg(F.count("*").alias("clicks")))
    week = Window.partitionBy("catalog_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return (visits.join(per_visit, "session_id", "left")
            .groupBy("catalog_id", F.to_date("started_at").alias("day"))
            .agg(F.count("*").alias("visits"), F.count("clicks").alias("clicking_visits"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))
            .withColumn("visits_7d", F.sum("visits").over(week)))


def daily_site_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily visits and clicks of every site with the visits of the trailing week."""
    return traffic_by_day(read_table(spark, base_dir, "visits"),
                          read_table(spark, base_dir, "tab_clicks"))


DAILY_SITE_TRAFFIC_SQL = f"""WITH {COUNTED_CLICKS_CTE},
per AS (SELECT session_id, count(*) AS n FROM counted GROUP BY session_id),
days AS (
  SELECT catalog_id, CAST(started_at AS DATE) AS day, count(*) AS visits,
         count(n) AS clicking_visits, CAST(coalesce(sum(n), 0) AS BIGINT) AS clicks
  FROM visits LEFT JOIN per USING (session_id) GROUP BY ALL)
SELECT d.*, (SELECT CAST(sum(e.visits) AS BIGINT) FROM days e
             WHERE e.catalog_id IS NOT DISTINCT FROM d.catalog_id
               AND e.day BETWEEN d.day - 6 AND d.day) AS visits_7d
FROM days d"""


def unseen_changes(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Sites whose list gained or re-ordered entries after their last visit.

    Each entry's sort key at the last visit stands beside its newest one. In the old order the new
    keys must rise; where one doesn't, two entries have changed places."""
    last = (visits.where("catalog_id IS NOT NULL").groupBy("catalog_id")
            .agg(F.max("started_at").alias("last_visit_at")))
    write = F.struct("exported_at", "change_id", "list_order")
    seen = F.when(F.col("exported_at") <= F.col("last_visit_at"), write)
    entries = (changes.join(last, "catalog_id").groupBy("catalog_id", "last_visit_at", "entry_id")
               .agg(F.max(seen)["list_order"].alias("then"), F.max(write)["list_order"].alias("now"))
               .where("now IS NOT NULL").withColumn("added", F.col("then").isNull()))
    order = Window.partitionBy("catalog_id", "added").orderBy("then", "entry_id")
    place = F.struct("now", "entry_id")
    return (entries.withColumn("swapped", ~F.col("added") & (F.lag(place).over(order) > place))
            .groupBy("catalog_id", "last_visit_at")
            .agg(F.count_if("added").alias("added_entries"),
                 F.coalesce(F.bool_or("swapped"), F.lit(False)).alias("reordered"))
            .where("added_entries > 0 OR reordered"))


def stale_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find sites that nobody has seen as they are now."""
    return unseen_changes(read_table(spark, base_dir, "visits"),
                          read_table(spark, base_dir, "project_changes"))


STALE_SITES_SQL = """WITH last AS (
  SELECT catalog_id, max(started_at) AS last_visit_at FROM visits WHERE catalog_id IS NOT NULL GROUP BY ALL),
now AS (SELECT catalog_id, entry_id, list_order FROM project_changes QUALIFY row_number() OVER (
          PARTITION BY catalog_id, entry_id ORDER BY exported_at DESC, change_id DESC) = 1),
old AS (SELECT catalog_id, entry_id, list_order
        FROM project_changes JOIN last USING (catalog_id) WHERE exported_at <= last_visit_at
        QUALIFY row_number() OVER (PARTITION BY catalog_id, entry_id ORDER BY exported_at DESC, change_id DESC) = 1),
both_lists AS (
  SELECT n.catalog_id, n.entry_id, o.list_order AS was, n.list_order AS is_now
  FROM now n LEFT JOIN old o ON o.catalog_id = n.catalog_id AND o.entry_id = n.entry_id
  WHERE n.list_order IS NOT NULL)
SELECT catalog_id, last_visit_at, count(*) FILTER (WHERE was IS NULL) AS added_entries,
       EXISTS (SELECT 1 FROM both_lists a JOIN both_lists b
               ON a.catalog_id = b.catalog_id AND a.was IS NOT NULL AND b.was IS NOT NULL AND (a.was, a.entry_id) < (b.was, b.entry_id)
                  AND (a.is_now, a.entry_id) > (b.is_now, b.entry_id)
               WHERE a.catalog_id = l.catalog_id) AS reordered
FROM last l JOIN both_lists USING (catalog_id) GROUP BY catalog_id, last_visit_at
HAVING added_entries > 0 OR reordered"""

AUDIT_STATES = ("agreeing", "other_order", "withdrawn", "not_logged", "not_published")


def audited_entries(projects: DataFrame, changes: DataFrame) -> DataFrame:
    """Every published or logged entry with its ``state``, one of ``AUDIT_STATES``; null for an
    entry that is withdrawn and not published, as it should be."""
    entry = ["catalog_id", "entry_id"]
    published = (projects.select(*entry, F.col("list_order").alias("published_order")).distinct()
                 .withColumn("published", F.lit(True)))
    logged = newest_writes(changes).select(*entry, F.col("list_order").alias("logged_order"),
                                           F.lit(True).alias("logged"))
    state = (F.when(F.col("published").isNull(),
                    F.when(F.col("logged_order").isNotNull(), F.lit("not_published")))
             .when(F.col("logged").isNull(), F.lit("not_logged"))
             .when(F.col("logged_order").isNull(), F.lit("withdrawn"))
             .when(F.col("logged_order") == F.col("published_order"), F.lit("agreeing"))
             .otherwise(F.lit("other_order")))
    return (published.join(logged, entry, "full")
            .select(*entry, "published_order", "logged_order", state.alias("state")))


def audit_catalogs(projects: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Write every entry that disagrees, with its state, as a new run of the findings table in
    ``folder``; return how many entries of each site are in each state."""
    entries = audited_entries(projects, changes)
    write_run(entries.where("state <> 'agreeing'"), folder)
    return entries.groupBy("catalog_id").agg(
        *[F.count_if(F.col("state") == state).alias(state) for state in AUDIT_STATES])


def catalog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every site's published projects against its change log."""
    return audit_catalogs(read_table(spark, base_dir, "showcase_projects"),
                          read_table(spark, base_dir, "project_changes"),
                          shared_dir(spark, "tables", "catalog_findings"))


CATALOG_AUDIT_SQL = """WITH published AS (
  SELECT DISTINCT catalog_id, entry_id, list_order AS a FROM showcase_projects),
logged AS (
  SELECT catalog_id, entry_id, list_order AS b, change_id FROM project_changes QUALIFY row_number() OVER (
    PARTITION BY catalog_id, entry_id ORDER BY exported_at DESC, change_id DESC) = 1)
SELECT catalog_id, count(*) FILTER (WHERE a = b) AS agreeing,
       count(*) FILTER (WHERE a <> b) AS other_order,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL AND change_id IS NOT NULL) AS withdrawn,
       count(*) FILTER (WHERE a IS NOT NULL AND change_id IS NULL) AS not_logged,
       count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS not_published
FROM published FULL JOIN logged USING (catalog_id, entry_id) GROUP BY catalog_id"""


def skill_text(text: Column) -> Column:
    """A skill as it counts: lower case, without white space of any kind around it."""
    return F.lower(F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def skills_with_evidence(lists: DataFrame, projects: DataFrame, experiences: DataFrame) -> DataFrame:
    """Per site and skill: whether a chip claims it, and how many projects and jobs show it."""
    claims = lists.where("list_name = 'skills'").withColumn("text", F.col("value"))
    named = [("claim", claims), ("project", projects.withColumn("text", F.explode("stack"))),
             ("experience", experiences.withColumn("text", F.explode("tags")))]
    found = None
    for kind, rows in named:
        part = rows.select("catalog_id", skill_text(F.col("text")).alias("skill"),
                           F.lit(kind).alias("kind"), "entry_id")
        found = part if found is None else found.unionByName(part)
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return (found.where("skill <> ''").distinct().groupBy("catalog_id", "skill")
            .agg((count("claim") > 0).alias("claimed"), count("project").alias("projects"),
                 count("experience").alias("experiences")))


def skill_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills that a site claims or shows, with the projects and jobs that give evidence."""
    return skills_with_evidence(*(read_table(spark, base_dir, name) for name in (
        "showcase_lists", "showcase_projects", "showcase_experiences")))


# DuckDB's lower() gives one letter for the capital dotted I, which Unicode maps to two.
SKILL_EVIDENCE_SQL = r"""WITH texts AS (
  SELECT catalog_id, value AS text, 'claim' AS kind, entry_id FROM showcase_lists WHERE list_name = 'skills'
  UNION ALL SELECT catalog_id, unnest(stack), 'project', entry_id FROM showcase_projects
  UNION ALL SELECT catalog_id, unnest(tags), 'experience', entry_id FROM showcase_experiences),
skills AS (
  SELECT DISTINCT catalog_id, kind, entry_id,
         lower(regexp_replace(replace(text, 'İ', 'i̇'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS skill FROM texts)
SELECT catalog_id, skill, bool_or(kind = 'claim') AS claimed, count(*) FILTER (WHERE kind = 'project') AS projects,
       count(*) FILTER (WHERE kind = 'experience') AS experiences
FROM skills WHERE skill <> '' GROUP BY catalog_id, skill"""
