"""Catalog layout: displayed positions, page sections in order, and authoring problems.

Each catalog table holds entries of many sites; an entry is one ``entry_id`` (repeated rows
are identical re-exports and count once). Position is the 0-based rank inside the site (or
inside the site's named list) by ``(list_order, entry_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import (
    composite_key,
    listing_caption,
    mockup_for,
    ordinal_label,
    position_score,
    score_label,
)
from vitrine.operators.entries import (
    distinct_entries,
    explode_named_lists,
    item_at,
    positioned_entries,
    project_fields,
)
from vitrine.plans._sql import entries_cte
from vitrine.sources.tables import read_table

PROJECT_LISTS = ("stack", "highlights", "workflow", "today")
EXPERIENCE_LISTS = ("points", "tags")


def catalog_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every project entry's displayed 0-based position within its catalog."""
    projects = read_table(spark, base_dir, "showcase_projects")
    return positioned_entries(projects, []).select("entry_id", "catalog_id", "pos")


CATALOG_POSITIONS_SQL = f"""WITH {entries_cte('showcase_projects')}
SELECT entry_id, catalog_id, pos FROM entries"""


def numbered_lists(lists: DataFrame) -> DataFrame:
    """Short string lists with each item's position inside (catalog_id, list_name)."""
    return (positioned_entries(lists, ["list_name", "value"], ("catalog_id", "list_name"))
            .select("catalog_id", "list_name", "pos", "entry_id", "value"))


def site_string_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order each site's short lists and number their items."""
    return numbered_lists(read_table(spark, base_dir, "showcase_lists"))


SITE_STRING_LISTS_SQL = f"""WITH {entries_cte('showcase_lists', partition='catalog_id, list_name')}
SELECT catalog_id, list_name, pos, entry_id, value FROM entries"""


def stack_tiles(stack: DataFrame) -> DataFrame:
    """Tech-stack tiles in order with their two-digit ordinal labels."""
    return (positioned_entries(stack, ["label", "detail", "icon"])
            .select("catalog_id", "pos", "entry_id", "label", "detail", "icon",
                    ordinal_label("pos").alias("ordinal")))


def stack_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay out each site's tech-stack tiles in order with two-digit ordinals."""
    return stack_tiles(read_table(spark, base_dir, "showcase_stack"))


STACK_GRID_SQL = f"""WITH {entries_cte('showcase_stack')}
SELECT catalog_id, pos, entry_id, label, detail, icon, printf('%02d', pos + 1) AS ordinal FROM entries"""


def timeline_cards(experiences: DataFrame) -> DataFrame:
    """Work-history cards in order, each with its ``company-role`` card key."""
    fields = ["role", "company", "location", "date_range", "accent"]
    return (positioned_entries(experiences, fields)
            .select("catalog_id", "pos", "entry_id",
                    composite_key("company", "role").alias("card_key"), *fields))


def experience_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay out each site's work-history cards in order with their card keys."""
    return timeline_cards(read_table(spark, base_dir, "showcase_experiences"))


EXPERIENCE_TIMELINE_SQL = f"""WITH {entries_cte('showcase_experiences')}
SELECT catalog_id, pos, entry_id, company || '-' || role AS card_key,
       role, company, location, date_range, accent FROM entries"""


def listing_cards(lists: DataFrame) -> DataFrame:
    """The scraper mock-up's listing cards: every mock role with caption and score."""
    roles = lists.where(F.col("list_name") == "mock_roles")
    score = position_score("pos")
    return (positioned_entries(roles, ["value"])
            .select("catalog_id", "pos", F.col("value").alias("role"),
                    listing_caption("pos").alias("caption"),
                    score.alias("score"), score_label(score).alias("score_label")))


def scraper_listing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build each site's scraper mock-up listing cards."""
    return listing_cards(read_table(spark, base_dir, "showcase_lists"))


SCRAPER_LISTING_CARDS_SQL = f"""WITH {entries_cte("(SELECT * FROM showcase_lists WHERE list_name = 'mock_roles')")}
SELECT catalog_id, pos, value AS role,
       CASE WHEN pos = 0 THEN 'AWS basics' WHEN pos = 1 THEN 'React + TS' ELSE 'Python scripts' END AS caption,
       CAST(92 - 8 * pos AS INTEGER) AS score, CAST(92 - 8 * pos AS VARCHAR) || '% match' AS score_label
FROM entries"""


def counters(projects: DataFrame, stack: DataFrame) -> DataFrame:
    """Per site: distinct project entries and distinct stack tiles.

    Both tables are tagged and unioned, so one shuffle dedupes them and one aggregate
    counts them; no join is needed to line the two counts up."""
    tagged = (projects.select("catalog_id", "entry_id", F.lit(True).alias("_project"))
              .unionByName(stack.select("catalog_id", "entry_id", F.lit(False).alias("_project")))
              .distinct())
    return (tagged.groupBy("catalog_id")
            .agg(F.count(F.when(F.col("_project"), True)).alias("featured_builds"),
                 F.count(F.when(~F.col("_project"), True)).alias("core_tools")))


def headline_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count each site's featured projects and core tools."""
    return counters(read_table(spark, base_dir, "showcase_projects"),
                    read_table(spark, base_dir, "showcase_stack"))


HEADLINE_COUNTERS_SQL = """WITH sites AS (
  SELECT catalog_id FROM showcase_projects UNION SELECT catalog_id FROM showcase_stack)
SELECT s.catalog_id,
       (SELECT count(DISTINCT entry_id) FROM showcase_projects p WHERE p.catalog_id = s.catalog_id) AS featured_builds,
       (SELECT count(DISTINCT entry_id) FROM showcase_stack t WHERE t.catalog_id = s.catalog_id) AS core_tools
FROM sites s"""


def project_list_rows(projects: DataFrame) -> DataFrame:
    """One row per element of each project's four lists, in order."""
    entries = distinct_entries(projects, ["entry_id", *PROJECT_LISTS])
    return explode_named_lists(entries, PROJECT_LISTS, ["entry_id"])


def project_list_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expand each project's stack, highlights, workflow and today lists."""
    return project_list_rows(read_table(spark, base_dir, "showcase_projects"))


def _list_items_sql(table: str, keep: str, lists) -> str:
    parts = [f"""SELECT {keep}, '{name}' AS list_name, CAST(i - 1 AS INTEGER) AS elem_pos, {name}[i] AS elem
FROM e, range(1, len({name}) + 1) r(i)""" for name in lists]
    return f"WITH e AS (SELECT DISTINCT ON (entry_id) * FROM {table})\n" + "\nUNION ALL\n".join(parts)


PROJECT_LIST_ITEMS_SQL = _list_items_sql("showcase_projects", "entry_id", PROJECT_LISTS)


def experience_list_rows(experiences: DataFrame) -> DataFrame:
    """One row per element of each work-history card's points and tags, in order."""
    entries = distinct_entries(experiences, ["entry_id", "catalog_id", *EXPERIENCE_LISTS])
    return explode_named_lists(entries, EXPERIENCE_LISTS, ["entry_id", "catalog_id"])


def experience_list_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expand each work-history card's points and tags."""
    return experience_list_rows(read_table(spark, base_dir, "showcase_experiences"))


EXPERIENCE_LIST_ITEMS_SQL = _list_items_sql("showcase_experiences", "entry_id, catalog_id",
                                            EXPERIENCE_LISTS)


def mockups(projects: DataFrame) -> DataFrame:
    """The mock-up kind of each project entry."""
    return (distinct_entries(projects, ["entry_id", "visual"])
            .select("entry_id", mockup_for("visual").alias("mockup")))


def mockup_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose the mock-up each project entry shows, first exact match winning."""
    return mockups(read_table(spark, base_dir, "showcase_projects"))


MOCKUP_KIND_SQL = """SELECT DISTINCT entry_id,
  CASE WHEN visual = 'scraper' THEN 'scraper' WHEN visual = 'copilot' THEN 'copilot' ELSE 'tutor' END AS mockup
FROM showcase_projects"""


def _sections(projects: DataFrame, stack: DataFrame, experiences: DataFrame,
              lists: DataFrame, key_columns) -> DataFrame:
    """The four catalog tables as one: ``(_table, entry_id, catalog_id, section, ...)``
    with one row per entry of each table. Tagging by table keeps equal entry ids of
    different tables apart; one shuffle drops the copies of all four."""
    proj_key, stack_key, exp_key, list_key = key_columns
    parts = [
        projects.select(F.lit("p").alias("_table"), "entry_id", "catalog_id",
                        F.lit("projects").alias("section"), "list_order", proj_key.alias("render_key")),
        stack.select(F.lit("s").alias("_table"), "entry_id", "catalog_id",
                     F.lit("stack").alias("section"), "list_order", stack_key.alias("render_key")),
        experiences.select(F.lit("e").alias("_table"), "entry_id", "catalog_id",
                           F.lit("experiences").alias("section"), "list_order",
                           exp_key.alias("render_key")),
        lists.select(F.lit("l").alias("_table"), "entry_id", "catalog_id",
                     F.col("list_name").alias("section"), "list_order", list_key.alias("render_key")),
    ]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.dropDuplicates(["_table", "entry_id"])


def _read_sections(spark: SparkSession, base_dir: str, keys) -> DataFrame:
    return _sections(read_table(spark, base_dir, "showcase_projects"),
                     read_table(spark, base_dir, "showcase_stack"),
                     read_table(spark, base_dir, "showcase_experiences"),
                     read_table(spark, base_dir, "showcase_lists"), keys)


def _no_keys():
    return (F.lit(None).cast("string"),) * 4


def _render_keys():
    """Display keys per table: project title, tile label, ``company-role``, list value."""
    return F.col("title"), F.col("label"), composite_key("company", "role"), F.col("value")


def sort_key_ties(sections: DataFrame) -> DataFrame:
    """Sort keys shared by several entries of one list."""
    return (sections.groupBy("catalog_id", "section", "list_order")
            .agg(F.count(F.lit(1)).alias("entries"))
            .where(F.col("entries") >= 2))


def order_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report sort keys given to several entries of one list (position then rests on id)."""
    return sort_key_ties(_read_sections(spark, base_dir, _no_keys()))


_SECTIONS_SQL = """sections AS (
  SELECT DISTINCT entry_id, catalog_id, 'projects' AS section, list_order, title AS render_key, 'p' AS t FROM showcase_projects
  UNION ALL SELECT DISTINCT entry_id, catalog_id, 'stack', list_order, label, 's' FROM showcase_stack
  UNION ALL SELECT DISTINCT entry_id, catalog_id, 'experiences', list_order, company || '-' || role, 'e' FROM showcase_experiences
  UNION ALL SELECT DISTINCT entry_id, catalog_id, list_name, list_order, value, 'l' FROM showcase_lists)"""

ORDER_TIES_SQL = f"""WITH {_SECTIONS_SQL}
SELECT catalog_id, section, list_order, count(*) AS entries
FROM sections GROUP BY catalog_id, section, list_order HAVING count(*) >= 2"""


def repeated_render_keys(sections: DataFrame) -> DataFrame:
    """Display keys held by two or more entries of one site's section."""
    return (sections.where(F.col("render_key").isNotNull())
            .groupBy("catalog_id", "section", "render_key")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_render_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find display keys that repeat within a site's section (they break keyed rendering)."""
    return repeated_render_keys(_read_sections(spark, base_dir, _render_keys()))


DUPLICATE_RENDER_KEYS_SQL = f"""WITH {_SECTIONS_SQL}
SELECT catalog_id, section, render_key, count(*) AS copies
FROM sections WHERE render_key IS NOT NULL
GROUP BY catalog_id, section, render_key HAVING count(*) >= 2"""


def skill_usage(lists: DataFrame) -> DataFrame:
    """Per skill chip text (exact, nulls skipped): sites listing it, entries, and the average
    display position of the chip within the sites' skill lists. The distinct-site count is
    planned as two aggregates with map-side phases, so a chip that every site lists is
    not gathered in one task."""
    skills = numbered_lists(lists.where(F.col("list_name") == "skills"))
    return (skills.where(F.col("value").isNotNull())
            .groupBy(F.col("value").alias("skill"))
            .agg(F.count_distinct("catalog_id").alias("sites"),
                 F.count(F.lit(1)).alias("entries"),
                 F.avg("pos").alias("avg_pos")))


def skill_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sites list each skill chip, and how high they place it."""
    return skill_usage(read_table(spark, base_dir, "showcase_lists"))


SKILL_POPULARITY_SQL = f"""WITH {entries_cte("(SELECT * FROM showcase_lists WHERE list_name = 'skills')")}
SELECT value AS skill, count(DISTINCT catalog_id) AS sites, count(*) AS entries, avg(pos) AS avg_pos
FROM entries WHERE value IS NOT NULL GROUP BY value"""


def entries_at(projects: DataFrame, pos: int = 1) -> DataFrame:
    """Every site's project entry at position ``pos``; no row for a shorter site."""
    return project_fields(item_at(positioned_entries(projects, ["title"]), pos),
                          "entry_id", "title")


def entry_at_position(spark: SparkSession, base_dir: str, pos: int = 1) -> DataFrame:
    """For every site, the project at a given position (the second tab by default)."""
    return entries_at(read_table(spark, base_dir, "showcase_projects"), pos)


ENTRY_AT_POSITION_SQL = f"""WITH {entries_cte('showcase_projects')}
SELECT catalog_id, pos, entry_id, title FROM entries WHERE pos = 1"""
