"""Export every site as one nested document with its page sections in display order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.entries import positioned_entries, positioned_wide_entries
from vitrine.session import shared_dir
from vitrine.sources.outputs import write_run
from vitrine.sources.tables import read_table

PROJECT_FIELDS = ["title", "eyebrow", "summary", "stack", "highlights", "metric", "accent",
                  "icon", "visual", "deep_dive", "why_useful", "workflow", "today"]
STACK_FIELDS = ["label", "detail", "icon"]
EXPERIENCE_FIELDS = ["role", "company", "location", "date_range", "accent", "points", "tags"]


def _section(entries: DataFrame, fields: list[str], name: str,
             lead: list[str] | None = None) -> DataFrame:
    """One row per site with the section's items sorted by position. Items are structs led by
    their sort key, so ``array_sort`` restores the order that ``collect_list`` loses."""
    item = F.struct(*(lead or []), "pos", "entry_id", *fields)
    return entries.groupBy("catalog_id").agg(F.array_sort(F.collect_list(item)).alias(name))


def site_documents(projects: DataFrame, stack: DataFrame, experiences: DataFrame,
                   lists: DataFrame) -> DataFrame:
    """``(catalog_id, projects, stack, experiences, lists)``: the sections of every site that
    has any entry; a section without entries is an empty list."""
    sections = [
        _section(positioned_wide_entries(projects, PROJECT_FIELDS), PROJECT_FIELDS, "projects"),
        _section(positioned_entries(stack, STACK_FIELDS), STACK_FIELDS, "stack"),
        _section(positioned_entries(experiences, EXPERIENCE_FIELDS), EXPERIENCE_FIELDS,
                 "experiences"),
        _section(positioned_entries(lists, ["list_name", "value"], ("catalog_id", "list_name")),
                 ["value"], "lists", lead=["list_name"]),
    ]
    doc = sections[0]
    for section in sections[1:]:
        doc = doc.join(section, "catalog_id", "full")
    return doc.select("catalog_id", *[
        F.coalesce(F.col(name), F.array().cast(doc.schema[name].dataType)).alias(name)
        for name in ("projects", "stack", "experiences", "lists")])


def export_site_documents(docs: DataFrame, folder: str) -> str:
    """Write the documents as JSON lines (one document per line) in a new run folder of
    ``folder``; returns its path. Not partitioned by site: with millions of sites that
    would create millions of folders of tiny files; the hosting step splits lines by
    ``catalog_id`` as it uploads."""
    return write_run(docs, folder, fmt="json")


def site_render_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export one nested document per site for static hosting; returns the
    documents as exported."""
    docs = site_documents(*(read_table(spark, base_dir, name) for name in (
        "showcase_projects", "showcase_stack", "showcase_experiences", "showcase_lists")))
    path = export_site_documents(docs, shared_dir(spark, "exports", "site_render_snapshot"))
    return spark.read.schema(docs.schema).json(path).select(*docs.columns)
