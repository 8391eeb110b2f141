"""Where every project stood in its site's list, at any moment of the catalog change log.

A change row says that an entry stands in its site's list with a sort key from a moment on, or
that it was withdrawn. An entry's position also moves when its neighbours do, so positions are
worked out for whole lists: every export of a site starts a new *version* of its list, numbered
from 1. A version's list is ranked on its own, so a site with a long log spreads over as many tasks
as it has versions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.entries import with_position
from vitrine.operators.ordered import running_max, scan_within, time_slot

#: Sites are exported every few days, far less often than they are clicked.
LOG_SLOT = timedelta(days=7)
ENTRY = ("catalog_id", "entry_id")


def entry_writes(changes: DataFrame) -> DataFrame:
    """One row per entry and export that wrote it, with the ``list_order`` it was left with. A
    later write of the same export, with the greater ``change_id``, replaces an earlier one."""
    return (changes.groupBy(*ENTRY, "exported_at")
            .agg(F.max(F.struct("change_id", "list_order")).alias("_write"))
            .select(*ENTRY, "exported_at", F.col("_write.list_order").alias("list_order")))


def newest_writes(changes: DataFrame) -> DataFrame:
    """One row per entry with its newest write: ``list_order``, ``exported_at`` and ``change_id``.
    A null ``list_order`` means that the entry is withdrawn."""
    return (changes.groupBy(*ENTRY)
            .agg(F.max(F.struct("exported_at", "change_id", "list_order")).alias("_write"))
            .select(*ENTRY, "_write.list_order", "_write.exported_at", "_write.change_id"))


def list_versions(writes: DataFrame) -> DataFrame:
    """``(catalog_id, version, exported_at)``: the exports of each site in order."""
    return scan_within(writes.select("catalog_id", "exported_at").distinct(), ["catalog_id"],
                       ["exported_at"], rank=("version", 1), slot=time_slot("exported_at", LOG_SLOT))


def version_lists(writes: DataFrame, versions: DataFrame) -> DataFrame:
    """``(catalog_id, version, pos, entry_id)``: every version's whole list, in order.

    An entry's sort key holds from its version up to the entry's next one, so it is repeated for
    the versions between; no rows are paired. The result is as large as all lists together."""
    slot = F.floor(F.col("version") / 100)
    last = versions.groupBy("catalog_id").agg(F.max("version").alias("_versions"))
    spans = scan_within(writes.join(versions, ["catalog_id", "exported_at"]), ENTRY, ["version"],
                        following=("version", "_next"), slot=slot)
    held = F.sequence("version", F.coalesce(F.col("_next") - 1, "_versions"))
    listed = (spans.where("list_order IS NOT NULL").join(last, "catalog_id")
              .select("catalog_id", F.explode(held).alias("version"), "entry_id", "list_order"))
    return (with_position(listed, ("catalog_id", "version"))
            .select("catalog_id", "version", "pos", "entry_id"))


def placement_periods(lists: DataFrame, versions: DataFrame) -> DataFrame:
    """Unbroken periods of each entry at one position: ``(catalog_id, entry_id, pos, valid_from,
    valid_to)``; the end is excluded, and null while the period lasts."""
    slot = F.floor(F.col("version") / 100)
    place = [*ENTRY, "pos"]
    # Each version opens its places and closes those of the version before. Where an entry stays,
    # the two cancel out; what is left are the edges of periods, in turn a start and an end.
    both = F.expr("stack(2, version, 1, version + 1, -1) AS (version, _edge)")
    edges = (lists.select(*place, both).groupBy(*place, "version")
             .agg(F.sum("_edge").alias("_edge")).where("_edge <> 0"))
    closed = scan_within(edges, place, ["version"], following=("version", "_until"), slot=slot)
    start, end = (versions.select("catalog_id", F.col("version").alias(number),
                                  F.col("exported_at").alias(moment))
                  for number, moment in (("version", "valid_from"), ("_until", "valid_to")))
    return (closed.where("_edge > 0")
            .join(start, ["catalog_id", "version"])
            .join(end, ["catalog_id", "_until"], "left")
            .select(*ENTRY, "pos", "valid_from", "valid_to"))


def loaded_versions(visits: DataFrame, versions: DataFrame) -> DataFrame:
    """``visits`` with the ``version`` of its site's list that each visit loaded when it started;
    null where the site had none yet."""
    seen = visits.withColumn("version", F.lit(None).cast("int")).withColumn("_visit", F.lit(True))
    marks = versions.withColumnRenamed("exported_at", "started_at").withColumn("_visit", F.lit(False))
    both = seen.unionByName(marks, allowMissingColumns=True)
    return (running_max(both, ["catalog_id"], "started_at", F.col("version"), "_loaded", inclusive=True)
            .where("_visit").drop("_visit", "version").withColumnRenamed("_loaded", "version"))
