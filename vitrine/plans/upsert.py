"""Stored tables kept up to date by merging each new batch: every session's current selection, and
every site's current project listing.

Each batch of clicks is reduced to its sessions' newest counting clicks and merged into the
stored table: a session's row is replaced only when the batch's click is newer (by ts, then
event id), unseen sessions are inserted, and all other rows stay. Merging is idempotent and
order-free, so any split of the log into batches ends in the same table. The listing works the
same way; it also keeps withdrawn entries, so that a late row can't bring one back.

Every merge writes a new version of the table (``<table_dir>/version=<n>``) rather than
rewriting the one it reads, which also cuts the lineage between batches. ``merge_stream``
does the same for every micro-batch of a click stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.clicks import latest_clicks
from vitrine.operators.placements import newest_writes
from vitrine.sources.outputs import finished

SELECTION_TABLE_SCHEMA = ("session_id BIGINT, selected_pos INT, last_ts TIMESTAMP, "
                          "last_event_id BIGINT")

LISTING_TABLE_SCHEMA = ("catalog_id STRING, entry_id BIGINT, list_order INT, exported_at TIMESTAMP, "
                        "change_id BIGINT")


def merge_selection(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored selection table after merging one batch of raw clicks into it.

    One full outer join on ``session_id`` (unique on both sides), so each side is shuffled
    once and no session meets more than one partner."""
    incoming = latest_clicks(batch)
    s = stored.alias("s")
    n = incoming.alias("n")
    newer = (F.col("s.session_id").isNull()
             | (F.col("n.session_id").isNotNull()
                & (F.struct("n.last_ts", "n.last_event_id", "n.selected_pos")
                   > F.struct("s.last_ts", "s.last_event_id", "s.selected_pos"))))

    def pick(column: str):
        return F.when(newer, F.col(f"n.{column}")).otherwise(F.col(f"s.{column}")).alias(column)

    return (s.join(n, F.col("s.session_id") == F.col("n.session_id"), "full")
            .select(F.coalesce("s.session_id", "n.session_id").alias("session_id"),
                    pick("selected_pos"), pick("last_ts"), pick("last_event_id")))


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/version={version}"


def merge_listing(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored listing after merging one batch of catalog changes into it: each entry's newest
    write, withdrawals included."""
    return newest_writes(stored.unionByName(batch))


def current_listing(stored: DataFrame) -> DataFrame:
    """The entries that are listed now."""
    return stored.where("list_order IS NOT NULL")


def read_version(spark: SparkSession, table_dir: str, version: int,
                 schema: str = SELECTION_TABLE_SCHEMA) -> DataFrame:
    """Version ``version`` of the stored table; version 0 is the empty table."""
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, version))


def apply_batches(spark: SparkSession, batches: Iterable[DataFrame], table_dir: str,
                  start_version: int = 0,
                  merge: Callable[[DataFrame, DataFrame], DataFrame] = merge_selection,
                  schema: str = SELECTION_TABLE_SCHEMA) -> DataFrame:
    """Merge each batch in turn into the table, starting from ``start_version``; returns
    the final version. Each step reads only the previous version and its batch."""
    version = start_version
    for batch in batches:
        merged = merge(read_version(spark, table_dir, version, schema), batch)
        version += 1
        merged.write.mode("errorifexists").parquet(version_path(table_dir, version))
    return read_version(spark, table_dir, version, schema)


def stored_selection(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The newest version of a table kept by ``merge_stream`` (``version=<n>/attempt=<id>``
    folders), or the newest below version ``before``; empty before the first version.

    Replays of a batch write another attempt of the same rows, so one finished attempt is
    read per version."""
    attempts = {int(path.rsplit("/", 2)[1].removeprefix("version=")): path
                for path in finished(spark, table_dir, "version=*/attempt=*")}
    versions = [v for v in attempts if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], SELECTION_TABLE_SCHEMA)
    return spark.read.schema(SELECTION_TABLE_SCHEMA).parquet(attempts[max(versions)])


def merge_stream(clicks: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Merge every micro-batch of the click stream ``clicks`` into the stored selection
    table at ``table_dir`` until the input available now is consumed.

    Batch ``n`` reads the newest version below ``n``, merges, and writes version ``n``;
    progress lives in ``checkpoint``, so a stopped stream resumes with the next batch and a
    replayed batch rewrites the same version under a new attempt. Each merge rewrites the
    whole table (plain Parquet has no in-place merge), so batches should be large."""
    spark = clicks.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = merge_selection(stored_selection(spark, table_dir, before=batch_id), batch)
        path = f"{table_dir}/version={batch_id}/attempt={uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(path)

    query = (clicks.writeStream.queryName("selection_merge").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
