"""Selection operators: which entry each session has open, and its tabs marked active.

``selection`` frames carry ``(session_id, catalog_id, selected_pos)``; ``catalog`` frames
carry positioned entries ``(catalog_id, pos, entry_id, ...)``, unique on (catalog_id, pos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.clicks import latest_clicks


def current_selection(sessions: DataFrame, clicks: DataFrame, default: int = 0) -> DataFrame:
    """Per session: ``selected_pos`` is the position of its newest counting click, or
    ``default`` before any click. ``sessions`` carries ``session_id`` and ``catalog_id``.

    The newest click per session is an aggregate with a map-side phase, so a session with
    a large share of all clicks is one row per task before the shuffle; the join with
    the sessions is then on a key unique on both sides."""
    latest = latest_clicks(clicks).select("session_id", "selected_pos")
    return (sessions.select("session_id", "catalog_id")
            .join(latest, "session_id", "left")
            .select("session_id", "catalog_id",
                    F.coalesce("selected_pos", F.lit(default)).cast("int").alias("selected_pos")))


def selected_detail(selection: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each session beside the catalog entry at its selected position: one row per
    session, with null entry columns when the site is unknown or empty or the position is
    out of range. Output keeps ``session_id``, ``catalog_id``, ``pos`` (the selected
    position) and the catalog's other columns."""
    return (selection.withColumnRenamed("selected_pos", "pos")
            .join(catalog, ["catalog_id", "pos"], "left"))


def flag_active(selection: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every entry of each session's site, with ``is_active`` true exactly on the selected
    position. The output has one row per session and entry of its site (sessions times
    site size): restrict ``catalog`` first when only some entries are wanted, and use
    ``selected_detail`` when only the active row is."""
    return (selection.join(catalog, "catalog_id")
            .withColumn("is_active", F.col("pos") == F.col("selected_pos")))
