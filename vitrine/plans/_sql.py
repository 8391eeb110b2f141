"""Shared DuckDB fragments for the reference SQL kept beside each job.

The SQL states what a job returns over the tables registered as views under their own
names; tests run it in DuckDB and compare the Spark result with it.
"""

# Counting clicks, one row per event: session and position present, copies once.
COUNTED_CLICKS_CTE = """counted AS (
  SELECT DISTINCT event_id, session_id, ts, pos FROM tab_clicks
  WHERE session_id IS NOT NULL AND pos IS NOT NULL)"""

# Each session's newest counting click.
LATEST_CTE = """latest AS (
  SELECT session_id, pos AS selected_pos, ts AS last_ts, event_id AS last_event_id FROM counted
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC, pos DESC) = 1)"""

# Every visit's current selection, 0 before any click.
SELECTION_CTE = """selection AS (
  SELECT v.session_id, v.catalog_id, CAST(coalesce(l.selected_pos, 0) AS INTEGER) AS selected_pos
  FROM visits v LEFT JOIN latest l ON l.session_id = v.session_id)"""


def entries_cte(table: str, name: str = "entries", partition: str = "catalog_id") -> str:
    """Distinct entries of ``table`` with their displayed 0-based position."""
    return f"""{name} AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {partition} ORDER BY list_order, entry_id) - 1
                 AS INTEGER) AS pos
  FROM (SELECT DISTINCT ON (entry_id) * FROM {table}))"""


CLICK_SELECTION_PRELUDE = f"WITH {COUNTED_CLICKS_CTE},\n{LATEST_CTE},\n{SELECTION_CTE}"
