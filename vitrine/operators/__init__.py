"""DataFrame operators shared by the jobs."""

from vitrine.operators.clicks import (
    EVENT_ORDER,
    clicked_session_positions,
    counting_clicks,
    distinct_events,
    event_arrivals,
    latest_click_struct,
    latest_clicks,
)
from vitrine.operators.entries import (
    ENTRY_ORDER,
    distinct_entries,
    explode_named_lists,
    explode_ordered,
    item_at,
    positioned_entries,
    positioned_wide_entries,
    project_fields,
    with_position,
)
from vitrine.operators.selection import current_selection, flag_active, selected_detail

__all__ = [
    "ENTRY_ORDER", "EVENT_ORDER", "clicked_session_positions", "counting_clicks",
    "flag_active", "selected_detail",
    "distinct_entries", "distinct_events", "event_arrivals", "explode_named_lists",
    "explode_ordered", "item_at", "latest_click_struct", "latest_clicks",
    "positioned_entries", "positioned_wide_entries", "project_fields",
     "with_position",
]
