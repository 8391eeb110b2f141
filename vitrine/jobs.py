"""Registry of the named jobs, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import (
    catalog,
    click_quality,
    ingest,
    panels,
    placements,
    selection,
    sites,
    snapshot,
)
from vitrine.streaming import clicks as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # catalog layout
    "catalog_positions": catalog.catalog_positions,
    "site_string_lists": catalog.site_string_lists,
    "stack_grid": catalog.stack_grid,
    "experience_timeline": catalog.experience_timeline,
    "scraper_listing_cards": catalog.scraper_listing_cards,
    "headline_counters": catalog.headline_counters,
    "project_list_items": catalog.project_list_items,
    "experience_list_items": catalog.experience_list_items,
    "mockup_kind": catalog.mockup_kind,
    "order_ties": catalog.order_ties,
    "duplicate_render_keys": catalog.duplicate_render_keys,
    "skill_popularity": catalog.skill_popularity,
    "entry_at_position": catalog.entry_at_position,
    # selection
    "current_selection": selection.current_selection,
    "selection_as_of": selection.selection_as_of,
    "selection_history": selection.selection_history,
    "tab_switch_counts": selection.tab_switch_counts,
    "selection_counts": selection.selection_counts,
    "default_only_share": selection.default_only_share,
    "clicks_per_tab": selection.clicks_per_tab,
    "heavy_sessions": selection.heavy_sessions,
    "tab_dwell_times": selection.tab_dwell_times,
    "visit_funnel": selection.visit_funnel,
    "entry_selected_detail": panels.entry_selected_detail,
    "project_panel": panels.project_panel,
    "page_load_view": panels.page_load_view,
    "project_tabs": panels.project_tabs,
    "invalid_selections": panels.invalid_selections,
    "selected_entry_popularity": panels.selected_entry_popularity,
    "entry_reach": panels.entry_reach,
    # what visitors saw
    "placement_history": placements.placement_history,
    "clicks_as_seen": placements.clicks_as_seen,
    "placement_click_rates": placements.placement_click_rates,
    "project_appeal": placements.project_appeal,
    "monthly_site_report": placements.monthly_site_report,
    # reports on sites
    "daily_site_traffic": sites.daily_site_traffic,
    "stale_sites": sites.stale_sites,
    "skill_evidence": sites.skill_evidence,
    # data quality
    "catalog_audit": sites.catalog_audit,
    "late_clicks": click_quality.late_clicks,
    "redelivered_events": click_quality.redelivered_events,
    "unusable_clicks": click_quality.unusable_clicks,
    "unmatched_visits": click_quality.unmatched_visits,
    # loading and export
    "load_catalog": ingest.load_catalog,
    "ingest_projects": ingest.ingest_projects,
    "ingest_stack": ingest.ingest_stack,
    "ingest_experiences": ingest.ingest_experiences,
    "ingest_lists": ingest.ingest_lists,
    "site_render_snapshot": snapshot.site_render_snapshot,
    # streaming
    "current_selection_stream": streams.current_selection_stream,
    "clicks_per_tab_stream": streams.clicks_per_tab_stream,
    "ingest_tab_clicks": streams.ingest_tab_clicks,
}
