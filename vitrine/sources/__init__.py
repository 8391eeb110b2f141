"""Declared schemas and readers for the catalog, visit and click tables."""

from vitrine.sources.schemas import (
    EXPERIENCES_SCHEMA,
    LIST_NAMES,
    LISTS_SCHEMA,
    PROJECT_CHANGES_SCHEMA,
    PROJECTS_SCHEMA,
    SCHEMAS,
    STACK_SCHEMA,
    TAB_CLICKS_SCHEMA,
    VISITS_SCHEMA,
    VISUAL_KINDS,
)
from vitrine.sources.tables import index_range, load_catalog, read_table, require, table_path

__all__ = [
    "EXPERIENCES_SCHEMA", "LIST_NAMES", "LISTS_SCHEMA", "PROJECT_CHANGES_SCHEMA", "PROJECTS_SCHEMA", "SCHEMAS",
    "STACK_SCHEMA", "TAB_CLICKS_SCHEMA", "VISITS_SCHEMA", "VISUAL_KINDS",
    "index_range", "read_table", "require", "table_path",
]
