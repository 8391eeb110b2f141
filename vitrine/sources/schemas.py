"""Declared schemas of the showcase catalogs, their change log, the visits and the click log.

Every catalog table carries ``entry_id`` (one catalog entry; repeated rows with the same id
are identical re-exports), ``catalog_id`` (the site) and ``list_order`` (the author's sort
key, which has gaps and ties). Fields are declared nullable because exports break the
source's required-field rule; the validating loaders enforce it instead.
"""

from pyspark.sql import types as T

_TEXT = T.StringType()
_LIST = T.ArrayType(T.StringType(), containsNull=True)


def _field(name, dtype):
    return T.StructField(name, dtype, True)


PROJECTS_SCHEMA = T.StructType([
    _field("entry_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("list_order", T.IntegerType()),
    _field("title", _TEXT),
    _field("eyebrow", _TEXT),
    _field("summary", _TEXT),
    _field("stack", _LIST),
    _field("highlights", _LIST),
    _field("metric", _TEXT),
    _field("accent", _TEXT),
    _field("icon", _TEXT),
    _field("visual", _TEXT),
    _field("deep_dive", _TEXT),
    _field("why_useful", _TEXT),
    _field("workflow", _LIST),
    _field("today", _LIST),
])

STACK_SCHEMA = T.StructType([
    _field("entry_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("list_order", T.IntegerType()),
    _field("label", _TEXT),
    _field("detail", _TEXT),
    _field("icon", _TEXT),
])

EXPERIENCES_SCHEMA = T.StructType([
    _field("entry_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("list_order", T.IntegerType()),
    _field("role", _TEXT),
    _field("company", _TEXT),
    _field("location", _TEXT),
    _field("date_range", _TEXT),
    _field("accent", _TEXT),
    _field("points", _LIST),
    _field("tags", _LIST),
])

LISTS_SCHEMA = T.StructType([
    _field("entry_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("list_name", _TEXT),
    _field("list_order", T.IntegerType()),
    _field("value", _TEXT),
])

VISITS_SCHEMA = T.StructType([
    _field("session_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("started_at", T.TimestampType()),
])

TAB_CLICKS_SCHEMA = T.StructType([
    _field("event_id", T.LongType()),
    _field("session_id", T.LongType()),
    _field("ts", T.TimestampType()),
    _field("received_at", T.TimestampType()),
    _field("pos", T.IntegerType()),
])

PROJECT_CHANGES_SCHEMA = T.StructType([
    _field("change_id", T.LongType()),
    _field("catalog_id", _TEXT),
    _field("entry_id", T.LongType()),
    _field("exported_at", T.TimestampType()),
    _field("list_order", T.IntegerType()),
])

SCHEMAS = {
    "showcase_projects": PROJECTS_SCHEMA,
    "showcase_stack": STACK_SCHEMA,
    "showcase_experiences": EXPERIENCES_SCHEMA,
    "showcase_lists": LISTS_SCHEMA,
    "visits": VISITS_SCHEMA,
    "tab_clicks": TAB_CLICKS_SCHEMA,
    "project_changes": PROJECT_CHANGES_SCHEMA,
}

# Mock-up kinds a project may name in ``visual``.
VISUAL_KINDS = ("scraper", "copilot", "tutor")

# Names of the short string lists in ``showcase_lists``.
LIST_NAMES = ("field_notes", "mock_roles", "orbit", "skills")
