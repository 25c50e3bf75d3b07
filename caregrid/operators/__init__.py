"""Reusable DataFrame operators of the warehouse.

Each takes and returns DataFrames (sinks live in :mod:`caregrid.sources`) and
is built from Spark's own operators, so Catalyst plans and optimizes them.
"""

from caregrid.operators.aggregates import (
    column_completeness,
    count_by,
    count_rows,
    dedupe_by_key,
    duplicate_keys,
    newest_version,
    summarize_by,
    total_and_average,
)
from caregrid.operators.dates import date_spine, date_spine_from
from caregrid.operators.joins import (
    attach_lineage,
    calendar_key,
    enforce_reference,
    find_orphans,
    join_calendar,
    lookup_surrogate_key,
)
from caregrid.operators.keys import assign_surrogate_key
from caregrid.operators.ordering import limit_rows, sort_rows, top_k
from caregrid.operators.sets import union_labeled
from caregrid.operators.transforms import (
    record_hash,
    rename_columns,
    require_not_blank,
    require_not_null,
    select_columns,
    stamp_ingest,
    stamp_processed,
    standardize_text,
)

__all__ = [
    "assign_surrogate_key",
    "attach_lineage",
    "calendar_key",
    "column_completeness",
    "count_by",
    "count_rows",
    "date_spine",
    "date_spine_from",
    "dedupe_by_key",
    "duplicate_keys",
    "enforce_reference",
    "find_orphans",
    "join_calendar",
    "limit_rows",
    "lookup_surrogate_key",
    "newest_version",
    "record_hash",
    "rename_columns",
    "require_not_blank",
    "require_not_null",
    "select_columns",
    "sort_rows",
    "stamp_ingest",
    "stamp_processed",
    "standardize_text",
    "summarize_by",
    "top_k",
    "total_and_average",
    "union_labeled",
]
