"""DataFrame-to-DataFrame operators: deduplication, joins, filters and keyed upserts."""

from tierflow.operators.dedup import distinct_row_count, distinct_rows, row_count
from tierflow.operators.joins import attach_fact, attach_profile, build_profile, denormalize
from tierflow.operators.upsert import AmbiguousMatchError, ambiguous_keys, merge_rows

__all__ = [
    "AmbiguousMatchError",
    "ambiguous_keys",
    "attach_fact",
    "attach_profile",
    "build_profile",
    "denormalize",
    "distinct_row_count",
    "distinct_rows",
    "merge_rows",
    "row_count",
]
