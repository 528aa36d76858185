"""Writers: table replacement, partition rewrites, catalog names and the serving layout."""

from tierflow.sinks.serving import MONTH, append_serving, overwrite_serving
from tierflow.sinks.tables import (
    compact_and_cluster,
    overwrite_partitioned,
    overwrite_table,
    promote_buffer,
    refresh_registered,
    register_table,
    replace_partitions,
)

__all__ = [
    "MONTH",
    "append_serving",
    "compact_and_cluster",
    "overwrite_partitioned",
    "overwrite_serving",
    "overwrite_table",
    "promote_buffer",
    "refresh_registered",
    "register_table",
    "replace_partitions",
]
