"""The jobs of the layered pipeline: raw loads, wide-table builds and merges, publishing."""

from tierflow.plans.archive import load_csv_archive
from tierflow.plans.bronze import bronze_full_load, bronze_incremental_load, raw_table_report, revision_report
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.preflight import daily_preflight
from tierflow.plans.silver import read_wide, silver_full_build, silver_incremental_merge

__all__ = [
    "Lakehouse",
    "bronze_full_load",
    "bronze_incremental_load",
    "load_csv_archive",
    "raw_table_report",
    "read_wide",
    "silver_full_build",
    "silver_incremental_merge",
]
