"""Column expressions shared by the readers, joins and upserts."""

from tierflow.functions.casts import conform, to_type
from tierflow.functions.dates import parse_feed_date

__all__ = ["conform", "parse_feed_date", "to_type"]
