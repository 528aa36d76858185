"""Readers: landed feeds (Parquet or CSV), stored tables and the run log."""

from tierflow.sources.csv import read_csv_archive, read_csv_feed
from tierflow.sources.feeds import FeedFolder, feed_header, read_feed
from tierflow.sources.tables import table_scan

__all__ = ["FeedFolder", "feed_header", "read_csv_archive", "read_csv_feed", "read_feed", "table_scan"]
