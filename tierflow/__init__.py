"""tierflow: layered batch analytics for daily public-health feeds on Spark.

Raw feeds land in typed raw tables, are joined into one wide table partitioned by day,
kept current by full rebuilds or keyed upserts, and published by month for serving.
Every step is a Spark DataFrame job over Parquet; see the README for the layout.
"""

__version__ = "0.1.0"
