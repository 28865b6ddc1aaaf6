"""vidlake: a Spark-native data lake for trending-video statistics.

Raw regional CSV objects and JSON category documents are validated, typed and
written as partitioned Parquet; statistics are enriched with category names into
an analytics table, which answers questions about top videos, categories,
creators and engagement.  Every job is a DataFrame plan that Spark distributes.
"""

__all__ = ["schemas", "config"]
