"""Column lists and types of the lake's tables."""

from pyspark.sql import types as T

# The 16 statistics columns of a regional CSV file, in file order, with their clean types.
STATISTICS_FIELDS = [
    ("video_id", T.StringType()),
    ("trending_date", T.StringType()),
    ("title", T.StringType()),
    ("channel_title", T.StringType()),
    ("category_id", T.LongType()),
    ("publish_time", T.StringType()),
    ("tags", T.StringType()),
    ("views", T.LongType()),
    ("likes", T.LongType()),
    ("dislikes", T.LongType()),
    ("comment_count", T.LongType()),
    ("thumbnail_link", T.StringType()),
    ("comments_disabled", T.BooleanType()),
    ("ratings_disabled", T.BooleanType()),
    ("video_error_or_removed", T.BooleanType()),
    ("description", T.StringType()),
]
STATISTICS_COLUMNS = [name for name, _ in STATISTICS_FIELDS]
INTEGER_COLUMNS = [n for n, t in STATISTICS_FIELDS if isinstance(t, T.LongType)]
BOOLEAN_COLUMNS = [n for n, t in STATISTICS_FIELDS if isinstance(t, T.BooleanType)]
COUNTER_COLUMNS = ["views", "likes", "dislikes", "comment_count"]

# Clean statistics: the 16 columns plus the partition column.
CLEAN_STATISTICS_COLUMNS = STATISTICS_COLUMNS + ["region"]
CLEAN_STATISTICS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STATISTICS_FIELDS] + [T.StructField("region", T.StringType())]
)

# The six clean category columns and the JSON paths inside an item they come from.
CATEGORY_FIELDS = [
    ("kind", "$.kind", T.StringType()),
    ("etag", "$.etag", T.StringType()),
    ("id", "$.id", T.StringType()),
    ("snippet_channelid", "$.snippet.channelId", T.StringType()),
    ("snippet_title", "$.snippet.title", T.StringType()),
    ("snippet_assignable", "$.snippet.assignable", T.BooleanType()),
]
CATEGORY_COLUMNS = [name for name, _, _ in CATEGORY_FIELDS]
CATEGORY_SCHEMA = T.StructType([T.StructField(n, t) for n, _, t in CATEGORY_FIELDS])

# Regions the statistics cleansing job keeps.
CLEAN_REGIONS = ["ca", "gb", "us"]

ANALYTICS_COLUMNS = CLEAN_STATISTICS_COLUMNS + CATEGORY_COLUMNS
