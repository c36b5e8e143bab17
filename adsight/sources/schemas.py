"""Declared schemas of the input feeds.

Declaring the schema avoids an inference pass over every input and pins the
types the operators rely on (ids are BIGINT, the click flag is INT, the
product attributes of reviews stay text until they are coerced).
"""

from pyspark.sql import types as T

DISPLAYS = T.StructType([
    T.StructField("display_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("document_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("geo_location", T.StringType()),
])

IMPRESSIONS = T.StructType([
    T.StructField("display_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("clicked", T.IntegerType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("rating_number", T.StringType()),
    T.StructField("average_rating", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

REVIEW_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed view of one raw review record, as produced by the tolerant line scan.
REVIEW_RECORD = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("has_price", T.BooleanType()),
])

TABLES = {
    "displays": DISPLAYS,
    "impressions": IMPRESSIONS,
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
}
