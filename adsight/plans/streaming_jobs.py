"""Streaming jobs over the feeds folder, run until all available input is processed.

Each run processes what has arrived since the previous run on the same
``output_dir`` (whose ``checkpoint`` folder records the progress and the
aggregation state) and returns the current table.  Without ``output_dir`` a
fresh folder is used, so the run starts from the beginning of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.session import work_folder
from adsight.sources.tables import table_path
from adsight.streaming import aggregates as agg
from adsight.streaming import traffic


def ad_stats_streaming(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Per-ad statistics maintained by a streaming query over the impressions feed."""
    sink, checkpoint = agg.stream_folders(output_dir or work_folder(spark, "ad-stats-stream"))
    agg.run_ad_stats_stream(spark, table_path(tables, "impressions"), sink, checkpoint)
    return agg.current_ad_stats(spark, sink)


def user_features_streaming(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Per-user features maintained by a streaming query over displays and impressions."""
    sink, checkpoint = agg.stream_folders(output_dir or work_folder(spark, "user-features-stream"))
    agg.run_display_stream(spark, table_path(tables, "displays"), table_path(tables, "impressions"),
                           sink, checkpoint)
    return agg.current_user_features(spark, sink)


def ad_traffic_monitor(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Hourly displays, views, clicks and click-through rate per platform, kept current by a streaming query."""
    sink, checkpoint = agg.stream_folders(output_dir or work_folder(spark, "ad-traffic-stream"))
    traffic.run_traffic_stream(spark, table_path(tables, "displays"), table_path(tables, "impressions"), sink, checkpoint)
    return traffic.current_traffic(spark, sink).drop("updated_by")


# The same table from both whole feeds at once.
AD_TRAFFIC_MONITOR_SQL = """
WITH shown AS (SELECT display_id, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start, platform FROM displays),
     views AS (SELECT window_start, platform, COUNT(*) AS v, COUNT(*) FILTER (WHERE clicked = 1) AS c
               FROM shown JOIN impressions USING (display_id) WHERE clicked IS NOT NULL GROUP BY ALL)
SELECT window_start, platform, CAST(COUNT(*) AS BIGINT) AS displays, CAST(COALESCE(ANY_VALUE(v), 0) AS BIGINT) AS total_views,
       CAST(COALESCE(ANY_VALUE(c), 0) AS BIGINT) AS total_clicks, ANY_VALUE(c) / ANY_VALUE(v) AS ctr
FROM shown LEFT JOIN views USING (window_start, platform) GROUP BY window_start, platform
"""
