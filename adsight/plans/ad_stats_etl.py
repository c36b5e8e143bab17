"""Daily per-ad report: views, clicks and CTR in percent, sorted by clicks.

The report is written as CSV with a header from a globally sorted frame, so
its part files, taken in name order, list the ads by clicks descending and
then ad_id; no single task holds the whole report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import ads
from adsight.session import work_folder
from adsight.sources.sinks import write_csv
from adsight.sources.tables import read_csv, read_table


def ad_stats_etl(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Aggregate every impression per ad and write the sorted percentage report."""
    out = os.path.join(output_dir or work_folder(spark, "ad-stats-etl"), "ad_stats")
    impressions = read_table(spark, tables, "impressions", ["ad_id", "clicked"], verify=True)
    report = ads.ads_report_order(ads.ad_stats(impressions, percent=True))
    write_csv(report, out)
    return read_csv(spark, out, schema=report.schema)


AD_STATS_ETL_SQL = """
SELECT ad_id,
       COUNT(clicked) AS total_views,
       CAST(COALESCE(SUM(clicked), 0) AS BIGINT) AS total_clicks,
       CASE WHEN COUNT(clicked) = 0 THEN NULL
            ELSE 100.0 * COALESCE(SUM(clicked), 0) / COUNT(clicked) END AS ctr
FROM impressions
GROUP BY ad_id
"""
