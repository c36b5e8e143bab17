"""Ad performance reports read straight from the impressions feed.

Each function takes the session and the folder holding the feeds and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over tables named after the feeds; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import ads
from adsight.sources.tables import read_table

MIN_VIEWS = ads.DEFAULT_MIN_VIEWS


def _stats(spark: SparkSession, tables: str, percent: bool = False) -> DataFrame:
    return ads.ad_stats(read_table(spark, tables, "impressions", ["ad_id", "clicked"]), percent=percent)


def ad_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-ad views, clicks and CTR as a fraction."""
    return _stats(spark, tables)


def ads_min_views(spark: SparkSession, tables: str) -> DataFrame:
    """Per-ad statistics of ads with at least the default number of views."""
    return ads.keep_min_views(_stats(spark, tables), MIN_VIEWS)


def ad_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Headline totals and pooled CTR (percent) of the ads passing the threshold."""
    return ads.ad_kpis(ads.keep_min_views(_stats(spark, tables), MIN_VIEWS))


def click_split(spark: SparkSession, tables: str) -> DataFrame:
    """Clicked and not clicked impressions of the ads passing the threshold."""
    return ads.click_split(ads.keep_min_views(_stats(spark, tables), MIN_VIEWS))


def ad_filter_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """How many ads pass the view threshold and the mean views per ad."""
    return ads.ad_filter_coverage(_stats(spark, tables), MIN_VIEWS)


def ctr_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per-ad CTR of the kept ads in fifty equal bins over [0, 1]."""
    return ads.ctr_histogram(ads.keep_min_views(_stats(spark, tables), MIN_VIEWS))


def ads_by_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """All ads with their position by clicks."""
    return ads.ads_by_clicks(_stats(spark, tables))


def top_ads(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most-clicked ads among those passing the threshold."""
    return ads.top_ads(ads.keep_min_views(_stats(spark, tables), MIN_VIEWS), 10)


def best_ad(spark: SparkSession, tables: str) -> DataFrame:
    """The kept ad with the highest CTR."""
    return ads.best_ad(ads.keep_min_views(_stats(spark, tables), MIN_VIEWS))


def ad_dashboard_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The ad performance page in one row."""
    return ads.ad_dashboard_summary(_stats(spark, tables), MIN_VIEWS)


AD_STATS_SQL = """
SELECT ad_id,
       COUNT(clicked) AS total_views,
       CAST(COALESCE(SUM(clicked), 0) AS BIGINT) AS total_clicks,
       CASE WHEN COUNT(clicked) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(clicked), 0) AS DOUBLE) / COUNT(clicked) END AS ctr
FROM impressions
GROUP BY ad_id
"""

ADS_MIN_VIEWS_SQL = f"SELECT * FROM ({AD_STATS_SQL}) s WHERE total_views >= 10"

AD_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(total_views), 0) AS BIGINT) AS total_views,
       CAST(COALESCE(SUM(total_clicks), 0) AS BIGINT) AS total_clicks,
       CASE WHEN COALESCE(SUM(total_views), 0) = 0 THEN 0.0
            ELSE 100.0 * SUM(total_clicks) / SUM(total_views) END AS avg_ctr
FROM ({ADS_MIN_VIEWS_SQL}) k
"""

CLICK_SPLIT_SQL = f"""
WITH t AS (SELECT COALESCE(SUM(total_views), 0) AS v, COALESCE(SUM(total_clicks), 0) AS c
           FROM ({ADS_MIN_VIEWS_SQL}) k)
SELECT 'not_clicked' AS outcome, CAST(v - c AS BIGINT) AS n,
       CASE WHEN v = 0 THEN NULL ELSE CAST(v - c AS DOUBLE) / v END AS share FROM t
UNION ALL
SELECT 'clicked', CAST(c AS BIGINT), CASE WHEN v = 0 THEN NULL ELSE CAST(c AS DOUBLE) / v END FROM t
"""

AD_FILTER_COVERAGE_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE total_views >= 10) AS BIGINT) AS ads_kept,
       CAST(COUNT(*) AS BIGINT) AS ads_total,
       CAST(FLOOR(AVG(total_views)) AS BIGINT) AS mean_views
FROM ({AD_STATS_SQL}) s
"""

CTR_HISTOGRAM_SQL = f"""
WITH bins AS (SELECT CAST(b AS INTEGER) AS bin, (b - 1) / 50.0 AS lo, b / 50.0 AS hi
              FROM range(1, 51) r(b)),
     k AS ({ADS_MIN_VIEWS_SQL})
SELECT bins.bin, bins.lo, bins.hi,
       CAST(COUNT(k.ad_id) AS BIGINT) AS n
FROM bins LEFT JOIN k
  ON k.ctr >= bins.lo AND (k.ctr < bins.hi OR (bins.bin = 50 AND k.ctr <= 1.0))
GROUP BY bins.bin, bins.lo, bins.hi
"""

ADS_BY_CLICKS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_clicks DESC, ad_id ASC) AS INTEGER) AS position,
       ad_id, total_views, total_clicks, ctr
FROM ({AD_STATS_SQL}) s
"""

TOP_ADS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_clicks DESC, ad_id ASC) AS INTEGER) AS position,
         ad_id, total_views, total_clicks, ctr
  FROM ({ADS_MIN_VIEWS_SQL}) k) t
WHERE position <= 10
"""

BEST_AD_SQL = f"""
SELECT ad_id, total_views, total_clicks, ctr
FROM ({ADS_MIN_VIEWS_SQL}) k
ORDER BY ctr DESC NULLS LAST, ad_id ASC
LIMIT 1
"""

AD_DASHBOARD_SUMMARY_SQL = f"""
WITH s AS ({AD_STATS_SQL}),
     best AS (SELECT ad_id, ctr FROM s WHERE total_views >= 10
              ORDER BY ctr DESC NULLS LAST, ad_id ASC LIMIT 1)
SELECT CAST(COUNT(*) FILTER (WHERE total_views >= 10) AS BIGINT) AS ads_kept,
       CAST(COUNT(*) AS BIGINT) AS ads_total,
       CAST(COALESCE(SUM(total_views) FILTER (WHERE total_views >= 10), 0) AS BIGINT) AS total_views,
       CAST(COALESCE(SUM(total_clicks) FILTER (WHERE total_views >= 10), 0) AS BIGINT) AS total_clicks,
       CASE WHEN COALESCE(SUM(total_views) FILTER (WHERE total_views >= 10), 0) = 0 THEN 0.0
            ELSE 100.0 * SUM(total_clicks) FILTER (WHERE total_views >= 10)
                 / SUM(total_views) FILTER (WHERE total_views >= 10) END AS avg_ctr,
       (SELECT ad_id FROM best) AS best_ad_id,
       (SELECT ctr FROM best) AS best_ctr
FROM s
"""
