"""Per-user engagement tables read from the display log and the impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import users
from adsight.sources.tables import read_table


def _displays(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "displays", ["display_id", "uuid"])


def _impressions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "impressions", ["display_id", "ad_id", "clicked"])


def displays_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Display rows per user."""
    return users.displays_per_user(_displays(spark, tables))


def clicks_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks attributed to each user through their displays."""
    return users.clicks_per_user(_displays(spark, tables), _impressions(spark, tables))


def attribute_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Each clicked impression with the user who saw it."""
    return users.attribute_clicks(_displays(spark, tables), _impressions(spark, tables))


def impression_log(spark: SparkSession, tables: str) -> DataFrame:
    """One row per display x impression pair."""
    return users.impression_log(_displays(spark, tables), _impressions(spark, tables))


def user_features(spark: SparkSession, tables: str) -> DataFrame:
    """Display-grain features per user."""
    return users.user_features_by_display(_displays(spark, tables), _impressions(spark, tables))


def user_features_by_impression(spark: SparkSession, tables: str) -> DataFrame:
    """Impression-grain features per user with a smoothed rate."""
    return users.user_features_by_impression(_displays(spark, tables), _impressions(spark, tables))


def display_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Per (display_id, uuid): display rows and the display's impression figures."""
    return users.display_facts(_displays(spark, tables), _impressions(spark, tables))


def user_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Display-grain features packed as ``features = [seen, clicks, rate]``.

    Packed by the same assembler the models use, which raises on a NULL or
    NaN component instead of passing it on.
    """
    from adsight.operators import clustering
    vec = clustering.assembler(users.FEATURE_COLUMNS, "_vec").transform(user_features(spark, tables))
    return vec.select("uuid", clustering.as_array("_vec").alias("features"))


# Display-grain user features in SQL: display rows and clicked-impression pairs per uuid.
USER_FEATURES_SQL = """
WITH c AS (SELECT display_id, COUNT(*) AS n FROM impressions WHERE clicked = 1 GROUP BY display_id)
SELECT d.uuid,
       CAST(COUNT(*) AS BIGINT) AS total_ads_seen,
       CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS total_clicks,
       CAST(COALESCE(SUM(c.n), 0) AS DOUBLE) / COUNT(*) AS click_through_rate
FROM displays d LEFT JOIN c ON c.display_id = d.display_id
WHERE d.uuid IS NOT NULL
GROUP BY d.uuid
"""

USER_FEATURES_JOB_SQL = f"""
SELECT uuid, total_ads_seen, total_clicks, click_through_rate,
       [CAST(total_ads_seen AS DOUBLE), CAST(total_clicks AS DOUBLE), click_through_rate] AS features
FROM ({USER_FEATURES_SQL}) f
"""

USER_FEATURES_BY_IMPRESSION_SQL = """
SELECT d.uuid,
       CAST(COUNT(*) AS BIGINT) AS total_ads_seen,
       CAST(SUM(COALESCE(i.clicked, 0)) AS BIGINT) AS total_clicks,
       CAST(SUM(COALESCE(i.clicked, 0)) AS DOUBLE) / (COUNT(*) + 0.000001) AS click_through_rate
FROM displays d JOIN impressions i ON i.display_id = d.display_id
WHERE d.uuid IS NOT NULL
GROUP BY d.uuid
"""

DISPLAYS_PER_USER_SQL = """
SELECT uuid, CAST(COUNT(*) AS BIGINT) AS total_ads_seen
FROM displays WHERE uuid IS NOT NULL GROUP BY uuid
"""

CLICKS_PER_USER_SQL = """
SELECT d.uuid, CAST(COUNT(*) AS BIGINT) AS total_clicks
FROM displays d JOIN impressions i ON i.display_id = d.display_id
WHERE d.uuid IS NOT NULL AND i.clicked = 1
GROUP BY d.uuid
"""

ATTRIBUTE_CLICKS_SQL = """
SELECT i.display_id, i.ad_id, d.uuid
FROM impressions i JOIN displays d ON d.display_id = i.display_id
WHERE i.clicked = 1
"""

IMPRESSION_LOG_SQL = """
SELECT d.display_id, d.uuid, i.ad_id, i.clicked
FROM displays d JOIN impressions i ON i.display_id = d.display_id
"""

ASSEMBLE_USER_VECTORS_SQL = f"""
SELECT uuid, [CAST(total_ads_seen AS DOUBLE), CAST(total_clicks AS DOUBLE), click_through_rate] AS features
FROM ({USER_FEATURES_SQL}) f
"""

DISPLAY_FACTS_SQL = """
WITH i AS (SELECT display_id, COUNT(*) AS impression_rows, CAST(COALESCE(SUM(clicked), 0) AS BIGINT) AS clicked_sum,
                  COUNT(*) FILTER (WHERE clicked = 1) AS click_rows
           FROM impressions GROUP BY display_id),
     d AS (SELECT display_id, uuid, COUNT(*) AS display_rows FROM displays GROUP BY display_id, uuid)
SELECT d.display_id, d.uuid, CAST(d.display_rows AS BIGINT) AS display_rows,
       CAST(COALESCE(i.impression_rows, 0) AS BIGINT) AS impression_rows,
       CAST(COALESCE(i.clicked_sum, 0) AS BIGINT) AS clicked_sum,
       CAST(COALESCE(i.click_rows, 0) AS BIGINT) AS click_rows
FROM d LEFT JOIN i ON i.display_id = d.display_id
"""
