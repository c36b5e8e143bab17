"""Per-user engagement features from the display log and the impressions.

Two grains exist and both are kept:

* display grain (``user_features_by_display``): ads seen = display rows,
  clicks = pairs of a clicked impression and a display row of the user; the
  rate may exceed 1 when one display collects several clicks.
* impression grain (``user_features_by_impression``): ads seen = display x
  impression pairs, clicks = their summed click flags, and a smoothed rate.

Plan shape: impressions (the largest feed) are first reduced to one row per
display_id with a partial aggregation, then joined to the displays on
display_id, then rolled up per user.  The per-user roll-up is again partially
aggregated map-side, so a crawler-like user holding a few percent of all
displays does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.numbers import click_through_rate
from adsight.sources.tables import require_columns

IMPRESSION_SMOOTHING = 1e-6
FEATURE_COLUMNS = ["total_ads_seen", "total_clicks", "click_through_rate"]


def displays_per_user(displays: DataFrame) -> DataFrame:
    """Display rows per non-null uuid (exact comparison, repeats counted)."""
    return (displays.where(F.col("uuid").isNotNull())
            .groupBy("uuid").agg(F.count(F.lit(1)).alias("total_ads_seen")))


def clicks_per_display(impressions: DataFrame) -> DataFrame:
    """Clicked impression rows per display_id (null flags are not clicks)."""
    return (impressions.where(F.col("clicked") == 1)
            .groupBy("display_id").agg(F.count(F.lit(1)).alias("display_clicks")))


def attribute_clicks(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Every clicked impression paired with each display row of its display_id."""
    clicked = impressions.where(F.col("clicked") == 1).select("display_id", "ad_id")
    return (clicked.join(displays.select("display_id", "uuid"), "display_id")
            .select("display_id", "ad_id", "uuid"))


def impression_log(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row per display row x impression row on the same display_id."""
    return (displays.select("display_id", "uuid")
            .join(impressions.select("display_id", "ad_id", "clicked"), "display_id")
            .select("display_id", "uuid", "ad_id", "clicked"))


def clicks_per_user(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Click pairs per non-null uuid; users without clicks are absent."""
    per_display = clicks_per_display(impressions)
    return (displays.where(F.col("uuid").isNotNull()).select("display_id", "uuid")
            .join(per_display, "display_id")
            .groupBy("uuid").agg(F.sum("display_clicks").cast("long").alias("total_clicks")))


def join_seen_clicked(seen: DataFrame, clicked: DataFrame) -> DataFrame:
    """Every user with displays, with their clicks (0 for users who never clicked) and CTR.

    ``seen`` is ``displays_per_user`` and ``clicked`` is ``clicks_per_user``;
    the result equals ``user_features_by_display`` computed from the feeds.
    """
    joined = seen.join(clicked, "uuid", "left").withColumn(
        "total_clicks", F.coalesce(F.col("total_clicks"), F.lit(0)).cast("long"))
    return joined.withColumn("click_through_rate", click_through_rate("total_clicks", "total_ads_seen"))


def display_facts(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row per (display_id, uuid) of the display log with the figures of its display.

    ``display_rows`` counts the display rows, and ``impression_rows``,
    ``clicked_sum`` and ``click_rows`` describe the impressions of that
    display_id (0 when it has none).  Every per-user feature is a sum over
    these rows, so this table can be written once and shared by all user
    reports.  The displays are hash partitioned on display_id before being
    grouped, which lets the join with the per-display impression figures
    reuse that partitioning instead of shuffling again.
    """
    require_columns(displays, ["display_id", "uuid"], "displays")
    require_columns(impressions, ["display_id", "clicked"], "impressions")
    per_display = (impressions.groupBy("display_id")
                   .agg(F.count(F.lit(1)).alias("impression_rows"),
                        F.coalesce(F.sum("clicked"), F.lit(0)).cast("long").alias("clicked_sum"),
                        F.count_if(F.col("clicked") == 1).alias("click_rows")))
    shown = (displays.select("display_id", "uuid").repartition("display_id")
             .groupBy("display_id", "uuid").agg(F.count(F.lit(1)).alias("display_rows")))
    return (shown.join(per_display, "display_id", "left")
            .fillna(0, subset=["impression_rows", "clicked_sum", "click_rows"]))


def user_features_from_facts(facts: DataFrame, grain: str = "display",
                             smoothing: float = IMPRESSION_SMOOTHING) -> DataFrame:
    """Per-user features from a display facts table, at either grain."""
    known = facts.where(F.col("uuid").isNotNull())
    if grain == "display":
        users = known.groupBy("uuid").agg(
            F.sum("display_rows").cast("long").alias("total_ads_seen"),
            F.sum(F.col("display_rows") * F.col("click_rows")).cast("long").alias("total_clicks"))
        return users.withColumn("click_through_rate", click_through_rate("total_clicks", "total_ads_seen"))
    if grain == "impression":
        users = known.where(F.col("impression_rows") > 0).groupBy("uuid").agg(
            F.sum(F.col("display_rows") * F.col("impression_rows")).cast("long").alias("total_ads_seen"),
            F.sum(F.col("display_rows") * F.col("clicked_sum")).cast("long").alias("total_clicks"))
        return users.withColumn("click_through_rate",
                                click_through_rate("total_clicks", "total_ads_seen", smoothing=smoothing))
    raise ValueError(f"unknown grain {grain!r}: use 'display' or 'impression'")


def user_features_by_display(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Display-grain features for every non-null uuid of the display log.

    ``total_clicks`` counts (clicked impression, display row) pairs on
    display_id; users without clicks get 0 and the rate is never clamped.
    """
    return user_features_from_facts(display_facts(displays, impressions), "display")


def user_features_by_impression(displays: DataFrame, impressions: DataFrame,
                                smoothing: float = IMPRESSION_SMOOTHING) -> DataFrame:
    """Impression-grain features for users with at least one display x impression pair."""
    return user_features_from_facts(display_facts(displays, impressions), "impression", smoothing)


def user_features(displays: DataFrame, impressions: DataFrame, grain: str = "display") -> DataFrame:
    """Per-user features at the ``display`` or the ``impression`` grain."""
    if grain == "display":
        return user_features_by_display(displays, impressions)
    if grain == "impression":
        return user_features_by_impression(displays, impressions)
    raise ValueError(f"unknown grain {grain!r}: use 'display' or 'impression'")
