"""Per-ad performance: views, clicks, click-through rate and the dashboard figures.

Everything starts from ``ad_stats``, one grouped aggregate over impressions
that Spark runs as a partial (map-side) plus final hash aggregation, so even
an ad holding a tenth of all impressions collapses to one row per map task
before the shuffle.  The dashboard figures are global aggregates over the
per-ad table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.numbers import click_through_rate
from adsight.operators.ordering import top_n, with_positions
from adsight.sources.tables import require_columns

DEFAULT_MIN_VIEWS = 10


def ad_stats(impressions: DataFrame, percent: bool = False) -> DataFrame:
    """Per ad: views (non-null click flags), clicks (0 when none) and CTR.

    Every row counts, repeats included.  CTR is a fraction, or a percentage
    with ``percent``; NULL when an ad has no views.
    """
    require_columns(impressions, ["ad_id", "clicked"], "impressions")
    stats = (impressions.groupBy("ad_id")
             .agg(F.count("clicked").alias("total_views"),
                  F.coalesce(F.sum("clicked"), F.lit(0)).cast("long").alias("total_clicks")))
    return stats.withColumn("ctr", click_through_rate("total_clicks", "total_views", percent=percent))


def keep_min_views(stats: DataFrame, min_views: int = DEFAULT_MIN_VIEWS) -> DataFrame:
    """Ads with at least ``min_views`` views (a HAVING filter on the aggregate)."""
    return stats.where(F.col("total_views") >= F.lit(min_views))


def ad_kpis(kept: DataFrame) -> DataFrame:
    """Totals over the kept ads and the pooled CTR in percent (0 with no views)."""
    totals = kept.agg(F.coalesce(F.sum("total_views"), F.lit(0)).cast("long").alias("total_views"),
                      F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("long").alias("total_clicks"))
    return totals.withColumn(
        "avg_ctr", F.coalesce(click_through_rate("total_clicks", "total_views", percent=True), F.lit(0.0)))


def click_split(kept: DataFrame) -> DataFrame:
    """Clicked against not clicked impressions among the kept ads, with shares."""
    totals = kept.agg(F.coalesce(F.sum("total_views"), F.lit(0)).cast("long").alias("views"),
                      F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("long").alias("clicks"))
    long = totals.select(
        "views",
        F.explode(F.array(
            F.struct(F.lit("not_clicked").alias("outcome"), (F.col("views") - F.col("clicks")).alias("n")),
            F.struct(F.lit("clicked").alias("outcome"), F.col("clicks").alias("n")),
        )).alias("s"))
    return long.select(F.col("s.outcome").alias("outcome"), F.col("s.n").cast("long").alias("n"),
                       F.try_divide(F.col("s.n").cast("double"), F.col("views")).alias("share"))


def ad_filter_coverage(stats: DataFrame, min_views: int = DEFAULT_MIN_VIEWS) -> DataFrame:
    """Ads passing the view threshold, all ads, and the floored mean views per ad."""
    return stats.agg(
        F.count_if(F.col("total_views") >= F.lit(min_views)).alias("ads_kept"),
        F.count(F.lit(1)).alias("ads_total"),
        F.floor(F.avg("total_views")).cast("long").alias("mean_views"),
    )


def bin_frame(spark, bins: int, edge) -> DataFrame:
    """``bins`` rows ``(bin, lo, hi)``; ``edge(b)`` is the lower edge of bin ``b``."""
    b = F.col("bin")
    return (spark.range(1, bins + 1)
            .select(F.col("id").cast("int").alias("bin"))
            .select("bin", edge(b).alias("lo"), edge(b + 1).alias("hi")))


def assign_bin(value, bins: int, edge):
    """Bin number of ``value`` for the bins whose lower edges ``edge`` gives.

    Each bin includes its lower edge and excludes its upper edge, except the
    last, which also includes its upper edge.  Values outside get NULL.  The
    first guess from a division is corrected against the very edge expression
    of ``bin_frame``, so rounding cannot move a value that sits exactly on an
    edge into a neighbouring bin.
    """
    first, last = edge(F.lit(1)), edge(F.lit(bins + 1))
    width = (last - first) / F.lit(bins)
    guess = F.least(F.greatest(F.floor((value - first) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (F.when(value < edge(guess), guess - 1)
             .when((value >= edge(guess + 1)) & (guess < bins), guess + 1)
             .otherwise(guess))
    return F.when((value >= first) & (value <= last), fixed)


def histogram(values: DataFrame, column: str, bins: int, edge) -> DataFrame:
    """Counts of ``column`` per bin, one row per bin, empty bins 0."""
    counts = (values.select(assign_bin(F.col(column), bins, edge).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    frame = bin_frame(values.sparkSession, bins, edge)
    # Both sides hold at most ``bins`` rows.
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def ctr_histogram(kept: DataFrame, bins: int = 50) -> DataFrame:
    """Distribution of per-ad CTR (a fraction) in equal bins over [0, 1]."""
    return histogram(kept, "ctr", bins, lambda b: (b - 1).cast("double") / F.lit(float(bins)))


def _by_clicks():
    return [F.col("total_clicks").desc(), F.col("ad_id").asc()]


def ads_by_clicks(stats: DataFrame) -> DataFrame:
    """Every ad with its position by clicks (most first, lower ad_id on ties)."""
    ranked = with_positions(stats, _by_clicks())
    return ranked.select(F.col("position").cast("int"), "ad_id", "total_views", "total_clicks", "ctr")


def top_ads(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-clicked kept ads, ties to the lower ad_id."""
    return top_n(kept, _by_clicks(), n).select("position", "ad_id", "total_views", "total_clicks", "ctr")


def best_ad(kept: DataFrame) -> DataFrame:
    """The kept ad with the highest CTR, ties to the lowest ad_id; no row when none."""
    return (kept.orderBy(F.col("ctr").desc_nulls_last(), F.col("ad_id").asc()).limit(1)
            .select("ad_id", "total_views", "total_clicks", "ctr"))


def ad_dashboard_summary(stats: DataFrame, min_views: int = DEFAULT_MIN_VIEWS) -> DataFrame:
    """The ad page in one row: threshold coverage, totals, pooled CTR and best ad.

    One pass over the per-ad table: the best ad is found with ``max_by`` on a
    (ctr, -ad_id) key instead of a sort.
    """
    keep = F.col("total_views") >= F.lit(min_views)
    row = stats.agg(
        F.count_if(keep).alias("ads_kept"),
        F.count(F.lit(1)).alias("ads_total"),
        F.coalesce(F.sum(F.when(keep, F.col("total_views"))), F.lit(0)).cast("long").alias("total_views"),
        F.coalesce(F.sum(F.when(keep, F.col("total_clicks"))), F.lit(0)).cast("long").alias("total_clicks"),
        F.max_by(F.when(keep, F.struct("ad_id", "ctr")),
                 F.when(keep & F.col("ctr").isNotNull(), F.struct(F.col("ctr"), -F.col("ad_id")))).alias("best"),
    )
    return row.select(
        "ads_kept", "ads_total", "total_views", "total_clicks",
        F.coalesce(click_through_rate("total_clicks", "total_views", percent=True), F.lit(0.0)).alias("avg_ctr"),
        F.col("best.ad_id").alias("best_ad_id"),
        F.col("best.ctr").alias("best_ctr"),
    )


def ads_report_order(stats: DataFrame) -> DataFrame:
    """Per-ad report sorted by clicks descending, then ad_id (a distributed sort)."""
    return stats.orderBy(*_by_clicks())


__all__ = [
    "ad_stats", "keep_min_views", "ad_kpis", "click_split", "ad_filter_coverage",
    "ctr_histogram", "histogram", "ads_by_clicks", "top_ads", "best_ad",
    "ad_dashboard_summary", "ads_report_order", "DEFAULT_MIN_VIEWS",
]
