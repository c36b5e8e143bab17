"""Per-segment reports of labelled users.

A segment table holds at most a handful of rows (one per K-means label), so
the whole-table windows used for shares, min-max scaling and ranks run over a
bounded input; the per-user work before them is a join on uuid and one
grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.ordering import with_positions
from adsight.sources.tables import require_columns

SEGMENT_METRICS = ["avg_ads_seen", "avg_clicks", "avg_ctr", "num_users"]


def label_users(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Attach each user's segment label; users without a label drop out."""
    require_columns(features, ["uuid"], "user features")
    require_columns(segments, ["uuid", "prediction"], "segments")
    return features.join(segments.select("uuid", "prediction"), "uuid")


def segment_summary(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Users, mean ads seen, mean clicks and mean CTR (a mean of ratios) per segment."""
    labelled = label_users(features, segments)
    return (labelled.groupBy("prediction")
            .agg(F.count("uuid").alias("num_users"),
                 F.avg("total_ads_seen").alias("avg_ads_seen"),
                 F.avg("total_clicks").alias("avg_clicks"),
                 F.avg("click_through_rate").alias("avg_ctr"))
            .orderBy("prediction"))


def segment_ads(displays: DataFrame, impressions: DataFrame, segments: DataFrame, min_views: int = 10) -> DataFrame:
    """Views, clicks and CTR of every ad in every segment, best CTR first; ads below ``min_views`` drop out.

    Impressions without a click flag are no views.  Positions come from one
    range-partitioned ordering, so a segment with very many ads is not sorted
    in a single task.
    """
    shown = label_users(displays.select("uuid", "display_id"), segments).select("display_id", "prediction")
    ads = (shown.join(impressions.where("clicked is not null"), "display_id").groupBy("prediction", "ad_id")
           .agg(F.count(F.lit(1)).alias("total_views"), F.sum(F.col("clicked").cast("long")).alias("total_clicks"))
           .where(F.col("total_views") >= min_views)
           .withColumn("ctr", F.col("total_clicks") / F.col("total_views")))
    placed = with_positions(ads, [F.col("prediction").asc(), F.col("ctr").desc(), F.col("ad_id").asc()])
    first = placed.groupBy("prediction").agg(F.min("position").alias("first"))
    return placed.join(first, "prediction").select(
        "prediction", (F.col("position") - F.col("first") + 1).cast("int").alias("position"), "ad_id",
        "total_views", "total_clicks", "ctr")


def segment_kpis(summary: DataFrame) -> DataFrame:
    """Total users, number of segments and the pooled CTR over all labelled users."""
    return summary.agg(
        F.sum("num_users").cast("long").alias("total_users"),
        F.count_distinct("prediction").alias("num_segments"),
        F.try_divide(F.sum(F.col("avg_clicks") * F.col("num_users")),
                     F.sum(F.col("avg_ads_seen") * F.col("num_users"))).alias("global_ctr"),
    )


def _everything():
    return Window.partitionBy()


def min_max_scaled(col: str):
    """``(x - min) / (max - min)`` over the (bounded) segment table; NULL when flat."""
    lo = F.min(col).over(_everything())
    hi = F.max(col).over(_everything())
    return F.when(hi != lo, (F.col(col) - lo) / (hi - lo))


def normalize_segments(summary: DataFrame, columns: list[str] = SEGMENT_METRICS) -> DataFrame:
    """Min-max scaled segment metrics, for comparing segments side by side."""
    return summary.select("prediction", *[min_max_scaled(c).alias(f"{c}_scaled") for c in columns])


def segment_share(segments: DataFrame) -> DataFrame:
    """Users per segment and their share of all labelled users."""
    counts = segments.groupBy("prediction").agg(F.count(F.lit(1)).alias("num_users"))
    return counts.withColumn("share", F.col("num_users") / F.sum("num_users").over(_everything()))


def _ranked(summary: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("avg_ctr").desc_nulls_last(), F.col("prediction").asc())
    return (summary.withColumn("rank", F.row_number().over(order).cast("int"))
            .withColumn("_segments", F.count(F.lit(1)).over(_everything()))
            .withColumn("is_best", F.col("rank") == 1)
            .withColumn("is_worst", F.col("rank") == F.col("_segments"))
            .drop("_segments"))


def rank_segments(summary: DataFrame) -> DataFrame:
    """Rank by mean CTR (ties to the lower label) and flag the best and worst."""
    return _ranked(summary).select("prediction", "avg_ctr", "rank", "is_best", "is_worst")


def segment_metrics_long(summary: DataFrame) -> DataFrame:
    """Mean ads seen and mean clicks per segment in long form."""
    return summary.unpivot("prediction", ["avg_ads_seen", "avg_clicks"], "metric", "value")


def segment_overview(summary: DataFrame) -> DataFrame:
    """Size, share, rank, best/worst flags and scaled CTR and size per segment."""
    ranked = _ranked(summary)
    return ranked.select(
        "prediction", "num_users",
        (F.col("num_users") / F.sum("num_users").over(_everything())).alias("share"),
        "avg_ctr", "rank", "is_best", "is_worst",
        min_max_scaled("avg_ctr").alias("ctr_scaled"),
        min_max_scaled("num_users").alias("users_scaled"),
    )


def final_user_report(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Per-user features with the user's segment label (inner join on uuid)."""
    return label_users(features, segments).select(
        "uuid", "total_ads_seen", "total_clicks", "click_through_rate", "prediction")


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users per combination of segments in two runs, with their mean CTR in each.

    Both runs are ``(uuid, prediction, click_through_rate)``, one row per user.  A
    user absent from a run has no segment and no rate there, so new and lost users
    form rows of their own.
    """
    side = lambda run, when: run.select("uuid", F.col("prediction").alias(f"segment_{when}"), F.col("click_through_rate").alias(f"ctr_{when}"))
    return (side(before, "before").join(side(after, "after"), "uuid", "full")
            .groupBy("segment_before", "segment_after")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("ctr_before").alias("avg_ctr_before"), F.avg("ctr_after").alias("avg_ctr_after")))


def table_differences(meant: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every user whose rows in a loaded segment table are not what was meant, and why.

    ``meant`` and ``loaded`` hold ``(uuid, prediction)``; ``meant`` has one row per
    user, ``loaded`` is whatever the serving table holds.  ``problem`` is the first
    that applies: ``missing`` from the table, ``extra`` in it, ``repeated`` there or
    ``different``.  Equal contents give no row.  One aggregate over both sides, so
    a user repeated very often is counted where the rows lie.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    label = F.lit(None).cast("int")
    sides = meant.select("uuid", F.col("prediction").alias("expected"), one.alias("meant"), label.alias("found"), none.alias("loaded")).unionAll(
        loaded.select("uuid", label, none, F.col("prediction"), one))
    users = sides.groupBy("uuid").agg(F.max("expected").alias("expected"), F.sum("meant").alias("meant"), F.max("found").alias("found"),
                                      F.sum("loaded").alias("loaded_rows"))
    problem = (F.when(F.col("loaded_rows") == 0, "missing").when(F.col("meant") == 0, "extra").when(F.col("loaded_rows") > 1, "repeated")
               .when(~F.col("found").eqNullSafe(F.col("expected")), "different"))
    return users.withColumn("problem", problem).where(F.col("problem").isNotNull()).select("uuid", "problem", "expected", "loaded_rows")
