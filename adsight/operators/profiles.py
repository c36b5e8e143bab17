"""Profiles, persona names and examples of labelled review clusters.

All per-cluster figures come from one grouped aggregate (partial + final),
and the tables that follow it hold one row per cluster, so the whole-table
windows used for ordering run over a bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.numbers import strict_decimal
from adsight.functions.text import char_length

# Persona names, tested in this order on the unrounded cluster means.
ENTHUSIASTIC = "Enthusiastic Detailed Reviewers"
CRITICAL = "Critical Detailed Reviewers"
HELPFUL = "Helpful/Influential Reviewers"
QUICK_VERIFIED = "Quick Verified Buyers"
MINIMAL = "Minimal Reviewers"
BALANCED = "Balanced Reviewers"


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Size, mean rating, votes (NULL as 0), text length, verified share, price and rating spread."""
    return (labelled.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("avg_upvote"),
                 F.avg(char_length("text")).alias("avg_review_length"),
                 F.avg(F.col("verified_purchase").cast("int")).alias("verified_ratio"),
                 F.avg(strict_decimal("price")).alias("avg_price"),
                 F.stddev_samp("rating").alias("std_rating")))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per cluster."""
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cluster_profiles_basic(labelled: DataFrame) -> DataFrame:
    """Rows with an author, and mean rating, per cluster."""
    return labelled.groupBy("cluster").agg(F.count("user_id").alias("size"), F.avg("rating").alias("avg_rating"))


def cluster_traits(labelled: DataFrame) -> DataFrame:
    """The four means persona names are decided on."""
    return (labelled.groupBy("cluster")
            .agg(F.avg("rating").alias("avg_rating"),
                 F.avg(char_length("text")).alias("avg_length"),
                 F.avg(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("avg_upvote"),
                 F.avg(F.col("verified_purchase").cast("int")).alias("verified_pct")))


def traits_from_profiles(profile: DataFrame) -> DataFrame:
    """The persona traits read off a profile table (one row per cluster), without another pass."""
    return profile.select("cluster", "avg_rating", F.col("avg_review_length").alias("avg_length"), "avg_upvote",
                          F.col("verified_ratio").alias("verified_pct"))


def persona_name(avg_rating="avg_rating", avg_length="avg_length", avg_upvote="avg_upvote",
                 verified_pct="verified_pct"):
    """First matching persona rule; a comparison with a NULL mean fails."""
    r, ln, u, v = (F.col(c) for c in (avg_rating, avg_length, avg_upvote, verified_pct))
    return (F.when((r >= 4.5) & (ln > 100), F.lit(ENTHUSIASTIC))
            .when((r <= 2.5) & (ln > 100), F.lit(CRITICAL))
            .when(u > 10, F.lit(HELPFUL))
            .when((v > 0.8) & (ln < 50), F.lit(QUICK_VERIFIED))
            .when(ln < 30, F.lit(MINIMAL))
            .otherwise(F.lit(BALANCED)))


def name_personas(traits: DataFrame) -> DataFrame:
    """Add ``cluster_name`` to a traits table."""
    return traits.withColumn("cluster_name", persona_name())


def persona_report(traits: DataFrame) -> DataFrame:
    """Persona plus rounded means: rating and votes to 2 places, length to 1, verified in percent."""
    named = name_personas(traits)
    return named.select(
        "cluster", "cluster_name",
        F.round("avg_rating", 2).alias("avg_rating"),
        F.round("avg_length", 1).alias("avg_length"),
        F.round("avg_upvote", 2).alias("avg_upvote"),
        (F.col("verified_pct") * 100).alias("verified_pct"))


def reviewer_personas(labelled: DataFrame, personas: DataFrame) -> DataFrame:
    """Each author's most frequent cluster (the lower one on a tie), its share of their reviews and its persona.

    ``personas`` has ``cluster`` and ``cluster_name``, one row per cluster.
    Reviews without an author are left out.
    """
    counts = labelled.where(F.col("user_id").isNotNull()).groupBy("user_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("user_id").agg(
        F.sum("n").alias("reviews"), F.max(F.struct("n", (-F.col("cluster")).alias("lower"))).alias("top"))
    return (top.select("user_id", "reviews", (-F.col("top.lower")).alias("cluster"),
                       (F.col("top.n") / F.col("reviews")).alias("cluster_share"))
            .join(personas.select("cluster", "cluster_name"), "cluster", "left")
            .select("user_id", "reviews", "cluster", "cluster_share", "cluster_name"))


def order_clusters(sizes: DataFrame, by: str = "size") -> DataFrame:
    """Clusters by size descending (ties to the lower cluster), or by label."""
    if by == "size":
        order = [F.col("size").desc(), F.col("cluster").asc()]
    else:
        order = [F.col("cluster").asc()]
    return sizes.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("position", "cluster", "size")


def distinct_clusters(labelled: DataFrame) -> DataFrame:
    """Distinct non-NULL labels with their ascending position."""
    labels = labelled.where(F.col("cluster").isNotNull()).select("cluster").distinct()
    return labels.select(F.row_number().over(Window.orderBy("cluster")).cast("int").alias("position"), "cluster")


def cluster_samples(labelled: DataFrame, n: int = 3, key: str = "review_id",
                    columns: tuple[str, ...] = ("rating", "text", "helpful_vote", "verified_purchase")) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` in each cluster.

    Filtering on ``row_number`` lets Spark plan a group limit on both sides
    of the shuffle, so each map task forwards at most ``n`` rows per cluster.
    """
    w = Window.partitionBy("cluster").orderBy(F.col(key).asc())
    ranked = labelled.withColumn("sample", F.row_number().over(w))
    return ranked.where(F.col("sample") <= n).select(
        "cluster", F.col("sample").cast("int"), key, *columns)
