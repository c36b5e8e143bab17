"""Review exploration: rating figures, filters, matches and word counts.

Filters are plain predicates that Catalyst can push into the scan; previews
take the first rows by an explicit key (never by input order), and word
counts explode tokens into a partially aggregated count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.text import contains_keyword, tokenize
from adsight.operators.ads import histogram
from adsight.operators.ordering import top_n


def rating_bounds(reviews: DataFrame) -> DataFrame:
    """Smallest and largest rating truncated to whole stars; NULL with no ratings.

    A frame without a rating column gives the full star range, 1 to 5.
    """
    if "rating" not in reviews.columns:
        return reviews.sparkSession.range(1).select(F.lit(1).alias("min_rating"), F.lit(5).alias("max_rating"))
    return reviews.agg(F.min("rating").cast("int").alias("min_rating"),
                       F.max("rating").cast("int").alias("max_rating"))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per distinct non-NULL rating."""
    return (reviews.where(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n")))


def _star_edge(b):
    # Lower edge of star bin b: 1 + 0.8 (b - 1), computed exactly and then rounded once.
    return (F.lit(Decimal("1")) + F.lit(Decimal("0.8")) * (b - 1)).cast("double")


def rating_histogram(reviews: DataFrame, bins: int = 5) -> DataFrame:
    """Ratings in equal bins from one to five stars (the last bin includes 5)."""
    return histogram(reviews.where(F.col("rating").isNotNull()), "rating", bins, _star_edge)


def cluster_rating_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per cluster and distinct non-NULL rating."""
    return (labelled.where(F.col("rating").isNotNull())
            .groupBy("cluster", "rating").agg(F.count(F.lit(1)).alias("n")))


def filter_cluster(labelled: DataFrame, cluster: int | None = None) -> DataFrame:
    """Rows of one cluster, or all rows when ``cluster`` is None."""
    return labelled if cluster is None else labelled.where(F.col("cluster") == F.lit(cluster))


def rating_in_range(low: float, high: float):
    """Inclusive rating range; NULL ratings fail."""
    return F.col("rating").between(F.lit(low), F.lit(high))


def filter_rating_range(reviews: DataFrame, low: float, high: float) -> DataFrame:
    """Rows whose rating lies in ``[low, high]``; a frame without ratings is kept whole."""
    if "rating" not in reviews.columns:
        return reviews
    return reviews.where(rating_in_range(low, high))


def filter_keyword(reviews: DataFrame, keyword: str) -> DataFrame:
    """Rows whose text contains ``keyword``, ignoring case; NULL text never matches."""
    return reviews.where(contains_keyword("text", keyword))


def explorer_predicate(cluster: int | None, low: float, high: float, keyword: str):
    """Cluster (unless None) AND inclusive rating range AND case-insensitive keyword."""
    pred = rating_in_range(low, high) & contains_keyword("text", keyword)
    if cluster is not None:
        pred = pred & (F.col("cluster") == F.lit(cluster))
    return pred


def count_matches(labelled: DataFrame, cluster: int, low: float, high: float, keyword: str) -> DataFrame:
    """Rows passing all explorer filters, and rows of the cluster, before any limit."""
    return labelled.agg(
        F.count_if(explorer_predicate(cluster, low, high, keyword)).alias("matches"),
        F.count_if(F.col("cluster") == F.lit(cluster)).alias("cluster_rows"))


def review_explorer(labelled: DataFrame, cluster: int, low: float, high: float, keyword: str,
                    n: int = 25) -> DataFrame:
    """The first ``n`` matching rows by review_id, each carrying the total match count."""
    matching = labelled.where(explorer_predicate(cluster, low, high, keyword))
    total = matching.agg(F.count(F.lit(1))).scalar()
    first = matching.orderBy(F.col("review_id").asc()).limit(n)
    return first.select("review_id", "user_id", "rating", "cluster", "text", total.alias("matches"))


def explorer_matches(labelled: DataFrame, cluster: int | None, low: float, high: float, keyword: str) -> DataFrame:
    """All rows passing the explorer filters."""
    return labelled.where(explorer_predicate(cluster, low, high, keyword))


def top_words(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, counting every occurrence; ties by word."""
    words = (reviews.where(F.col("text").isNotNull()).select(F.explode(tokenize("text")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return top_n(words, [F.col("n").desc(), F.col("word").asc()], n, "rank").select("rank", "word", "n")


def head_rows(reviews: DataFrame, n: int, columns: list[str], key: str = "review_id") -> DataFrame:
    """The first ``n`` rows by ``key`` with their position."""
    return top_n(reviews.select(*columns), [F.col(key).asc()], n).select("position", *columns)
