"""Review features: numeric coercion, price bands, text and vote features,
per-user review counts and department indicators.

Data-dependent constants (the lower median price and the top departments)
are computed once, distributed, and enter the per-row expressions as scalar
values; nothing row-level is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.numbers import repair_price_text, strict_decimal, strict_int
from adsight.functions.text import char_length, tokenize, word_count
from adsight.operators.ordering import kth_smallest

PRICE_BANDS = ("no_price", "low", "medium", "high")
TOP_CATEGORIES = 5
APPROX_MEDIAN_ACCURACY = 10000


def coerce_numbers(reviews: DataFrame) -> DataFrame:
    """Text-typed product attributes as numbers, malformed values NULL; votes default 0."""
    return reviews.withColumns({
        "price_num": strict_decimal("price"),
        "avg_rating_num": strict_decimal("average_rating"),
        "rating_count": strict_int("rating_number"),
        "votes": F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("long"),
    })


def has_price_listed(price: Column | str = "price") -> Column:
    """1 when the listed price is a plain decimal, else 0."""
    return strict_decimal(price).isNotNull().cast("int")


def clean_price(reviews: DataFrame) -> DataFrame:
    """Free-text prices repaired into numbers (lossy; see ``repair_price_text``)."""
    return reviews.withColumn("clean_price", repair_price_text("price"))


def median_price(reviews: DataFrame, price: Column | None = None) -> DataFrame:
    """Exact lower median of the usable prices, and how many there are.

    The value at position ceil(n / 2) in ascending order: an element of the
    data, never an interpolation; NULL with no prices.
    """
    p = strict_decimal("price") if price is None else price
    values = reviews.select(p.alias("median_price"))
    return kth_smallest(values, "median_price", lambda n: F.ceil(n / F.lit(2)))


def median_price_approx(reviews: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Median price from a quantile sketch: rank error at most n / accuracy."""
    return reviews.agg(F.percentile_approx(strict_decimal("price"), 0.5, accuracy).alias("median_price"))


def price_band(price: Column, median: Column) -> Column:
    """'no_price', 'low' (< half the median), 'medium' (< 1.5 x median) or 'high'."""
    return (F.when(price.isNull(), F.lit("no_price"))
            .when(price < F.lit(0.5) * median, F.lit("low"))
            .when(price < F.lit(1.5) * median, F.lit("medium"))
            .otherwise(F.lit("high")))


def with_price_band(reviews: DataFrame, median: Column | None = None) -> DataFrame:
    """Add ``price_category`` against the lower median of the same rows (or a given one)."""
    if median is None:
        median = median_price(reviews).select("median_price").scalar()
    return reviews.withColumn("price_category", price_band(strict_decimal("price"), median))


def price_one_hot(band: Column | str = "price_category") -> dict[str, Column]:
    """Four 0/1 columns, one per price band; none is dropped."""
    b = F.col(band) if isinstance(band, str) else band
    return {f"price_cat_{name}": (b == F.lit(name)).cast("int") for name in PRICE_BANDS}


def text_lengths(reviews: DataFrame) -> DataFrame:
    """Code points of text and title, and the white-space word count of text."""
    return reviews.withColumns({
        "review_length": char_length("text"),
        "title_length": char_length("title"),
        "review_word_count": word_count("text"),
    })


def log_features(reviews: DataFrame) -> DataFrame:
    """ln(1 + x) of votes (NULL as 0), usable price and usable rating count."""
    return reviews.withColumns({
        "log_upvote": F.log1p(F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("double")),
        "log_price": F.log1p(strict_decimal("price")),
        "log_product_reviews": F.log1p(strict_int("rating_number").cast("double")),
    })


def rating_deviation(reviews: DataFrame) -> DataFrame:
    """|rating - product average| and a flag for a gap of two stars or more."""
    dev = F.abs(F.col("rating") - strict_decimal("average_rating"))
    return reviews.withColumns({
        "rating_deviation": dev,
        "is_extreme_rating": F.when(dev >= 2, 1).otherwise(0),
    })


def sentiment(rating: Column | str = "rating") -> Column:
    """1.0 for four stars or more, 0.5 for exactly three, else 0.0 (NULL included)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4, 1.0).when(r == 3, 0.5).otherwise(0.0)


# Reviews that make an author prolific.
PROLIFIC = 100_000
# Partitions that reviews are spread over whose author needs no lookup.
SPREAD = 64


def user_review_counts(reviews: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add ``user_review_number``: the author's number of rows, 1 for a NULL author.

    Rows are counted in ``among``, by default in ``reviews`` itself.

    A grouped count joined back on the author.  Only the few prolific authors are
    looked up in a broadcast table.  Their reviews, and those without an author, have
    no match in the join, and a salt of their own spreads them over its partitions.
    """
    counts = ((reviews if among is None else among).where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("_user_rows")))
    prolific = counts.where(F.col("_user_rows") > PROLIFIC).withColumnRenamed("_user_rows", "_many_rows")
    salt = F.when(F.col("user_id").isNull() | F.col("_many_rows").isNotNull(), 1 + F.monotonically_increasing_id() % SPREAD).otherwise(0)
    return (reviews.join(F.broadcast(prolific), "user_id", "left").withColumn("_salt", salt.cast("int"))
            .join(counts.withColumn("_salt", F.lit(0)), ["user_id", "_salt"], "left")
            .withColumn("user_review_number", F.coalesce(F.col("_many_rows"), F.col("_user_rows"), F.lit(1)).cast("long"))
            .drop("_user_rows", "_many_rows", "_salt"))


def top_categories(reviews: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` most frequent departments, NULL competing as a value of its own.

    Ties go to the smaller value in code-point order, NULL after every string.
    """
    counts = reviews.groupBy("main_category").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("main_category").asc_nulls_last()]
    head = counts.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "main_category", "n")


def category_column_names(values: list[str]) -> list[str]:
    """Column names of department indicators.

    'cat_' + the first 20 characters after ' ' -> '_', '&' -> 'and' and '.' or
    '`' -> '_'.  When two values give the same name the later one gets '_2',
    a third '_3'.
    """
    names: list[str] = []
    seen: dict[str, int] = {}
    for v in values:
        base = "cat_" + v.replace(" ", "_").replace("&", "and").replace(".", "_").replace("`", "_")[:20]
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return names


def fit_categories(reviews: DataFrame, n: int = TOP_CATEGORIES) -> list[tuple[int, str, str]]:
    """``(rank, value, column_name)`` of the non-NULL top departments (at most ``n``)."""
    top = [(r["rank"], r["main_category"]) for r in top_categories(reviews, n).collect()]
    kept = [(rank, v) for rank, v in top if v is not None]
    names = category_column_names([v for _, v in kept])
    return [(rank, v, name) for (rank, v), name in zip(kept, names)]


def category_flags(categories: list[tuple[int, str, str]]) -> dict[str, Column]:
    """One 0/1 column per kept department (NULL department gives 0)."""
    mc = F.col("main_category")
    return {name: F.when(mc == F.lit(v), 1).otherwise(0) for _, v, name in categories}


def category_one_hot_long(reviews: DataFrame, categories: list[tuple[int, str, str]]) -> DataFrame:
    """Department indicators in long form: one row per review and kept department."""
    options = F.array(*[F.struct(F.lit(rank).cast("int").alias("category_rank"),
                                 F.lit(v).alias("value"), F.lit(name).alias("column_name"))
                        for rank, v, name in categories]) if categories else \
        F.array().cast("array<struct<category_rank:int,value:string,column_name:string>>")
    exploded = reviews.select("review_id", "main_category", F.explode(options).alias("c"))
    return exploded.select(
        "review_id", F.col("c.category_rank").alias("category_rank"), F.col("c.column_name").alias("column_name"),
        F.when(F.col("main_category") == F.col("c.value"), 1).otherwise(0).alias("flag"))


def tokens(reviews: DataFrame) -> DataFrame:
    """Word tokens of every non-NULL text."""
    return reviews.where(F.col("text").isNotNull()).select("review_id", tokenize("text").alias("tokens"))


def complete_rows(reviews: DataFrame | None = None) -> Column:
    """Predicate of rows whose model features are all present."""
    return (F.col("text").isNotNull() & F.col("title").isNotNull() & F.col("rating").isNotNull()
            & F.col("verified_purchase").isNotNull()
            & (F.col("helpful_vote").isNull() | (F.col("helpful_vote") >= 0))
            & strict_decimal("price").isNotNull() & strict_decimal("average_rating").isNotNull()
            & strict_int("rating_number").isNotNull())


def feature_drop_report(reviews: DataFrame) -> DataFrame:
    """Rows in total, complete, dropped, and lacking a usable price."""
    return (reviews.agg(F.count(F.lit(1)).alias("rows_total"),
                        F.count_if(complete_rows()).alias("rows_complete"),
                        F.count_if(strict_decimal("price").isNull()).alias("rows_no_price"))
            .select("rows_total", "rows_complete",
                    (F.col("rows_total") - F.col("rows_complete")).alias("rows_dropped"), "rows_no_price"))
