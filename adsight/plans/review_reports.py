"""Per-review features and review-wide figures read from the reviews feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import explore
from adsight.operators import reviews as rv
from adsight.operators.review_model import feature_table
from adsight.sources.tables import read_table


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reviews")


def clean_price(spark: SparkSession, tables: str) -> DataFrame:
    """Listed prices repaired from free text into numbers."""
    return rv.clean_price(_reviews(spark, tables)).select("review_id", "price", "clean_price")


def coerce_review_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Text-typed product attributes as numbers, votes defaulting to 0."""
    return rv.coerce_numbers(_reviews(spark, tables)).select(
        "review_id", "price_num", "avg_rating_num", "rating_count", "votes")


def has_price_listed(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each review's product has a usable listed price."""
    return _reviews(spark, tables).select("review_id", rv.has_price_listed("price").alias("has_price_listed"))


def median_price(spark: SparkSession, tables: str) -> DataFrame:
    """Exact lower median of usable prices and their count."""
    return rv.median_price(_reviews(spark, tables))


def median_price_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based median of usable prices."""
    return rv.median_price_approx(_reviews(spark, tables))


def price_category(spark: SparkSession, tables: str) -> DataFrame:
    """Price band of each review against the lower median price."""
    return rv.with_price_band(_reviews(spark, tables)).select("review_id", "price_category")


def price_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Price band as four 0/1 columns."""
    banded = rv.with_price_band(_reviews(spark, tables))
    return banded.select("review_id", *[c.alias(n) for n, c in rv.price_one_hot().items()])


def text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Length and word-count features of each review."""
    return rv.text_lengths(_reviews(spark, tables)).select(
        "review_id", "review_length", "title_length", "review_word_count")


def log_features(spark: SparkSession, tables: str) -> DataFrame:
    """Log-scaled votes, price and rating count."""
    return rv.log_features(_reviews(spark, tables)).select(
        "review_id", "log_upvote", "log_price", "log_product_reviews")


def rating_deviation(spark: SparkSession, tables: str) -> DataFrame:
    """Gap between a review's rating and its product's average rating."""
    return rv.rating_deviation(_reviews(spark, tables)).select("review_id", "rating_deviation", "is_extreme_rating")


def simple_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Rule-based sentiment from the star rating."""
    return _reviews(spark, tables).select("review_id", rv.sentiment("rating").alias("sentiment"))


def user_review_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of reviews written by each review's author."""
    return rv.user_review_counts(_reviews(spark, tables).select("review_id", "user_id")).select(
        "review_id", "user_id", "user_review_number")


def top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Five most frequent product departments."""
    return rv.top_categories(_reviews(spark, tables))


def category_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Top-department indicators in long form."""
    reviews = _reviews(spark, tables)
    return rv.category_one_hot_long(reviews, rv.fit_categories(reviews))


def tokenize_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Word tokens of each review text."""
    return rv.tokens(_reviews(spark, tables))


def feature_drop_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many reviews have complete model features."""
    return rv.feature_drop_report(_reviews(spark, tables))


def rating_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest and highest rating in whole stars."""
    return explore.rating_bounds(_reviews(spark, tables))


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews per exact rating."""
    return explore.rating_distribution(_reviews(spark, tables))


def rating_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Ratings in five equal bins from one to five stars."""
    return explore.rating_histogram(_reviews(spark, tables))


def rating_range_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews rated from two to four stars."""
    return explore.filter_rating_range(_reviews(spark, tables), 2, 4).select("review_id", "rating")


def keyword_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews whose text mentions 'great', in any case."""
    return explore.filter_keyword(_reviews(spark, tables), "great").select("review_id", "text")


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty most frequent words over all review texts."""
    return explore.top_words(_reviews(spark, tables), 20)


def head_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first ten reviews by review_id."""
    return explore.head_rows(_reviews(spark, tables), 10, ["review_id", "user_id", "rating", "title", "text"])


def review_features(spark: SparkSession, tables: str) -> DataFrame:
    """The complete feature table on which reviews are clustered."""
    return feature_table(_reviews(spark, tables))


# SQL pieces shared by the statements below.
def _dec(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9.]+') THEN TRY_CAST({c} AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


_KEPT = "regexp_replace(price, '[^0-9.]', '', 'g')"
_ONE_DOT = (f"(CASE WHEN strpos({_KEPT}, '.') > 0 THEN split_part({_KEPT}, '.', 1) || '.' || "
            f"replace(substr({_KEPT}, strpos({_KEPT}, '.') + 1), '.', '') ELSE {_KEPT} END)")

CLEAN_PRICE_SQL = f"""
SELECT review_id, price,
       CASE WHEN {_ONE_DOT} IN ('', '.') THEN NULL ELSE TRY_CAST({_ONE_DOT} AS DOUBLE) END AS clean_price
FROM reviews
"""

COERCE_REVIEW_NUMBERS_SQL = f"""
SELECT review_id, {_dec('price')} AS price_num, {_dec('average_rating')} AS avg_rating_num,
       {_int('rating_number')} AS rating_count, CAST(COALESCE(helpful_vote, 0) AS BIGINT) AS votes
FROM reviews
"""

HAS_PRICE_LISTED_SQL = f"""
SELECT review_id, CAST({_dec('price')} IS NOT NULL AS INTEGER) AS has_price_listed FROM reviews
"""

_PRICES = f"SELECT {_dec('price')} AS p FROM reviews"

MEDIAN_PRICE_SQL = f"""
WITH v AS (SELECT p FROM ({_PRICES}) x WHERE p IS NOT NULL),
     n AS (SELECT COUNT(*) AS n FROM v),
     o AS (SELECT p, ROW_NUMBER() OVER (ORDER BY p) AS pos FROM v)
SELECT (SELECT p FROM o, n WHERE pos = CAST(CEIL(n.n / 2.0) AS BIGINT)) AS median_price,
       CAST((SELECT n FROM n) AS BIGINT) AS n
"""

_MEDIAN = f"(SELECT median_price FROM ({MEDIAN_PRICE_SQL}) m)"

PRICE_CATEGORY_SQL = f"""
SELECT review_id,
       CASE WHEN p IS NULL THEN 'no_price' WHEN p < 0.5 * {_MEDIAN} THEN 'low'
            WHEN p < 1.5 * {_MEDIAN} THEN 'medium' ELSE 'high' END AS price_category
FROM (SELECT review_id, {_dec('price')} AS p FROM reviews) r
"""

PRICE_ONE_HOT_SQL = f"""
SELECT review_id,
       CAST(price_category = 'no_price' AS INTEGER) AS price_cat_no_price,
       CAST(price_category = 'low' AS INTEGER) AS price_cat_low,
       CAST(price_category = 'medium' AS INTEGER) AS price_cat_medium,
       CAST(price_category = 'high' AS INTEGER) AS price_cat_high
FROM ({PRICE_CATEGORY_SQL}) c
"""

TEXT_LENGTHS_SQL = """
SELECT review_id, CAST(length(text) AS INTEGER) AS review_length, CAST(length(title) AS INTEGER) AS title_length,
       CAST(len(regexp_split_to_array(text, '[ \\t\\n\\v\\f\\r]+')) AS INTEGER) AS review_word_count
FROM reviews
"""


def _log1p(x: str) -> str:
    return f"(CASE WHEN {x} > -1 THEN ln(1 + {x}) END)"


LOG_FEATURES_SQL = f"""
SELECT review_id, {_log1p('CAST(COALESCE(helpful_vote, 0) AS DOUBLE)')} AS log_upvote,
       {_log1p(_dec('price'))} AS log_price, {_log1p(_int('rating_number'))} AS log_product_reviews
FROM reviews
"""

RATING_DEVIATION_SQL = f"""
SELECT review_id, abs(rating - {_dec('average_rating')}) AS rating_deviation,
       CASE WHEN abs(rating - {_dec('average_rating')}) >= 2 THEN 1 ELSE 0 END AS is_extreme_rating
FROM reviews
"""

SIMPLE_SENTIMENT_SQL = """
SELECT review_id, CASE WHEN rating >= 4 THEN 1.0 WHEN rating = 3 THEN 0.5 ELSE 0.0 END AS sentiment FROM reviews
"""

USER_REVIEW_COUNTS_SQL = """
SELECT r.review_id, r.user_id, CAST(COALESCE(c.n, 1) AS BIGINT) AS user_review_number
FROM reviews r LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id) c
  ON c.user_id = r.user_id
"""

TOP_CATEGORIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, main_category ASC NULLS LAST) AS INTEGER) AS rank, main_category, n
FROM (SELECT main_category, CAST(COUNT(*) AS BIGINT) AS n FROM reviews GROUP BY main_category) c
ORDER BY n DESC, main_category ASC NULLS LAST
LIMIT 5
"""

_STOPS = ("['a','and','are','but','for','have','i','in','is','it','my','not','of','on','that','the',"
          "'they','this','to','very','was','with']")
_TOKENS = (f"list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]{{2,}}'), "
           f"lambda w: NOT list_contains({_STOPS}, w) AND NOT regexp_full_match(w, '\\p{{Nd}}+'))")

TOKENIZE_REVIEWS_SQL = f"SELECT review_id, {_TOKENS} AS tokens FROM reviews WHERE text IS NOT NULL"

TOP_WORDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, CAST(COUNT(*) AS BIGINT) AS n
  FROM (SELECT unnest({_TOKENS}) AS word FROM reviews WHERE text IS NOT NULL) t
  GROUP BY word ORDER BY n DESC, word LIMIT 20) w
"""

_COMPLETE = (f"text IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND verified_purchase IS NOT NULL "
             f"AND (helpful_vote IS NULL OR helpful_vote >= 0) AND {_dec('price')} IS NOT NULL "
             f"AND {_dec('average_rating')} IS NOT NULL AND {_int('rating_number')} IS NOT NULL")

FEATURE_DROP_REPORT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows_total,
       CAST(COUNT(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS rows_complete,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS rows_dropped,
       CAST(COUNT(*) FILTER (WHERE {_dec('price')} IS NULL) AS BIGINT) AS rows_no_price
FROM reviews
"""

RATING_BOUNDS_SQL = """
SELECT CAST(trunc(MIN(rating)) AS INTEGER) AS min_rating, CAST(trunc(MAX(rating)) AS INTEGER) AS max_rating
FROM reviews
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(COUNT(*) AS BIGINT) AS n FROM reviews WHERE rating IS NOT NULL GROUP BY rating
"""

RATING_HISTOGRAM_SQL = """
WITH bins AS (SELECT CAST(b AS INTEGER) AS bin, CAST(1 + 0.8 * (b - 1) AS DOUBLE) AS lo,
                     CAST(1 + 0.8 * b AS DOUBLE) AS hi FROM range(1, 6) r(b))
SELECT bin, lo, hi, CAST(COUNT(r.rating) AS BIGINT) AS n
FROM bins LEFT JOIN reviews r ON r.rating >= lo AND (r.rating < hi OR (bin = 5 AND r.rating <= 5))
GROUP BY bin, lo, hi
"""

RATING_RANGE_REVIEWS_SQL = "SELECT review_id, rating FROM reviews WHERE rating BETWEEN 2 AND 4"

KEYWORD_REVIEWS_SQL = "SELECT review_id, text FROM reviews WHERE text IS NOT NULL AND contains(lower(text), 'great')"

HEAD_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY review_id) AS INTEGER) AS position, review_id, user_id, rating, title, text
FROM reviews ORDER BY review_id LIMIT 10
"""

CATEGORY_ONE_HOT_SQL = f"""
WITH top AS (SELECT rank, main_category AS value FROM ({TOP_CATEGORIES_SQL}) t WHERE main_category IS NOT NULL),
     named AS (SELECT rank, value,
                      'cat_' || left(replace(replace(replace(replace(value, ' ', '_'), '&', 'and'), '.', '_'), '`', '_'), 20)
                        AS base FROM top),
     numbered AS (SELECT rank, value, base, ROW_NUMBER() OVER (PARTITION BY base ORDER BY rank) AS k FROM named)
SELECT r.review_id, CAST(n.rank AS INTEGER) AS category_rank,
       CASE WHEN n.k = 1 THEN n.base ELSE n.base || '_' || CAST(n.k AS VARCHAR) END AS column_name,
       CASE WHEN r.main_category = n.value THEN 1 ELSE 0 END AS flag
FROM reviews r CROSS JOIN numbered n
"""

# Each feature by the rule of the report of its own, over the complete reviews; row numbers tell repeats apart.
REVIEW_FEATURES_SQL = f"""
WITH top AS (SELECT list(main_category ORDER BY rank) AS kept FROM ({TOP_CATEGORIES_SQL}) t WHERE main_category IS NOT NULL),
     authors AS (SELECT user_id, COUNT(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT review_id, CAST(length(text) AS INTEGER) AS review_length,
       CAST(len(regexp_split_to_array(text, '[ \\t\\n\\v\\f\\r]+')) AS INTEGER) AS review_word_count,
       CAST(length(title) AS INTEGER) AS title_length, CAST(verified_purchase AS INTEGER) AS verified_purchase_int,
       ln(1 + CAST(COALESCE(helpful_vote, 0) AS DOUBLE)) AS log_upvote, ln(1 + {_int('rating_number')}) AS log_product_reviews,
       ln(1 + {_dec('price')}) AS log_price, abs(rating - {_dec('average_rating')}) AS rating_deviation,
       CAST(COALESCE(a.n, 1) AS BIGINT) AS user_review_number,
       CAST(abs(rating - {_dec('average_rating')}) >= 2 AS INTEGER) AS is_extreme_rating,
       1 AS has_price_listed, 0 AS price_cat_no_price, CAST({_dec('price')} < 0.5 * m AS INTEGER) AS price_cat_low,
       CAST({_dec('price')} >= 0.5 * m AND {_dec('price')} < 1.5 * m AS INTEGER) AS price_cat_medium,
       CAST({_dec('price')} >= 1.5 * m AS INTEGER) AS price_cat_high,
       list_transform(COALESCE(kept, []), lambda c: CAST(COALESCE(c = main_category, false) AS INTEGER)) AS category_flags
FROM reviews r LEFT JOIN authors a USING (user_id), top, (SELECT median_price AS m FROM ({MEDIAN_PRICE_SQL}) p) x
WHERE {_COMPLETE} AND NOT isnan(rating)
"""
