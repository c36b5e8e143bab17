import pytest
from pyspark.sql import functions as F

from adsight.functions.numbers import repair_price_text, strict_decimal, strict_int
from adsight.functions.text import tokenize, word_count
from adsight.operators import reviews as rv
from adsight.plans import review_reports as q
from support import check_against_sql, rows_of

CASES = [
    (q.clean_price, q.CLEAN_PRICE_SQL),
    (q.coerce_review_numbers, q.COERCE_REVIEW_NUMBERS_SQL),
    (q.has_price_listed, q.HAS_PRICE_LISTED_SQL),
    (q.median_price, q.MEDIAN_PRICE_SQL),
    (q.price_category, q.PRICE_CATEGORY_SQL),
    (q.price_one_hot, q.PRICE_ONE_HOT_SQL),
    (q.text_lengths, q.TEXT_LENGTHS_SQL),
    (q.log_features, q.LOG_FEATURES_SQL),
    (q.rating_deviation, q.RATING_DEVIATION_SQL),
    (q.simple_sentiment, q.SIMPLE_SENTIMENT_SQL),
    (q.user_review_counts, q.USER_REVIEW_COUNTS_SQL),
    (q.top_categories, q.TOP_CATEGORIES_SQL),
    (q.category_one_hot, q.CATEGORY_ONE_HOT_SQL),
    (q.tokenize_reviews, q.TOKENIZE_REVIEWS_SQL),
    (q.top_words, q.TOP_WORDS_SQL),
    (q.feature_drop_report, q.FEATURE_DROP_REPORT_SQL),
    (q.rating_bounds, q.RATING_BOUNDS_SQL),
    (q.rating_distribution, q.RATING_DISTRIBUTION_SQL),
    (q.rating_histogram, q.RATING_HISTOGRAM_SQL),
    (q.rating_range_reviews, q.RATING_RANGE_REVIEWS_SQL),
    (q.keyword_reviews, q.KEYWORD_REVIEWS_SQL),
    (q.head_rows, q.HEAD_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_reports_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    check_against_sql(query(spark, path), path, sql)


def test_median_approx_within_rank_bound(spark, sf01):
    import math
    exact = q.median_price(spark, sf01).collect()[0]
    approx = q.median_price_approx(spark, sf01).collect()[0]["median_price"]
    prices = sorted(r[0] for r in spark.read.parquet(f"{sf01}/reviews.parquet")
                    .select(strict_decimal("price")).where("1=1").collect() if r[0] is not None)
    n = len(prices)
    assert exact["n"] == n
    assert exact["median_price"] == prices[math.ceil(n / 2) - 1]
    positions = [i + 1 for i, p in enumerate(prices) if p == approx]
    assert positions and min(abs(p - math.ceil(n / 2)) for p in positions) <= math.ceil(n / 10000)


def test_price_text_cases(spark):
    # Made-up listed prices covering the repair rules.
    cases = [("$12.50", 12.5), ("1,299.00", 1299.0), ("from $5.00", 5.0), ("$10.00 - $20.00", 10.002),
             ("1.2.3", 1.23), ("n/a", None), (" 9.99", 9.99), ("", None), (".", None), ("..", None),
             ("-5", 5.0), ("1,50", 150.0), ("Rs. 500", 0.5), ("5.", 5.0), (None, None), ("٣", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "price string")
    got = [r[0] for r in df.select(repair_price_text("price")).collect()]
    assert got == [e for _, e in cases]


def test_strict_numbers(spark):
    df = spark.createDataFrame([("1.2.3",), ("$5",), ("5.50",), ("12.0",), ("5.",), ("5\n",), (" 9.99",),
                                ("2147483648",), ("1,204",), ("12",)], "s string")
    got = [(r[0], r[1]) for r in df.select(strict_decimal("s"), strict_int("s")).collect()]
    assert got == [(None, None), (None, None), (5.5, None), (12.0, None), (5.0, None), (None, None),
                   (None, None), (2147483648.0, None), (None, None), (12.0, 12)]


def test_word_count_and_tokens(spark):
    df = spark.createDataFrame([("a b",), ("",), (" a b ",), (None,), ("The Café, café & a_b 42 x is NOT 4k",)],
                               "text string")
    got = [r[0] for r in df.select(word_count("text")).collect()]
    assert got == [2, 1, 4, None, 10]
    toks = df.select(tokenize("text")).collect()[4][0]
    assert toks == ["café", "café", "a_b", "4k"]


def test_price_bands_against_median(spark):
    df = spark.createDataFrame([("9.99",), ("10",), ("29.99",), ("30",), (None,)], "price string")
    got = [r[0] for r in rv.with_price_band(df, F.lit(20.0)).select("price_category").collect()]
    assert got == ["low", "medium", "medium", "high", "no_price"]


def test_median_of_even_count_is_lower(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), (None,), ("x",)], "price string")
    assert rows_of(rv.median_price(df)) == [(2.0, 4)]
    empty = spark.createDataFrame([(None,)], "price string")
    assert rows_of(rv.median_price(empty)) == [(None, 0)]
    assert rows_of(rv.with_price_band(empty).select("price_category")) == [("no_price",)]


def test_category_names_with_collisions():
    names = rv.category_column_names(["Tools & Home Improvement", "Tools & Home Improvement Extra",
                                      "A.B`C", "Tools & Home Improvement Other"])
    assert names == ["cat_Tools_and_Home_Impro", "cat_Tools_and_Home_Impro_2", "cat_A_B_C",
                     "cat_Tools_and_Home_Impro_3"]


def test_user_counts_null_author(spark):
    df = spark.createDataFrame([(1, "u"), (2, "u"), (3, None), (4, None), (5, "U")], "review_id long, user_id string")
    got = sorted(rows_of(rv.user_review_counts(df).select("review_id", "user_review_number")))
    assert got == [(1, 2), (2, 2), (3, 1), (4, 1), (5, 1)]


def test_coercion_deviation_and_sentiment_hand_cases(spark):
    rows = [(1, "1.2.3", "4.0", "12.0", None, 2.0), (2, "$5", "3.9", "12", 3, 2.0), (3, "5.50", "4,3", "1.2K", -1, 3.0),
            (4, None, None, None, None, None), (5, "5.", "2147483648", "2147483648", 7, 3.5)]
    df = spark.createDataFrame(rows, "review_id long, price string, average_rating string, rating_number string, "
                                     "helpful_vote long, rating double")
    got = {r.review_id: r for r in rv.rating_deviation(rv.coerce_numbers(df)).collect()}
    assert (got[1].price_num, got[1].avg_rating_num, got[1].rating_count, got[1].votes) == (None, 4.0, None, 0)
    assert (got[2].price_num, got[2].rating_count, got[2].votes) == (None, 12, 3)
    assert (got[3].price_num, got[3].avg_rating_num, got[3].rating_count, got[3].votes) == (5.5, None, None, -1)
    assert (got[5].price_num, got[5].rating_count) == (5.0, None)
    assert (got[1].rating_deviation, got[1].is_extreme_rating) == (2.0, 1)
    assert got[2].is_extreme_rating == 0 and abs(got[2].rating_deviation - 1.9) < 1e-12
    assert (got[3].rating_deviation, got[3].is_extreme_rating) == (None, 0)
    sentiments = dict(rows_of(df.select("review_id", rv.sentiment("rating"))))
    assert sentiments == {1: 0.0, 2: 0.0, 3: 0.5, 4: 0.0, 5: 0.0}


def test_counts_of_prolific_authors_are_joined_without_copies_of_the_others(spark, monkeypatch):
    monkeypatch.setattr(rv, "PROLIFIC", 3, raising=False)
    authors = ["a"] * 7 + ["b"] * 3 + ["c"] + [None] * 5
    counted = rv.user_review_counts(spark.createDataFrame(list(enumerate(authors)), "review_id long, user_id string"))
    got = {r.review_id: r.user_review_number for r in counted.collect()}
    assert got == {i: authors.count(a) if a else 1 for i, a in enumerate(authors)}
    assert "Generate" not in counted._jdf.queryExecution().optimizedPlan().toString()
