import math
import os
import tempfile

import numpy as np
import pytest

from adsight.operators import clustering, review_model
from adsight.plans import review_reports, review_segmentation
from support import check_against_sql, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_features_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    check_against_sql(review_reports.review_features(spark, tables), tables, review_reports.REVIEW_FEATURES_SQL)


def review(number, **other):
    row = dict(review_id=number, user_id="u", parent_asin="p", asin="p", title="ab", text="one two", rating=4.0, verified_purchase=True,
               helpful_vote=None, price="10", rating_number="9", average_rating="1.5", main_category="Books", timestamp=0)
    return row | other


def test_features_by_hand(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/reviews.parquet").schema
    rows = [review(1), review(2, price="4", main_category="books", user_id=None, helpful_vote=1), review(3, price="15"), review(4, rating=math.nan),
            review(5, price=None), review(6, text=None), review(7, helpful_vote=-1)]
    found = {r.review_id: r for r in review_model.feature_table(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(found) == [1, 2, 3]
    first, second, third = (found[i] for i in (1, 2, 3))
    assert (first.review_length, first.review_word_count, first.title_length, first.rating_deviation, first.is_extreme_rating) == (7, 2, 2, 2.5, 1)
    assert (first.user_review_number, second.user_review_number) == (6, 1)
    assert [(r.price_cat_low, r.price_cat_medium, r.price_cat_high) for r in (first, second, third)] == [(0, 1, 0), (1, 0, 0), (0, 0, 1)]
    assert (first.category_flags, second.category_flags) == ([1, 0], [0, 1])
    assert math.isclose(second.log_upvote, math.log(2))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_new_reviews_are_scored_by_the_stored_model(spark, request, folder):
    tables, out = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="adsight-scoring-")
    since = review_segmentation.TRAINED_UNTIL
    scored = review_segmentation.review_model_scoring(spark, tables, out).collect()
    # Price bands and the set of rows by SQL: the median is that of the old rows.
    old = "reviews AS (FROM reviews WHERE timestamp < {0})".format(since)
    median = duck(tables, f"WITH {old} SELECT median_price FROM ({review_reports.MEDIAN_PRICE_SQL})")[0][0]
    price = review_reports._dec("price")
    expected = duck(tables, f"""SELECT review_id, CASE WHEN {price} < 0.5 * {median} THEN 'low' WHEN {price} < 1.5 * {median} THEN 'medium' ELSE 'high' END
                                FROM reviews WHERE timestamp >= {since} AND NOT isnan(rating) AND {review_reports._COMPLETE}""")
    assert scored and sorted((r.review_id, r.price_category) for r in scored) == sorted(expected)
    # Clusters: the nearest stored centre, by features that SQL computes over all rows but for the stored constants.
    model = clustering.load_clusters(os.path.join(out, "training", "model"))
    stages = model.model.stages
    kept, deviations = stages[0].getOrDefault("categoryValues"), np.array(stages[-2].std)
    rows = duck(tables, f"""SELECT f.* EXCLUDE (price_cat_low, price_cat_medium, price_cat_high, category_flags), main_category, {price} AS price
                            FROM ({review_reports.REVIEW_FEATURES_SQL}) f JOIN (SELECT DISTINCT ON (review_id) * FROM reviews WHERE timestamp >= {since}) USING (review_id)""")
    clusters = {r.review_id: r.cluster for r in scored}
    for number, *plain, category, cost in rows:
        bands = [cost < 0.5 * median, 0.5 * median <= cost < 1.5 * median, cost >= 1.5 * median]
        point = np.array([*plain, *bands, *[category == c for c in kept]], float)
        scaled = np.divide(point, deviations, out=np.zeros_like(point), where=deviations > 0)
        gaps = ((np.array(model.centres) - scaled) ** 2).sum(1)
        assert gaps[clusters[number]] <= gaps.min() + 1e-9
    again = review_segmentation.review_model_scoring(spark, tables, earlier_run=os.path.join(out, "training")).collect()
    assert sorted(again) == sorted(scored)
