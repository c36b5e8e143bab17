"""Physical-plan checks for the scale-relevant choices."""

import pytest

from adsight.plans import ad_reports, review_reports, user_reports


def _plan(df):
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_user_features_shuffle_three_times(no_broadcast, sf001):
    plan = _plan(user_reports.user_features(no_broadcast, sf001))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_sum" in plan and "partial_count" in plan
    assert "IsNotNull(uuid)" in plan


def test_ad_stats_is_partially_aggregated_and_pruned(spark, sf001):
    plan = _plan(ad_reports.ad_stats(spark, sf001))
    assert "partial_count(clicked" in plan
    assert "ReadSchema: struct<ad_id:bigint,clicked:int>" in plan


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(ad_reports.top_ads(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(review_reports.top_words(spark, sf001))


def test_samples_use_a_group_limit_before_the_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    from adsight.operators import profiles
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").withColumn(
        "cluster", F.when(F.col("rating") >= 4, 1).otherwise(0))
    plan = _plan(profiles.cluster_samples(reviews))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(review_reports.rating_range_reviews(spark, sf001))
    assert "GreaterThanOrEqual(rating,2.0)" in plan and "LessThanOrEqual(rating,4.0)" in plan
