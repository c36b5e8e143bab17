from pyspark.sql import functions as F

from adsight.operators import explore, profiles
from support import assert_same_rows, rows_of


def test_persona_rules_in_order(spark):
    traits = spark.createDataFrame([
        (0, 4.5, 101.0, 50.0, 0.9), (1, 2.5, 101.0, 0.0, 0.9), (2, 4.5, 100.0, 10.1, 0.9),
        (3, 3.0, 20.0, 10.0, 0.81), (4, 3.0, 29.0, 0.0, 0.8), (5, 3.0, 30.0, 0.0, 0.8),
        (6, None, None, None, None),
    ], "cluster int, avg_rating double, avg_length double, avg_upvote double, verified_pct double")
    got = dict(rows_of(profiles.name_personas(traits).select("cluster", "cluster_name")))
    assert got == {0: profiles.ENTHUSIASTIC, 1: profiles.CRITICAL, 2: profiles.HELPFUL, 3: profiles.QUICK_VERIFIED,
                   4: profiles.MINIMAL, 5: profiles.BALANCED, 6: profiles.BALANCED}


def test_persona_report_rounds_half_up(spark):
    traits = spark.createDataFrame([(0, 4.125, 123.45, 2.675, 0.5)],
                                   "cluster int, avg_rating double, avg_length double, avg_upvote double, "
                                   "verified_pct double")
    row = profiles.persona_report(traits).collect()[0]
    assert (row.avg_rating, row.avg_length, row.avg_upvote, row.verified_pct) == (4.13, 123.5, 2.68, 50.0)


def _labelled(spark):
    rows = [(1, "u1", 5.0, "Great product", 3, True, "12.50", 1),
            (2, "u2", 1.0, None, None, False, "$5", 0),
            (2, "u2", 1.0, None, None, False, "$5", 0),
            (3, None, 4.0, "great value", 0, None, None, 2),
            (4, "u4", None, "", 12, True, "7", 2),
            (5, "u5", 3.0, "GREAT!", 1, True, "x", 2)]
    return spark.createDataFrame(rows, "review_id long, user_id string, rating double, text string, "
                                       "helpful_vote long, verified_purchase boolean, price string, cluster int")


def test_profiles_with_single_row_and_nulls(spark):
    got = {r.cluster: r for r in profiles.cluster_profiles(_labelled(spark)).collect()}
    assert got[1].size == 1 and got[1].std_rating is None and got[1].avg_price == 12.5
    assert got[0].size == 2 and got[0].avg_review_length is None and got[0].avg_upvote == 0.0
    assert got[0].avg_price is None and got[0].verified_ratio == 0.0
    assert got[2].size == 3 and got[2].avg_rating == 3.5 and got[2].verified_ratio == 1.0
    assert got[2].avg_price == 7.0


def test_basic_profile_counts_authors(spark):
    got = dict((r.cluster, (r.size, r.avg_rating)) for r in profiles.cluster_profiles_basic(_labelled(spark)).collect())
    assert got == {0: (2, 1.0), 1: (1, 5.0), 2: (2, 3.5)}


def test_samples_keep_repeated_rows(spark):
    got = rows_of(profiles.cluster_samples(_labelled(spark), n=3).select("cluster", "sample", "review_id"))
    assert sorted(got) == [(0, 1, 2), (0, 2, 2), (1, 1, 1), (2, 1, 3), (2, 2, 4), (2, 3, 5)]


def test_order_and_distinct_clusters(spark):
    sizes = profiles.cluster_sizes(_labelled(spark))
    assert rows_of(profiles.order_clusters(sizes)) == [(1, 2, 3), (2, 0, 2), (3, 1, 1)]
    assert rows_of(profiles.distinct_clusters(_labelled(spark)).orderBy("position")) == [(1, 0), (2, 1), (3, 2)]


def test_explorer_filters_and_counts(spark):
    df = _labelled(spark)
    assert rows_of(explore.count_matches(df, 2, 3, 4, "great")) == [(2, 3)]
    got = rows_of(explore.review_explorer(df, 2, 3, 4, "GREAT", n=1).select("review_id", "matches"))
    assert got == [(3, 2)]
    assert rows_of(explore.filter_keyword(df, "").select("review_id").orderBy("review_id")) == \
        [(1,), (3,), (4,), (5,)]


def test_rating_figures(spark):
    df = spark.createDataFrame([(1.0,), (4.5,), (5.0,), (0.0,), (None,), (1.8,)], "rating double")
    assert rows_of(explore.rating_bounds(df)) == [(0, 5)]
    hist = {r.bin: r.n for r in explore.rating_histogram(df).collect()}
    assert hist == {1: 1, 2: 1, 3: 0, 4: 0, 5: 2}
    empty = df.where(F.lit(False))
    assert rows_of(explore.rating_bounds(empty)) == [(None, None)]
    assert_same_rows(rows_of(explore.rating_distribution(df)), [(1.0, 1), (4.5, 1), (5.0, 1), (0.0, 1), (1.8, 1)])


def test_traits_from_profiles_equal_direct_traits(spark):
    df = _labelled(spark)
    direct = rows_of(profiles.cluster_traits(df))
    derived = rows_of(profiles.traits_from_profiles(profiles.cluster_profiles(df)))
    assert_same_rows(derived, direct)


def test_frames_without_ratings(spark):
    df = spark.createDataFrame([(1, "x")], "review_id long, text string")
    assert rows_of(explore.rating_bounds(df)) == [(1, 5)]
    assert rows_of(explore.filter_rating_range(df, 2, 4)) == [(1, "x")]
