import pytest

from adsight.operators import users
from adsight.plans import user_reports as q
from support import assert_same_rows, check_against_sql, rows_of

CASES = [
    (q.user_features, q.USER_FEATURES_SQL),
    (q.user_features_by_impression, q.USER_FEATURES_BY_IMPRESSION_SQL),
    (q.displays_per_user, q.DISPLAYS_PER_USER_SQL),
    (q.clicks_per_user, q.CLICKS_PER_USER_SQL),
    (q.attribute_clicks, q.ATTRIBUTE_CLICKS_SQL),
    (q.impression_log, q.IMPRESSION_LOG_SQL),
    (q.user_vectors, q.ASSEMBLE_USER_VECTORS_SQL),
    (q.display_facts, q.DISPLAY_FACTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_user_tables_match_sql(spark, sf01, query, sql):
    check_against_sql(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_user_tables_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def _hand(spark):
    displays = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)],
                                     "display_id long, uuid string")
    impressions = spark.createDataFrame(
        [(1, 10, 1), (1, 11, 0), (2, 10, 0), (2, 12, 0), (3, 11, 1), (3, 12, 1), (9, 10, 1), (5, 10, 1)],
        "display_id long, ad_id long, clicked int")
    return displays, impressions


def test_display_grain_hand_case(spark):
    d, i = _hand(spark)
    got = rows_of(users.user_features_by_display(d, i))
    assert_same_rows(got, [("a", 2, 1, 0.5), ("b", 1, 2, 2.0), ("c", 1, 0, 0.0)])


def test_impression_grain_hand_case(spark):
    d, i = _hand(spark)
    got = rows_of(users.user_features_by_impression(d, i))
    assert_same_rows(got, [("a", 4, 1, 1 / (4 + 1e-6)), ("b", 2, 2, 2 / (2 + 1e-6))])


def test_both_grains_from_one_facts_table(spark):
    d, i = _hand(spark)
    facts = users.display_facts(d, i).cache()
    assert_same_rows(rows_of(users.user_features_from_facts(facts, "display")),
                     [("a", 2, 1, 0.5), ("b", 1, 2, 2.0), ("c", 1, 0, 0.0)])
    assert_same_rows(rows_of(users.user_features_from_facts(facts, "impression")),
                     [("a", 4, 1, 1 / (4 + 1e-6)), ("b", 2, 2, 2 / (2 + 1e-6))])
    facts.unpersist()


def test_seen_and_clicked_join_equals_display_grain(spark, sf01):
    d = spark.read.parquet(f"{sf01}/displays.parquet")
    i = spark.read.parquet(f"{sf01}/impressions.parquet")
    joined = users.join_seen_clicked(users.displays_per_user(d), users.clicks_per_user(d, i))
    assert_same_rows(rows_of(joined.select("uuid", "total_ads_seen", "total_clicks", "click_through_rate")),
                     rows_of(users.user_features_by_display(d, i)))
