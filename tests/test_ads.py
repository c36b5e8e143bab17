import pytest
from pyspark.sql import functions as F

from adsight.operators import ads
from adsight.plans import ad_reports as q
from support import assert_same_rows, check_against_sql, rows_of

CASES = [
    (q.ad_stats, q.AD_STATS_SQL),
    (q.ads_min_views, q.ADS_MIN_VIEWS_SQL),
    (q.ad_kpis, q.AD_KPIS_SQL),
    (q.click_split, q.CLICK_SPLIT_SQL),
    (q.ad_filter_coverage, q.AD_FILTER_COVERAGE_SQL),
    (q.ctr_histogram, q.CTR_HISTOGRAM_SQL),
    (q.ads_by_clicks, q.ADS_BY_CLICKS_SQL),
    (q.top_ads, q.TOP_ADS_SQL),
    (q.best_ad, q.BEST_AD_SQL),
    (q.ad_dashboard_summary, q.AD_DASHBOARD_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ad_reports_match_sql(spark, sf01, query, sql):
    check_against_sql(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ad_reports_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def test_ad_stats_hand_case(spark):
    rows = [(1, 10, 1), (1, 11, 0), (2, 10, 0), (2, 12, 0), (3, 11, 1), (3, 12, 1), (9, 10, 1),
            (9, 13, None)]
    imp = spark.createDataFrame(rows, "display_id long, ad_id long, clicked int")
    got = rows_of(ads.ad_stats(imp).select("ad_id", "total_views", "total_clicks", "ctr"))
    assert_same_rows(got, [(10, 3, 2, 2 / 3), (11, 2, 1, 0.5), (12, 2, 1, 0.5), (13, 0, 0, None)])


def test_empty_kept_set(spark):
    imp = spark.createDataFrame([(1, 10, 1)], "display_id long, ad_id long, clicked int")
    stats = ads.ad_stats(imp)
    kept = ads.keep_min_views(stats, 10)
    assert rows_of(ads.ad_kpis(kept)) == [(0, 0, 0.0)]
    assert rows_of(ads.best_ad(kept)) == []
    summary = rows_of(ads.ad_dashboard_summary(stats, 10))
    assert summary == [(0, 1, 0, 0, 0.0, None, None)]
    split = sorted(rows_of(ads.click_split(kept)))
    assert split == [("clicked", 0, None), ("not_clicked", 0, None)]


def test_histogram_edges(spark):
    vals = [(0.0,), (0.02,), (0.58,), (0.999,), (1.0,), (1.5,), (-0.1,), (None,)]
    df = spark.createDataFrame(vals, "ctr double")
    h = {r.bin: r.n for r in ads.ctr_histogram(df).collect()}
    assert len(h) == 50
    assert h[1] == 1 and h[2] == 1 and h[30] == 1 and h[50] == 2
    assert sum(h.values()) == 5


def test_positions_are_global_and_distributed(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    from adsight.operators.ordering import with_positions
    ranked = with_positions(df.repartition(7), [F.col("k").desc(), F.col("id").asc()])
    got = sorted(rows_of(ranked.select("position", "k", "id")))
    expect = sorted(((k, i) for i in range(5000) for k in [i % 97]), key=lambda t: (-t[0], t[1]))
    assert [(g[1], g[2]) for g in got] == expect
    assert [g[0] for g in got] == list(range(1, 5001))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # Row-level numbering is partitioned by range; only the per-partition
    # sizes (one row per partition) meet in a single partition.
    assert "windowspecdefinition(_range_part" in plan
