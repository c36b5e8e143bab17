import glob
import math
import os
import tempfile
from datetime import datetime

import numpy as np
import pytest

from adsight.operators import clustering
from adsight.plans import ad_stats_etl, review_segmentation, streaming_jobs, user_reports, user_segmentation
from adsight.plans.ad_reports import AD_STATS_SQL
from support import check_against_sql, duck


def _tmp():
    return tempfile.mkdtemp(prefix="adsight-job-")


def test_user_features_job_writes_vectors(spark, sf01):
    out = _tmp()
    df = user_segmentation.user_features_job(spark, sf01, out)
    check_against_sql(df, sf01, user_reports.USER_FEATURES_JOB_SQL)
    written = spark.read.parquet(os.path.join(out, "user_features"))
    assert written.schema["features"].dataType.typeName() == "vectorudt"


def test_user_features_job_fails_on_missing_input(spark):
    with pytest.raises(Exception):
        user_segmentation.user_features_job(spark, _tmp(), _tmp()).collect()


def test_impression_features_job(spark, sf01):
    df = user_segmentation.user_features_by_impression_job(spark, sf01, _tmp())
    check_against_sql(df, sf01, user_reports.USER_FEATURES_BY_IMPRESSION_SQL)


def test_scaled_features_match_sql(spark, sf01):
    sql = f"""
    WITH f AS ({user_reports.USER_FEATURES_BY_IMPRESSION_SQL}),
         s AS (SELECT STDDEV_SAMP(total_ads_seen) AS sa, STDDEV_SAMP(total_clicks) AS sc,
                      STDDEV_SAMP(click_through_rate) AS sr FROM f)
    SELECT uuid, [CASE WHEN sa > 0 THEN total_ads_seen / sa ELSE 0 END,
                  CASE WHEN sc > 0 THEN total_clicks / sc ELSE 0 END,
                  CASE WHEN sr > 0 THEN click_through_rate / sr ELSE 0 END] AS scaled
    FROM f, s
    """
    check_against_sql(user_segmentation.scale_user_features(spark, sf01), sf01, sql, digits=6)
    check_against_sql(user_segmentation.scale_user_features(spark, sf01), sf01,
                      user_segmentation.SCALE_USER_FEATURES_SQL, digits=6)


def test_ad_stats_etl_report_is_sorted_csv(spark, sf01):
    out = _tmp()
    df = ad_stats_etl.ad_stats_etl(spark, sf01, out)
    check_against_sql(df, sf01, ad_stats_etl.AD_STATS_ETL_SQL)
    parts = sorted(glob.glob(os.path.join(out, "ad_stats", "part-*.csv")))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            rows = fh.read().splitlines()
            assert rows[0] == "ad_id,total_views,total_clicks,ctr"
            lines += rows[1:]
    keys = [(-int(x.split(",")[2]), int(x.split(",")[0])) for x in lines]
    assert keys == sorted(keys)
    assert len(lines) == df.count()


def test_streaming_jobs_match_batch_sql(spark, sf01):
    check_against_sql(streaming_jobs.ad_stats_streaming(spark, sf01, _tmp()), sf01, AD_STATS_SQL)
    check_against_sql(streaming_jobs.user_features_streaming(spark, sf01, _tmp()), sf01,
                      user_reports.USER_FEATURES_SQL)


def _features(folder):
    return {r[0]: np.array(r[1:4], dtype=float) for r in duck(folder, user_reports.USER_FEATURES_SQL)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_user_segment_training_laws(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    out = _tmp()
    report = user_segmentation.user_segment_training(spark, sf01, out).orderBy("cluster").collect()
    feats = _features(sf01)
    assert 1 <= len(report) <= 4
    assert sum(r["size"] for r in report) == len(feats)
    centres = np.array([[r["center_ads_seen"], r["center_clicks"], r["center_ctr"]] for r in report])
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    points = np.array(list(feats.values()))
    d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    assert [int((nearest == i).sum()) for i in range(len(report))] == [r["size"] for r in report]
    cost = d2.min(axis=1).sum()
    assert math.isclose(report[0]["cost"], cost, rel_tol=1e-9)
    single = ((points - points.mean(axis=0)) ** 2).sum()
    assert cost <= single
    assert os.path.isdir(os.path.join(out, "model"))


def test_model_save_reload_labels_nearest_centre(spark, sf01):
    out = _tmp()
    labels = {r.uuid: r.prediction for r in user_segmentation.model_save_reload(spark, sf01, out).collect()}
    fitted = clustering.load_clusters(os.path.join(out, "model"))
    centres = np.array(fitted.centres)
    feats = _features(sf01)
    assert set(labels) == set(feats)
    for uuid, vec in feats.items():
        d2 = ((centres - vec) ** 2).sum(axis=1)
        assert d2[labels[uuid]] <= d2.min() + 1e-9


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_user_segmentation_laws(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    out = _tmp()
    rows = user_segmentation.user_segmentation(spark, sf01, out).collect()
    assert len({r.uuid for r in rows}) == len(rows) == len(duck(sf01, user_reports.USER_FEATURES_BY_IMPRESSION_SQL))
    assert len({r.prediction for r in rows}) <= 4
    by_features = {}
    for r in rows:
        by_features.setdefault((r.total_ads_seen, r.total_clicks, r.click_through_rate), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_features.values())
    seg = spark.read.parquet(os.path.join(out, "customer_segments"))
    assert seg.count() == len(rows)
    summary = glob.glob(os.path.join(out, "segment_summary", "*.csv"))
    assert len(summary) == 1


def test_elbow_sweep_laws(spark, sf01):
    rows = user_segmentation.elbow_sweep(spark, sf01).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    scaled = np.array([r.scaled for r in user_segmentation.scale_user_features(spark, sf01).collect()])
    total = ((scaled - scaled.mean(axis=0)) ** 2).sum()
    assert all(0 <= r.cost <= total * (1 + 1e-9) for r in rows)


def test_planted_clusters(spark):
    pts = [(f"u{i}", float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (0, 2), (10, 0), (10, 2)])]
    df = spark.createDataFrame(pts, "uuid string, a double, b double")
    laid = clustering.fit_layout(df, "uuid")
    fitted = clustering.fit_pipeline(laid, ["a", "b"], scale=False, k=2)
    assert fitted.centres == [[0.0, 1.0], [10.0, 1.0]]
    assert math.isclose(fitted.cost, 4.0)
    labelled = fitted.label(laid)
    score = clustering.silhouette(labelled, "features", "prediction")
    assert math.isclose(score, 1 - 4 / 102, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_segmentation_outputs(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    out = _tmp()
    rows = review_segmentation.review_segmentation(spark, sf01, out).collect()
    from adsight.plans.review_reports import FEATURE_DROP_REPORT_SQL
    total, complete, dropped, _ = duck(sf01, FEATURE_DROP_REPORT_SQL)[0]
    assert len(rows) == complete
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    for name in ("dropped_rows", "scores", "cluster_profiles", "clustered_reviews", "model"):
        assert os.path.exists(os.path.join(out, name)), name
    back = review_segmentation.read_labelled_reviews(spark, os.path.join(out, "clustered_reviews"))
    assert back.count() == complete
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(os.path.join(out, "model"))
    rescored = model.transform(spark.read.parquet(f"{sf01}/reviews.parquet"))
    assert rescored.count() == complete


def test_etl_fails_on_missing_column(spark):
    folder = _tmp()
    spark.createDataFrame([(1, 2)], "display_id long, ad_id long").write.parquet(
        os.path.join(folder, "impressions.parquet"))
    with pytest.raises(ValueError):
        ad_stats_etl.ad_stats_etl(spark, folder, _tmp())


def test_review_line_scan_matches_sql(spark, sf01, odd):
    from adsight.plans import price_reports
    for folder in (sf01, odd):
        check_against_sql(price_reports.review_line_scan(spark, folder, _tmp()), folder,
                          price_reports.REVIEW_LINE_SCAN_SQL)


def test_review_cluster_personas(spark, sf01):
    from adsight.operators import profiles
    rows = review_segmentation.review_cluster_personas(spark, sf01, _tmp()).collect()
    names = {profiles.ENTHUSIASTIC, profiles.CRITICAL, profiles.HELPFUL, profiles.QUICK_VERIFIED,
             profiles.MINIMAL, profiles.BALANCED}
    assert 1 <= len(rows) <= 4
    assert all(r.cluster_name in names for r in rows)
    assert all(0 <= r.verified_pct <= 100 for r in rows)


def test_user_segment_summary(spark, sf01):
    rows = user_segmentation.user_segment_summary(spark, sf01, _tmp()).collect()
    users_total = len(duck(sf01, user_reports.USER_FEATURES_BY_IMPRESSION_SQL))
    assert sum(r.num_users for r in rows) == users_total
    assert len(rows) <= 4


def test_review_drop_report_matches_sql(spark, sf01):
    from adsight.operators.review_model import ReviewFeaturizer
    from adsight.plans.review_reports import FEATURE_DROP_REPORT_SQL
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    scored = ReviewFeaturizer().fit(reviews).transform(reviews)
    check_against_sql(review_segmentation.drop_report(scored), sf01, FEATURE_DROP_REPORT_SQL)


def test_price_repair_option_keeps_more_reviews(spark, sf01):
    from adsight.operators.review_model import ReviewFeaturizer
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    plain = review_segmentation.drop_report(ReviewFeaturizer().fit(reviews).transform(reviews)).collect()[0]
    model = ReviewFeaturizer(repairPrices=True).fit(reviews)
    repaired = review_segmentation.drop_report(model.transform(reviews)).collect()[0]
    assert repaired.rows_complete > plain.rows_complete
    assert repaired.rows_no_price < plain.rows_no_price
    assert model.getOrDefault(model.repairPrices)


def test_fits_are_reproducible(spark, sf01):
    first = user_segmentation.user_segment_training(spark, sf01, _tmp()).orderBy("cluster").collect()
    second = user_segmentation.user_segment_training(spark, sf01, _tmp()).orderBy("cluster").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    a = {r.review_id: r.cluster for r in review_segmentation.review_segmentation(spark, sf01, _tmp()).collect()}
    b = {r.review_id: r.cluster for r in review_segmentation.review_segmentation(spark, sf01, _tmp()).collect()}
    assert a == b


def test_user_features_from_a_stored_facts_table(spark, sf01):
    out = _tmp()
    user_segmentation.display_facts_job(spark, sf01, out)
    facts = os.path.join(out, "display_facts")
    check_against_sql(user_segmentation.user_features_from_table(spark, facts, "display"), sf01,
                      user_reports.USER_FEATURES_SQL)
    check_against_sql(user_segmentation.user_features_from_table(spark, facts, "impression"), sf01,
                      user_reports.USER_FEATURES_BY_IMPRESSION_SQL)


def test_fitted_review_profiles(spark, sf01):
    from adsight.plans.review_reports import FEATURE_DROP_REPORT_SQL
    rows = review_segmentation.review_cluster_profiles(spark, sf01, _tmp()).collect()
    complete = duck(sf01, FEATURE_DROP_REPORT_SQL)[0][1]
    assert sum(r.size for r in rows) == complete
    assert 1 <= len(rows) <= 4 and all(1 <= r.avg_rating <= 5 for r in rows)


def test_fitted_user_kpis(spark, sf01):
    row = user_segmentation.user_segment_kpis(spark, sf01, _tmp()).collect()[0]
    feats = duck(sf01, user_reports.USER_FEATURES_BY_IMPRESSION_SQL)
    assert row.total_users == len(feats)
    assert 1 <= row.num_segments <= 4
    assert math.isclose(row.global_ctr, sum(f[2] for f in feats) / sum(f[1] for f in feats), rel_tol=1e-9)


def test_reports_on_an_earlier_run_fit_nothing(spark, sf01):
    out, elsewhere = _tmp(), _tmp()
    user_segmentation.user_segmentation(spark, sf01, out)
    review_segmentation.review_segmentation(spark, sf01, out)
    # A folder without feeds: anything but reading the stored reports would fail.
    assert sum(r.num_users for r in user_segmentation.user_segment_summary(spark, elsewhere, earlier_run=out).collect()) > 0
    assert user_segmentation.user_segment_kpis(spark, elsewhere, earlier_run=out).first().num_segments > 0
    assert review_segmentation.review_cluster_profiles(spark, elsewhere, earlier_run=out).count() > 0
    assert review_segmentation.review_cluster_personas(spark, elsewhere, earlier_run=out).count() > 0


def test_ads_by_segment_needs_stored_labels(spark, sf01):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        user_segmentation.segment_ad_report(spark, sf01, _tmp(), datetime(2026, 6, 21))
