import os
import re
import tempfile

import pytest

from adsight.operators import ads, users
from adsight.plans.streaming_jobs import AD_TRAFFIC_MONITOR_SQL
from adsight.streaming import aggregates as agg
from adsight.streaming import traffic
from support import assert_same_rows, check_against_sql, rows_of


def _split(spark, src, folder, parts):
    """Write ``src`` as ``parts`` Parquet files in ``folder``; returns their paths."""
    df = spark.read.parquet(src)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i:02d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, feed_dir, upto):
    """Make the first ``upto`` chunk files visible to the stream."""
    os.makedirs(feed_dir, exist_ok=True)
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(feed_dir, os.path.basename(path) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ad_stats_stream_survives_restart(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    base = tempfile.mkdtemp(prefix="adsight-stream-")
    chunks = _split(spark, f"{sf001}/impressions.parquet", os.path.join(base, "chunks"), 4)
    feed = os.path.join(base, "feed")
    sink, checkpoint = agg.stream_folders(os.path.join(base, "out"))
    _publish(chunks, feed, 2)
    agg.run_ad_stats_stream(spark, feed, sink, checkpoint, max_files_per_trigger=1)
    _publish(chunks, feed, 4)
    agg.run_ad_stats_stream(spark, feed, sink, checkpoint, max_files_per_trigger=1)
    agg.run_ad_stats_stream(spark, feed, sink, checkpoint, max_files_per_trigger=1)
    got = rows_of(agg.current_ad_stats(spark, sink).select("ad_id", "total_views", "total_clicks", "ctr"))
    expected = rows_of(ads.ad_stats(spark.read.parquet(f"{sf001}/impressions.parquet")))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_features_stream_with_late_displays(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    base = tempfile.mkdtemp(prefix="adsight-stream-")
    d_chunks = _split(spark, f"{sf001}/displays.parquet", os.path.join(base, "d"), 3)
    i_chunks = _split(spark, f"{sf001}/impressions.parquet", os.path.join(base, "i"), 3)
    d_feed, i_feed = os.path.join(base, "dfeed"), os.path.join(base, "ifeed")
    sink, checkpoint = agg.stream_folders(os.path.join(base, "out"))
    # Impressions run ahead of their displays.
    _publish(i_chunks, i_feed, 3)
    _publish(d_chunks, d_feed, 1)
    agg.run_display_stream(spark, d_feed, i_feed, sink, checkpoint, max_files_per_trigger=1)
    _publish(d_chunks, d_feed, 3)
    agg.run_display_stream(spark, d_feed, i_feed, sink, checkpoint, max_files_per_trigger=1)
    displays = spark.read.parquet(f"{sf001}/displays.parquet")
    impressions = spark.read.parquet(f"{sf001}/impressions.parquet")
    got = rows_of(agg.current_user_features(spark, sink))
    assert_same_rows(got, rows_of(users.user_features_by_display(displays, impressions)))
    got = rows_of(agg.current_user_features(spark, sink, "impression"))
    assert_same_rows(got, rows_of(users.user_features_by_impression(displays, impressions)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changelog_snapshots_stand_in_for_old_batches(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    base = tempfile.mkdtemp(prefix="adsight-stream-")
    chunks = _split(spark, f"{sf001}/impressions.parquet", os.path.join(base, "chunks"), 4)
    feed = os.path.join(base, "feed")
    sink, checkpoint = agg.stream_folders(os.path.join(base, "out"))
    _publish(chunks, feed, 2)
    first = agg.run_ad_stats_stream(spark, feed, sink, checkpoint, max_files_per_trigger=1)
    assert first == 1
    snap1 = os.path.join(base, "snap1")
    agg.compact_ad_stats(spark, sink, snap1, first)
    _publish(chunks, feed, 4)
    last = agg.run_ad_stats_stream(spark, feed, sink, checkpoint, max_files_per_trigger=1)
    assert last == 3
    assert agg.run_ad_stats_stream(spark, feed, sink, checkpoint) is None
    expected = rows_of(ads.ad_stats(spark.read.parquet(f"{sf001}/impressions.parquet")))
    cols = ("ad_id", "total_views", "total_clicks", "ctr")

    from_snap = agg.current_ad_stats(spark, sink, snap1, first)
    assert_same_rows(rows_of(from_snap.select(*cols)), expected)
    # The snapshot replaces the batches it covers: they are pruned from the scan.
    plan = from_snap._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(batch_id#\d+L > 1\)", plan)

    snap2 = os.path.join(base, "snap2")
    agg.compact_ad_stats(spark, sink, snap2, last, snap1, first)
    assert_same_rows(rows_of(agg.current_ad_stats(spark, sink, snap2, last).select(*cols)), expected)
    assert_same_rows(rows_of(agg.current_ad_stats(spark, sink).select(*cols)), expected)
    # A snapshot of an earlier batch equals the fold of the changelog up to it.
    as_of_first = rows_of(spark.read.parquet(snap1))
    direct = os.path.join(base, "direct")
    agg.compact_ad_stats(spark, sink, direct, first)
    assert_same_rows(rows_of(spark.read.parquet(direct)), as_of_first)
    with pytest.raises(ValueError):
        agg.compact_ad_stats(spark, sink, os.path.join(base, "bad"), 0, snap1, first)
    # A snapshot is only meaningful with the batch it was taken at.
    with pytest.raises(ValueError):
        agg.current_ad_stats(spark, sink, snap1)
    with pytest.raises(ValueError):
        agg.current_ad_stats(spark, sink, snapshot_batch=first)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.mark.parametrize("first", ["displays", "impressions"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_traffic_is_corrected_by_late_rows_of_either_feed(spark, request, folder, first):
    tables = request.getfixturevalue(folder)
    base = tempfile.mkdtemp(prefix="adsight-stream-")
    chunks = {name: _split(spark, f"{tables}/{name}.parquet", os.path.join(base, name), 3) for name in ("displays", "impressions")}
    feeds = {name: os.path.join(base, f"{name}-feed") for name in chunks}
    sink, checkpoint = agg.stream_folders(os.path.join(base, "out"))
    arrive = lambda **upto: [_publish(chunks[name], feeds[name], n) for name, n in upto.items()]
    run = lambda: traffic.run_traffic_stream(spark, feeds["displays"], feeds["impressions"], sink, checkpoint, max_files_per_trigger=1)
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider, ROCKSDB)
    try:
        arrive(**{"displays": 1, "impressions": 1, first: 3})
        stopped = run()
        arrive(displays=3, impressions=3)
        assert run() > stopped
        assert run() is None
    finally:
        spark.conf.unset(provider)
    check_against_sql(traffic.current_traffic(spark, sink).drop("updated_by"), tables, AD_TRAFFIC_MONITOR_SQL)


def test_traffic_between_batches_is_kept_per_display(spark):
    base = tempfile.mkdtemp(prefix="adsight-stream-")
    sink, checkpoint = agg.stream_folders(base)
    feeds = {name: os.path.join(base, name) for name in ("displays", "impressions")}
    spark.sql("select id as display_id, 'u' as uuid, 1L as document_id, timestamp '2026-06-14 10:00:00' as ts, '1' as platform, 'US' as geo_location "
              "from range(3)").coalesce(1).write.parquet(feeds["displays"])
    run = lambda: traffic.run_traffic_stream(spark, feeds["displays"], feeds["impressions"], sink, checkpoint)
    for nth in range(2):
        spark.sql("select id % 2 as display_id, id as ad_id, 1 as clicked from range(1000)").coalesce(1).write.mode("append").parquet(feeds["impressions"])
        assert run() == nth
    assert [tuple(r)[2:6] for r in traffic.current_traffic(spark, sink).collect()] == [(3, 2000, 2000, 1.0)]
    assert spark.read.parquet(os.path.join(checkpoint, "displays")).count() == 3 + 2 + 2
    assert not os.path.exists(os.path.join(checkpoint, "state"))


def test_a_replayed_traffic_batch_counts_once(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="adsight-stream-"), "sink")
    displays = spark.sql("select id as display_id, timestamp '2026-06-14 10:59:59.999999' + make_interval(0,0,0,0,0,0,id) as ts, '1' as platform from range(2)")
    impressions = spark.sql("select 0L as display_id, explode(array(1, 1, 0, null)) as clicked union all select 9L, 1")
    book = traffic._booking(sink)
    book(traffic.traffic_events(displays, impressions), 0)
    later = traffic.traffic_events(displays.where("display_id = 1"), impressions)
    book(later, 1)
    book(later, 1)
    found = traffic.current_traffic(spark, sink).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.displays, r.total_views, r.total_clicks, r.ctr, r.updated_by) for r in found] == [
        (0, 1, 3, 2, 2 / 3, 0), (0, 2, 0, 0, None, 1)]
