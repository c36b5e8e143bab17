import os
import tempfile

import pytest

from adsight.plans import ad_reports, ingest
from adsight.sources.sinks import write_csv
from support import assert_same_rows, rows_of


def test_csv_feeds_round_trip_into_the_job_layout(spark, sf001):
    base = tempfile.mkdtemp(prefix="adsight-ingest-")
    feeds = os.path.join(base, "feeds")
    for name, cols in (("impressions", ["clicked", "ad_id", "display_id"]),
                       ("displays", ["uuid", "display_id", "document_id", "ts", "platform", "geo_location"])):
        src = spark.read.parquet(f"{sf001}/{name}.parquet")
        csv_path = os.path.join(base, f"{name}_csv")
        write_csv(src.select(*cols), csv_path)
        back = ingest.ingest_csv_feed(spark, csv_path, name, feeds)
        assert_same_rows(rows_of(back), rows_of(src))
    assert_same_rows(rows_of(ad_reports.ad_stats(spark, feeds)), rows_of(ad_reports.ad_stats(spark, sf001)))


def test_csv_feed_missing_a_column_fails(spark):
    base = tempfile.mkdtemp(prefix="adsight-ingest-")
    csv_path = os.path.join(base, "bad")
    write_csv(spark.createDataFrame([(1, 2)], "display_id long, ad_id long"), csv_path)
    with pytest.raises(ValueError):
        ingest.ingest_csv_feed(spark, csv_path, "impressions", os.path.join(base, "feeds"))


def test_json_lines_feed(spark, sf001):
    base = tempfile.mkdtemp(prefix="adsight-ingest-")
    src = spark.read.parquet(f"{sf001}/reviews.parquet")
    src.write.json(os.path.join(base, "reviews_json"))
    back = ingest.ingest_json_feed(spark, os.path.join(base, "reviews_json"), "reviews", os.path.join(base, "feeds"))
    assert_same_rows(rows_of(back), rows_of(src))
