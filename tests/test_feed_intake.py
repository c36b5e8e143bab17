import os
import tempfile
from datetime import datetime

import pytest

from adsight.plans import feed_intake

# Records made up for this test: good ones first, then one of each kind of fault.
HEADER = "platform,ts,extra,uuid,geo_location,document_id,display_id"
GOOD = [
    ('1,2026-06-14T10:00:00.000001Z,x,"a,""b""\n c","",7,1', (1, 'a,"b"\n c', 7, datetime(2026, 6, 14, 10, 0, 0, 1), "1", "")),
    ("\\N,2026-06-14T10:00:00.500000Z,,,\\,8,2", (2, None, 8, datetime(2026, 6, 14, 10, 0, 0, 500000), "\\N", "\\")),
    ("1,2026-06-14T10:00:00.500000Z,, A ,é😀,,2", (2, " A ", None, datetime(2026, 6, 14, 10, 0, 0, 500000), "1", "é😀")),
]
BAD = ["1,2026-06-14T10:00:00.000001Z,x,a,b,7", "1,2026-06-14T10:00:00.000001Z,x,a,b,7,3,4", "1,2026-06-14T10:00:00.000001Z,x,a,b,7,3x",
       "1,14 June,x,a,b,7,3", '1,2026-06-14T10:00:00.000001Z,x,"a\nb",c,7.5,3']


def write(folder, name, header, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([header, *records]) + "\n")


@pytest.mark.parametrize("files", [1, 3])
def test_malformed_records_are_set_aside_with_their_text(spark, files):
    base = tempfile.mkdtemp(prefix="adsight-intake-")
    records = [line for line, _ in GOOD] + BAD
    for i in range(files):
        write(f"{base}/csv", f"{i}.csv", HEADER, records[i::files])
    found = feed_intake.take_in(spark, f"{base}/csv", "displays", base)
    assert found.columns == ["display_id", "uuid", "document_id", "ts", "platform", "geo_location"]
    key = lambda r: (r[0], str(r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted((row for _, row in GOOD), key=key)
    aside = spark.read.parquet(feed_intake.malformed_path(base, "displays")).collect()
    assert sorted(r.record for r in aside) == sorted(BAD)
    assert all(r.file.endswith(".csv") for r in aside)


def test_missing_feeds_and_columns_and_mixed_headers_fail(spark):
    base = tempfile.mkdtemp(prefix="adsight-intake-")
    write(f"{base}/short", "a.csv", "display_id,ad_id", ["1,2"])
    write(f"{base}/mixed", "a.csv", "display_id,ad_id,clicked", ["1,2,0"])
    write(f"{base}/mixed", "b.csv", "ad_id,display_id,clicked", ["1,2,0"])
    for source, error in (("short", ValueError), ("mixed", Exception), ("absent", Exception)):
        with pytest.raises(error):
            feed_intake.take_in(spark, f"{base}/{source}", "impressions", f"{base}/out")
    assert not os.path.exists(f"{base}/out/impressions.parquet")
    with pytest.raises(ValueError):
        feed_intake.take_in_ad_feeds(spark, {"displays": f"{base}/mixed"}, base)


def test_an_empty_feed_gives_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="adsight-intake-")
    write(f"{base}/csv", "a.csv", "clicked,display_id,ad_id", [])
    assert feed_intake.take_in(spark, f"{base}/csv", "impressions", base).isEmpty()
