import os
import tempfile

import pytest

from adsight.operators import segments
from adsight.plans import user_segmentation


def test_moves_between_two_stored_runs(spark):
    base = tempfile.mkdtemp(prefix="adsight-runs-")
    runs = {"before": [("stays", 0, 0.5), ("moves", 0, 0.0), ("leaves", 1, 1.0)], "after": [("stays", 0, 0.25), ("moves", 2, 1.0), ("comes", 2, 0.5)]}
    for name, rows in runs.items():
        run = spark.createDataFrame(rows, "uuid string, prediction int, click_through_rate double").selectExpr("*", "1L total_ads_seen", "0L total_clicks")
        user_segmentation.store_segments(run, run, f"{base}/{name}")
    found = user_segmentation.segment_migration(spark, f"{base}/before", f"{base}/after").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (0, 0, 1, 0.5, 0.25), (0, 2, 1, 0.0, 1.0), (1, None, 1, 1.0, None), (None, 2, 1, None, 0.5)]))
    os.rename(f"{base}/after/customer_segments", f"{base}/after/gone")
    with pytest.raises(Exception):
        user_segmentation.segment_migration(spark, f"{base}/before", f"{base}/after")


def test_wrong_users_of_a_loaded_table(spark):
    frame = lambda rows: spark.createDataFrame(rows, "uuid string, prediction int")
    meant = frame([("right", 1), ("Right", 2), ("missing", 0), ("twice", 3), ("other", 2), ("unlabelled", None)])
    loaded = frame([("right", 1), ("Right", 2), ("twice", 3), ("twice", 3), ("other", 1), ("extra", 0), ("extra", 0), ("unlabelled", 1)])
    found = segments.table_differences(meant, loaded).collect()
    assert sorted(map(tuple, found)) == [("extra", "extra", None, 2), ("missing", "missing", 0, 0), ("other", "different", 2, 1),
                                         ("twice", "repeated", 3, 2), ("unlabelled", "different", None, 1)]
    assert segments.table_differences(meant, meant).isEmpty()
