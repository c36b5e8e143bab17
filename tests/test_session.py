import os

from adsight.session import checkpoint_root, reliable_checkpoint, work_folder


def test_work_folders_are_fresh_and_follow_settings(spark):
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and os.path.basename(a).startswith("job-")
    assert work_folder(spark, "job", base="/data/out").startswith("/data/out/job-")
    spark.conf.set("adsight.output.dir", "/shared/out")
    try:
        assert work_folder(spark, "job").startswith("/shared/out/job-")
    finally:
        spark.conf.unset("adsight.output.dir")
    assert checkpoint_root(spark) in work_folder(spark, "job")


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    cut = reliable_checkpoint(df)
    assert sorted(r.x for r in cut.collect()) == list(range(0, 20, 2))
    assert "LogicalRDD" in cut._jdf.queryExecution().analyzed().toString()
