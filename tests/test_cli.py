import os
import tempfile

from adsight.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_ads:" in out and "review_segmentation:" in out


def test_run_saves_the_result(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="adsight-cli-"), "top")
    assert main(["run", "top_ads", "--feeds", sf001, "--save", target]) == 0
    assert spark.read.parquet(target).count() == 10
