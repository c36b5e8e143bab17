import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from adsight.plans import price_reports, review_segmentation
from adsight.sources import sinks, tables
from support import assert_same_rows, rows_of

# Made-up review rows with the awkward text that CSV must carry.
AWKWARD = [
    (1, "u1", "p1", 5.0, 1, 'He said "great", twice'),
    (2, "u2", "p2", 1.0, 0, "line one\nline two\r\nline three"),
    (3, None, "p3", None, 2, "  padded both sides  "),
    (4, "u4", "p4", 3.0, 3, ""),
    (5, "u5", "p5", 4.0, 3, None),
    (6, "u6", "p6", 2.0, 0, "café, 日本, 😀; a,b"),
]
SCHEMA = "review_id long, user_id string, parent_asin string, rating double, cluster int, text string"


def _tmp():
    return tempfile.mkdtemp(prefix="adsight-sink-")


def test_labelled_csv_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(_tmp(), "labelled")
    review_segmentation.export_labelled_reviews(df, path)
    back = review_segmentation.read_labelled_reviews(spark, path)
    assert_same_rows(rows_of(back), rows_of(df.select(*review_segmentation.LABELLED_COLUMNS)))


def test_one_cluster_extract_reads_alone(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(_tmp(), "extracts")
    review_segmentation.export_cluster_extracts(df, path)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "cluster=*"))) == \
        ["cluster=0", "cluster=1", "cluster=2", "cluster=3"]
    one = review_segmentation.read_cluster_extracts(spark, path, cluster=3)
    expected = df.where(F.col("cluster") == 3).select("cluster", *review_segmentation.EXTRACT_COLUMNS)
    assert_same_rows(rows_of(one), rows_of(expected))
    everything = review_segmentation.read_cluster_extracts(spark, path)
    assert_same_rows(rows_of(everything), rows_of(df.select("cluster", *review_segmentation.EXTRACT_COLUMNS)))


def test_repaired_json_lines_read_back(spark, sf001):
    out = _tmp()
    returned = {r.line_no: json.loads(r.record) for r in price_reports.review_price_repair(spark, sf001, out).collect()}
    written = []
    for part in sorted(glob.glob(os.path.join(out, "records", "part-*"))):
        with open(part, encoding="utf-8") as fh:
            written += [json.loads(line) for line in fh if line.strip()]
    assert len(written) == len(returned)
    assert sorted(json.dumps(r, sort_keys=True) for r in written) == \
        sorted(json.dumps(r, sort_keys=True) for r in returned.values())
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    lines = spark.read.parquet(f"{sf001}/review_lines.parquet").count()
    assert quarantine.count() + len(returned) == lines


def test_json_lines_reader(spark):
    base = _tmp()
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    sinks.write_json_lines(df, os.path.join(base, "json"))
    back = tables.read_json_lines(spark, os.path.join(base, "json"), SCHEMA)
    assert_same_rows(rows_of(back), rows_of(df))


def test_parquet_round_trip_keeps_vectors(spark):
    from pyspark.ml.feature import VectorAssembler
    df = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(
        spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "a double, b double"))
    path = os.path.join(_tmp(), "vectors")
    sinks.write_parquet(df, path)
    back = tables.read_parquet(spark, path)
    assert sorted(list(r.v) for r in back.collect()) == [[1.0, 2.0], [3.0, 4.0]]


def test_single_cluster_extract(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(_tmp(), "one")
    review_segmentation.export_cluster_extracts(df, path, cluster=0)
    back = tables.read_csv(spark, path, schema="review_id long, user_id string, parent_asin string, "
                                                 "rating double, text string", multiline=True)
    expected = df.where(F.col("cluster") == 0).select(*review_segmentation.EXTRACT_COLUMNS)
    assert_same_rows(rows_of(back), rows_of(expected))
