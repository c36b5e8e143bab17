"""Inputs at the edges: one or two rows, one author for most rows, odd JSON lines."""
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adsight.operators import clustering, prices, reviews
from adsight.plans.review_segmentation import segment_reviews

LINES = ['{"price":"1"}', ' {"a":{}} ', '{"price":"1"} {"price":"2"}', '{"price":"1"}}', '{"a":1},{"b":2}', '{"a":1}],["x"', "[1]", "3", "", "{", "null",
         '{"a":1} x', '{"a":"}"}', '{"a":1}\t\r', '"end"', '{"a":1},"end"']


def _is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_a_line_counts_when_it_is_one_json_object(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no int, line string")
    found = {r.line_no: r.ok for r in prices.parse_lines(lines).select("line_no", F.col("doc").isNotNull().alias("ok")).collect()}
    assert found == {i: _is_object(x) for i, x in enumerate(LINES)}


def test_a_nested_price_is_neither_cleaned_nor_an_error(spark):
    lines = spark.createDataFrame([(1, '{"price":{"usd":1}}'), (2, '{"price":[1]}'), (3, '{"price":"$2"}'), (4, '{"price":null}')], "line_no int, line string")
    assert tuple(prices.price_cleaning_audit(lines).first()) == (1, 1)


def test_a_prolific_author_does_not_fill_one_partition(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 10 < 8, "busy").when(F.col("id") % 10 == 8, F.col("id").cast("string")).alias("user_id"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = reviews.user_review_counts(rows)
        largest = counted.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        found = {(r.user_id if r.user_id in (None, "busy") else "other", r.user_review_number) for r in counted.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert largest < 20000 / 3
    assert found == {("busy", 16000), ("other", 1), (None, 1)}


@pytest.mark.parametrize("n", [1, 2, 3])
def test_few_points_give_few_clusters(spark, n):
    points = spark.createDataFrame([(i, float(i), 2.0) for i in range(n)], "u int, a double, b double")
    laid = clustering.fit_layout(points, "u")
    fitted = clustering.fit_pipeline(laid, ["a", "b"], scale=True)
    assert len(fitted.centres) == n
    assert sorted(r.prediction for r in fitted.label(laid).collect()) == list(range(n))
    assert clustering.elbow_costs(fitted.model.transform(laid).drop("prediction"), "features", range(2, 5))[-1] == (4, 0.0)


def test_sweep_reports_the_cost_of_the_final_centres(spark):
    points = clustering.assembler(["a", "b"]).transform(spark.range(500).select((F.col("id") % 37).cast("double").alias("a"), F.sqrt("id").alias("b")))
    model = clustering.kmeans("features", 3, max_iter=1).fit(points)
    centres = [list(c) for c in model.clusterCenters()]
    expected = sum(min((r.a - x) ** 2 + (r.b - y) ** 2 for x, y in centres) for r in points.collect())
    assert clustering.elbow_costs(points, "features", range(3, 4), max_iter=1)[0][1] == pytest.approx(expected)


@pytest.mark.parametrize("keep", [0, 1, 40])
def test_reviews_with_departments_that_differ_in_case(spark, sf001, keep):
    complete = "price rlike '^[0-9]+$|^[0-9]+[.][0-9]+$' and rating is not null and text is not null and title is not null"
    base = spark.read.parquet(f"{sf001}/reviews.parquet").filter(complete + " and rating_number rlike '^[0-9]+$' and average_rating rlike '^[0-9.]+$'")
    rows = base.orderBy("review_id").limit(keep).withColumn("main_category", F.when(F.col("review_id") % 2 == 0, "Tools & Work").otherwise("tools & work"))
    found = segment_reviews(rows, os.path.join(tempfile.mkdtemp(), "out"))
    assert found.count() <= keep and (found.count() > 0) == (keep > 0)
