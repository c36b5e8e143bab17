import math
import random

from pyspark.sql import functions as F

from adsight.operators.ordering import kth_smallest, top_n, with_positions


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 400)) / 4 for _ in range(5000)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(16)
    ordered = sorted(v for v in values if v is not None)
    for rank in (1, 2, 2500, 4999, 5000):
        row = kth_smallest(df, "v", lambda n, r=rank: F.lit(r)).collect()[0]
        assert row["v"] == ordered[rank - 1] and row["n"] == 5000
    median = kth_smallest(df, "v", lambda n: F.ceil(n / F.lit(2))).collect()[0]
    assert median["v"] == ordered[math.ceil(5000 / 2) - 1]


def test_weighted_running_totals(spark):
    df = spark.createDataFrame([(k, w) for k, w in zip(range(100), range(1, 101))], "k long, w long").repartition(7)
    got = sorted((r.k, r.total) for r in with_positions(df, [F.col("k").asc()], "total", "w").collect())
    expected, acc = [], 0
    for k in range(100):
        acc += k + 1
        expected.append((k, acc))
    assert got == expected


def test_top_n_numbers_rows(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).alias("g"), "id").repartition(5)
    got = [(r.position, r.id) for r in top_n(df, [F.col("id").desc()], 3).orderBy("position").collect()]
    assert got == [(1, 999), (2, 998), (3, 997)]
