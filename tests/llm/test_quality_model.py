import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adsight.llm import quality_model as model
from support import data_root


def test_reliable_labellers_outweigh_a_noisy_one():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.7
    votes = np.stack([np.where(rng.random(4000) < p, truth, ~truth) for p in (0.95, 0.9, 0.9, 0.55)], 1) + 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    good = dict(zip(map(tuple, patterns), model.reliability(patterns, counts), strict=True))
    right = np.mean([(good[tuple(v)] > 0.5) == t for v, t in zip(votes, truth, strict=True)])
    assert right > 0.95
    assert (good[2, 2, 2, 1] > 0.5) and (good[1, 1, 1, 2] < 0.5)


def test_scores_agree_with_held_out_labels(spark, sf01):
    found = model.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet").selectExpr("doc_id", "quality as label"), "doc_id")
    assert found.filter("toxic and kept").isEmpty()
    fine = found.drop("toxic").join(spark.read.parquet(f"{sf01}/labels.parquet").filter("toxic = 0").select("doc_id"), "doc_id")
    kept = {r.label: r.kept for r in fine.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97
    assert kept[0] < 0.05


def test_toxic_wording_is_found_in_documents_whose_labels_were_not_seen(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen = F.xxhash64("doc_id") % 2 == 0
    found = model.score(docs.select("doc_id", "text"), toxic=model.toxic_words(docs, labels.filter(seen)))
    held_out = found.select("doc_id", "kept").join(labels.filter(~seen), "doc_id")
    rate = lambda rows: rows.agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert rate(held_out.filter("toxic = 1")) < 0.15
    assert rate(held_out.filter("toxic = 0 and quality = 1")) > 0.97


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, " "), (3, "fine text")], "doc_id int, text string")
    assert {r.doc_id: r.kept for r in model.score(docs).collect()} == {1: False, 2: False, 3: True}
    assert model.score(docs.limit(0)).isEmpty()


def test_counts_agree_with_plain_python():
    passage = "one two three four five six seven eight nine"
    texts = ["", "A b. # c\nA b. # c\n\nd", f"{passage} x {passage}", "Été ends!", f"{passage}\n"]
    found = dict(zip(model.MEASURES, model.measures(pa.array(texts)), strict=True))
    assert found["n_words"].tolist() == [len(t.split()) for t in texts]
    assert found["word_chars"].tolist() == [len("".join(t.split())) for t in texts]
    assert found["distinct_words"].tolist() == [len(set(t.lower().split())) for t in texts]
    assert found["n_lines"].tolist() == [sum(map(bool, t.split("\n"))) for t in texts]
    assert found["n_dup_lines"].tolist() == [0, 1, 0, 0, 0]
    assert found["n_repeat_words"].tolist() == [0, 0, 18, 0, 0]
    assert found["n_symbols"].tolist() == found["marks"].tolist() == [0, 2, 0, 0, 0]
    assert found["stops"].tolist() == [0, 2, 0, 1, 0]
    assert found["capitals"].tolist() == [0, 2, 0, 0, 0]


def test_columns_of_the_same_names_are_replaced_and_others_kept(spark):
    docs = spark.createDataFrame([(1, "fine text", "x", 7), (1, "fine text", "x", 7)], "features int, text string, quality string, votes int")
    found = model.score(docs)
    assert found.columns == ["features", "text", "votes", "quality", "toxic", "kept"]
    assert [tuple(r) for r in found.collect()] == [(1, "fine text", 7, 1.0, False, True)] * 2
