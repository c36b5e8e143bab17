"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that the next
one reads back from Parquet.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm import bpe, decontaminate, near_dedup, quality_rules, secret_scan
from adsight.llm.frames import documents, numbered, stored


def _by_text(docs: DataFrame) -> DataFrame:
    """``(doc, text_mark)``: whole rows, and a hash by which what was found out about their text is joined to them."""
    return docs.select(F.struct("*").alias("doc"), F.md5(F.coalesce("text", F.lit(""))).alias("text_mark"))


def keep_usual(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose measures are usual for their language and source; null and empty texts go.

    Texts are measured twice, for the limits and for the verdicts, which is cheaper than storing them in between.
    """
    measured = quality_rules.measure(docs.select(F.struct("*").alias("doc"), "text", "lang", "source"))
    limits = stored(quality_rules.learn_thresholds(measured), "quality-limits")
    return quality_rules.judge(measured, limits).filter("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, that with the smallest id; texts without words all stay."""
    rows = stored(numbered(docs.select(F.struct("*").alias("doc")), "number"), "numbered-documents")
    found = near_dedup.near_duplicates(rows.select("number", "doc.doc_id", "doc.text"))
    spare = stored(found.filter(~F.col("kept")).select("doc.number"), "spare-documents")
    return rows.join(spare, "number", "left_anti").select("doc.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item; null and empty texts hold none."""
    marked = _by_text(docs)
    found = decontaminate.contamination(marked.select("text_mark", "doc.text"), documents(spark, folder, "benchmark"))
    hit = stored(found.filter("n_hit > 0").select("text_mark").distinct(), "contaminated-texts")
    return marked.join(hit, "text_mark", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking credentials masked and ``n_chars``, if there is one, brought up to date where text changed.

    Null and empty texts stay as they are.
    """
    marked = _by_text(docs)
    found = secret_scan.secrets(marked.select("text_mark", "doc.text", "doc.source", "doc.doc_id"), keep=["text_mark"])
    live = stored(found.filter(F.exists("secrets", lambda s: s["live"])).groupBy("doc.text_mark").agg(F.first("secrets").alias("secrets")), "live-secrets")
    joined = marked.join(live, "text_mark", "left")
    changed, text = F.col("secrets").isNotNull(), secret_scan.redacted(F.col("doc.text"), F.col("secrets"))
    masked = {"text": text}
    if "n_chars" in docs.columns:
        masked["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[F.when(changed, masked[c]).otherwise(F.col("doc")[c]).alias(c) if c in masked else F.col("doc")[c].alias(c)
                           for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its id, language and source; null and empty texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), path)
    return encoded.select("doc.*", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality_rules", keep_usual),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
