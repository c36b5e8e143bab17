"""Draw the documents that look most like a target collection.

Importance resampling on hashed n-grams: every run of 1 to ``LONGEST`` words is a
feature, hashed into ``BUCKETS`` buckets.  A bucket gains by how much more often
the target texts fill it than the corpus does.  The mean gain of its features is a
document's weight, and the documents with the highest weight plus Gumbel noise are
drawn, which is sampling without replacement in proportion to ``exp(weight)``.

To find the n-grams, everything between words becomes a single space; an
overlapped regular-expression scan then yields the span of every run of words,
ready to be hashed as it stands.  Hashes are kept as two bytes a feature, so the
second pass reads these and not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored
from adsight.llm.word_hashes import FOLDED, slices
from adsight.operators.ordering import with_positions

#: Words of the longest feature.
LONGEST = 2
BUCKETS = 10_000
#: Shortest document that may be drawn, in words.
MIN_WORDS = 20
#: Percentage of these that is drawn.
DRAWN = 25
SEED = 7
#: A-Z as a-z, and a space for every byte that is not part of a word.
SPACED = bytes(x or 0x20 for x in FOLDED.tolist())
#: For each length: a run of words between borders, which a space or an end of the text marks.
RUNS = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % n) for n in range(LONGEST)]


def feature_hashes(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the checksum of every run of words, repeats included."""
    spaced = b" ".join(text.translate(SPACED).split())
    found = [np.fromiter((crc32(m[0]) for m in run.finditer(spaced, overlapped=True)), np.uint32) for run in RUNS]
    return len(found[0]), np.concatenate(found)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, doc, text)`` to ``(row, doc, n_words, buckets)``."""
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for a, b in slices(texts):
            found = [feature_hashes(x) for x in texts.slice(a, b - a).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([
                batch.column("row").slice(a, b - a), batch.column("doc").slice(a, b - a), pa.array([n for n, _ in found], pa.int64()),
                pa.array([(hashes % BUCKETS).astype(np.uint16).tobytes() for _, hashes in found], pa.binary()),
            ], names=["row", "doc", "n_words", "buckets"])


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(bucket, n)``: how often a task's texts fill each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for own in batch.column("buckets"):
            counts += np.bincount(np.frombuffer(own.as_py(), np.uint16), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """Features per bucket over all texts: ``BUCKETS`` numbers, whatever the corpus holds."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in hashed.select("buckets").mapInArrow(_filled, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed shares, target over corpus, in thousandths rounded down."""
    ratio = ((target + 1.0) * (corpus.sum() + float(BUCKETS))) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(gains: np.ndarray):
    """Arrow function: ``(row, doc, n_words, buckets)`` to ``(row, doc, n_words, n_features, weight)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column("buckets")]
            yield pa.record_batch([
                *[batch.column(c) for c in ("row", "doc", "n_words")], pa.array([len(x) for x in own], pa.int64()),
                pa.array([int(gains[x].sum()) // max(1, len(x)) for x in own], pa.int64()),
            ], names=["row", "doc", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Noise in thousandths, the same for a key in every run."""
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS,
              drawn: int = DRAWN, seed: int = SEED) -> DataFrame:
    """``(doc, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    ``doc`` holds the columns of the row but its text.  ``rank`` counts the drawn
    documents from 1, the highest score first; it is null for the others.  Of the
    rows with ``min_words`` or more, ``drawn`` percent are drawn; ties go to the
    smaller ``key`` (a null one last), then to the earlier row.  Null and empty texts have no
    features, weigh 0 and are never drawn where ``min_words`` is positive; a null key
    gets the noise of an empty one.  ``target`` needs a column named ``text`` only.
    """
    def hashed(df: DataFrame, name: str) -> DataFrame:
        doc = df.schema["doc"].dataType.simpleString()
        return stored(df.select("row", "doc", "text").mapInArrow(_hashed, f"row bigint, doc {doc}, n_words bigint, buckets binary"), name)

    rows = numbered(docs.select(F.struct(F.col(key).alias("key"), F.struct(*[c for c in docs.columns if c != text]).alias("own")).alias("doc"),
                                F.col(text).alias("text")))
    corpus = hashed(rows, "corpus-features")
    wanted = hashed(numbered(target.select(F.lit(0).alias("doc"), "text")), "target-features")
    gains = bucket_gains(bucket_counts(corpus), bucket_counts(wanted))
    kind = corpus.schema["doc"].dataType.simpleString()
    weighed = corpus.mapInArrow(_weighed(gains), f"row bigint, doc {kind}, n_words bigint, n_features bigint, weight bigint").withColumn(
        "score", F.col("weight") + gumbel_noise(F.coalesce(F.col("doc.key").cast("string"), F.lit("")), seed))
    weighed = stored(weighed, "weighed-documents")

    fit = weighed.filter(F.col("n_words") >= min_words)
    placed = with_positions(fit, [F.col("score").desc(), F.col("doc.key").asc_nulls_last(), F.col("row").asc()], "rank")
    quota = fit.count() * drawn // 100
    columns = [F.col("doc.own").alias("doc"), "n_words", "n_features", "weight", "score"]
    return placed.select(*columns, F.when(F.col("rank") <= quota, F.col("rank")).alias("rank")).unionAll(
        weighed.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and draw of every document, towards the texts of the benchmark table."""
    found = resampled(documents(spark, folder).select("doc_id", "text"), documents(spark, folder, "benchmark").select("text"))
    return found.select("doc.doc_id", "n_features", "weight", "score", "rank")
