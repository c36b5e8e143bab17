"""A quality classifier that needs no labels.

Several rough heuristics vote on every document: good, bad or no opinion.
Expectation-maximisation estimates from their agreements how reliable each one is
and how likely each pattern of votes means a good document.  A linear model over
hashed words and word shapes learns these probabilities, and scores every document
by its text, also where most heuristics have no opinion.

All heuristics look at form, which toxic texts share with good ones.  One more
labeller therefore looks at wording: words that labelled toxic documents use and
others do not.  Its objection counts on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from adsight.llm.frames import documents, stored
from adsight.llm.word_hashes import grams, mixed, slices, words_of

GOOD, BAD, SILENT = 2, 1, 0
#: The model is fitted on about this many different texts, picked by a hash; votes are counted over all documents.
TRAINING_ROWS = 20_000
FEATURES = 1 << 16
ROUNDS = 50
#: Labelled documents, picked by a hash, from which toxic words are learnt at most (on average).
LABELLED_ROWS = 20_000
#: Toxic documents that must use a word, and their share of all labelled ones that do.
TOXIC_SUPPORT, TOXIC_SHARE = 5, 0.9
#: Words in a passage when looking for repeats.
PASSAGE = 8

BYTES = np.arange(256, dtype=np.uint8)
SPACES = np.isin(BYTES, list(b" \t\n\v\f\r"))
SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
STOPS = np.isin(BYTES, list(b".!?"))
CAPITALS = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
LETTERS = CAPITALS | (BYTES >= ord("a")) & (BYTES <= ord("z")) | (BYTES >= 0x80)
#: Bytes that begin a character, white space left out.
CHARACTERS = ~SPACES & ((BYTES < 0x80) | (BYTES >= 0xC0))
#: Tables for ``words_of``: words in lower case, lines, and shapes, where a letter is an ``a`` and a digit a ``0``.
WORDS = np.where(SPACES, 0, np.where(CAPITALS, BYTES + 32, BYTES)).astype(np.uint8)
LINES = np.where(BYTES == ord("\n"), 0, BYTES).astype(np.uint8)
SHAPES = np.where(SPACES, 0, np.where(LETTERS, ord("a"), np.where((BYTES >= ord("0")) & (BYTES <= ord("9")), ord("0"), BYTES))).astype(np.uint8)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "distinct_words", "stops", "marks", "capitals")


def labellers() -> dict[str, Column]:
    """Votes of the heuristics, over the counts in ``MEASURES``."""
    vote = lambda bad, good: F.when(bad, BAD).when(good, GOOD).otherwise(SILENT)
    share = lambda n, d: F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(d)), F.lit(0.0))
    symbols, repeats, lines = share("n_symbols", "word_chars"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    length = share("word_chars", "n_words")
    return {
        "few_words": vote(F.col("n_words") < 20, F.col("n_words") >= 60),
        "symbols": vote(symbols > 0.03, symbols == 0),
        "repeated_passages": vote(repeats > 0.25, (repeats == 0) & (F.col("n_words") >= 60)),
        "repeated_lines": vote(lines > 0.4, (lines == 0) & (F.col("n_lines") >= 3)),
        "word_length": vote((length > 9) | (length < 3), length.between(4, 7)),
        "marked_words": vote(F.col("marks") * 20 > F.col("n_words"), F.col("marks") == 0),
        "few_distinct_words": vote(F.col("distinct_words") < 0.3 * F.col("n_words"), F.col("distinct_words") > 0.5 * F.col("n_words")),
        "capitals": vote(F.col("capitals") * 4 > F.col("word_chars"), F.col("capitals") * 10 < F.col("word_chars")),
        "sentences": vote(F.col("stops") * 60 < F.col("n_words"), F.col("stops") * 25 > F.col("n_words")),
    }


def reliability(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of *good* for each pattern of votes, by expectation-maximisation.

    ``votes[p, l]`` is what labeller ``l`` says in pattern ``p``, which ``counts[p]``
    documents show.  Starts from the view that an objection is mostly right, as each
    heuristic sees only one kind of fault.  Silence says nothing either way.
    """
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    objects, speaks = votes == BAD, votes != SILENT
    for _ in range(ROUNDS):
        evidence = []
        for weight in (counts * good, counts * (1 - good)):
            rate = ((objects * weight[:, None]).sum(0) + 1) / ((speaks * weight[:, None]).sum(0) + 2)
            said = np.where(objects, np.log(rate), np.log(1 - rate)) * speaks
            evidence.append(np.log(weight.sum() + 1) + said.sum(1))
        good = 1 / (1 + np.exp(np.clip(evidence[1] - evidence[0], -50, 50)))
    return good


def weak_labels(counted: DataFrame) -> DataFrame:
    """``(votes, good)`` for each pattern of ``(votes, count)``, of which there are at most 3 to the power of the labellers."""
    patterns = counted.collect()
    spark, width = counted.sparkSession, len(labellers())
    votes = np.array([r.votes for r in patterns], int).reshape(-1, width)
    good = reliability(votes, np.array([r["count"] for r in patterns], float))
    return spark.createDataFrame([(v, float(g)) for v, g in zip(votes.tolist(), good, strict=True)], "votes array<int>, good double")


def _owners(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _within(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mixed(hashes ^ mixed(owners.astype(np.uint64) + np.uint64(1)))


def measures(texts: pa.Array) -> list[np.ndarray]:
    """The counts in ``MEASURES`` for a slice of texts without nulls."""
    words, lines = words_of(texts, WORDS), words_of(texts, LINES)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    at = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]

    def count(marked: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[first])

    def distinct(found) -> np.ndarray:
        owners = _owners(found.first)
        _, once = np.unique(_within(found.hashes, owners), return_index=True)
        return np.bincount(owners[once], minlength=len(texts))

    owners = _owners(words.first)
    starts = np.arange(max(0, len(owners) - PASSAGE + 1))
    starts = starts[owners[starts] == owners[starts + PASSAGE - 1]] if len(starts) else starts
    _, which, times = np.unique(_within(grams(words.hashes, PASSAGE)[starts], owners[starts]), return_inverse=True, return_counts=True)
    twice = starts[times[which] > 1]
    depth = np.zeros(len(owners) + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + PASSAGE, -1)
    marks = SYMBOLS[raw] & np.append(SPACES[raw[1:]], False)[:len(raw)]
    n_lines = np.diff(lines.first)
    return [np.diff(words.first), count(CHARACTERS[raw], at), count(SYMBOLS[raw], at), n_lines, n_lines - distinct(lines),
            count(np.cumsum(depth[:-1]) > 0, words.first), distinct(words), count(STOPS[raw], at), count(marks, at), count(CAPITALS[raw], at)]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, feature, value)`` of a slice of texts: hashed words and shapes, counts scaled to length 1 per text."""
    keys = []
    for salt, table in enumerate((WORDS, SHAPES)):
        found = words_of(texts, table)
        keys.append(_owners(found.first) * FEATURES + (mixed(found.hashes + np.uint64(salt)) % np.uint64(FEATURES)).astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text = keys // FEATURES
    length = np.sqrt(np.bincount(text, counts.astype(float) ** 2, minlength=len(texts)))
    return text, keys % FEATURES, counts / length[text]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(text)`` to the counts in ``MEASURES``."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in measures(batch.column("text").slice(a, b - a))], names=list(MEASURES))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(text)`` to its counts, features and their values."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.column("text").slice(a, b - a)
            text, feature, value = hashed_words(part)
            first = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
            yield pa.record_batch([*[pa.array(x, pa.int64()) for x in measures(part)], pa.ListArray.from_arrays(first, pa.array(feature, pa.int32())),
                                   pa.ListArray.from_arrays(first, pa.array(value, pa.float64()))], names=[*MEASURES, "found", "values"])


def fit(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float] | None:
    """Weights of the features and the intercept; None when there are no documents or all look alike."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts, voted = ", ".join(f"{m} bigint" for m in MEASURES), F.array(*labellers().values()).alias("votes")
    votes = stored(texts.mapInArrow(_measured, counts).groupBy(voted).agg(F.count(F.lit(1)).alias("count")), "quality-votes")
    total = votes.agg(F.sum("count")).first()[0]
    if not total:
        return None
    share = min(1.0, training_rows / total) * (1 << 20)
    # Copies share a hash, so without this step one picked text with many copies would fill the sample.
    sample = texts.withColumn("hash", F.xxhash64("text")).filter(F.pmod("hash", F.lit(1 << 20)) < share).dropDuplicates(["hash"])
    examples = sample.select("text").mapInArrow(_examples, f"{counts}, found array<int>, values array<double>")
    vector = F.udf(lambda found, values: Vectors.sparse(FEATURES, found, values), VectorUDT())
    labelled = examples.select(voted, vector("found", "values").alias("features")).join(F.broadcast(weak_labels(votes)), "votes")
    rows = stored(labelled.select("features", (F.col("good") >= 0.5).cast("double").alias("label"),
                                  F.abs(2 * F.col("good") - 1).alias("weight")), "quality-training")
    if rows.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25).fit(rows)
    return model.coefficients.toArray(), model.intercept


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(text, toxic)`` to ``(word, toxic, n)``: texts of either kind that use a word."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for a, b in slices(batch.column("text")):
            words = words_of(batch.column("text").slice(a, b - a))
            owners = _owners(words.first)
            _, once = np.unique(_within(words.hashes, owners), return_index=True)
            for kind in (True, False):
                used, n = np.unique(words.hashes[once[toxic[a:b][owners[once]] == kind]], return_counts=True)
                yield pa.record_batch([pa.array(used.view(np.int64)), pa.array(np.full(len(used), kind)), pa.array(n, pa.int64())], names=["word", "toxic", "n"])


def toxic_words(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", labelled_rows: int = LABELLED_ROWS) -> np.ndarray:
    """Hashes of the words that mark a text as toxic, learnt from ``labels (key, toxic)``; null labels and keys are left out."""
    known = labels.select(key, F.col("toxic").cast("boolean").alias("toxic")).dropna()
    share = min(1.0, labelled_rows / max(1, known.count())) * (1 << 20)
    picked = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share)
    examples = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(picked), key).select("text", "toxic")
    n = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    words = examples.mapInArrow(_uses, "word bigint, toxic boolean, n bigint").groupBy("word").agg(n(True).alias("bad"), n(False).alias("fine"))
    telling = words.filter((F.col("bad") >= TOXIC_SUPPORT) & (F.col("bad") >= TOXIC_SHARE * (F.col("bad") + F.col("fine")))).select("word")
    return np.sort(telling.toArrow()["word"].to_numpy().view(np.uint64))


def score(docs: DataFrame, text: str = "text", toxic: np.ndarray | None = None) -> DataFrame:
    """Add ``quality`` (probability of a good document), ``toxic`` and ``kept`` (a quality of 0.5 or more, and not toxic).

    ``toxic`` holds the hashes of toxic words; without them no text is toxic.  Texts
    without words score 0.  When nothing can be learnt, all others score 1.  Columns of
    these names are replaced.  A text of any length is scored as a whole.
    """
    docs, model = docs.drop("quality", "toxic", "kept"), fit(docs, text)
    marked = np.zeros(0, np.uint64) if toxic is None else toxic

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).fill_null("")
            for a, b in slices(texts):
                owner, feature, value = hashed_words(texts.slice(a, b - a))
                weights, intercept = model or (np.zeros(FEATURES), np.inf)
                sums = np.bincount(owner, weights[feature] * value, minlength=b - a) + intercept
                quality = np.where(np.bincount(owner, minlength=b - a) > 0, 1 / (1 + np.exp(-sums)), 0.0)
                words = words_of(texts.slice(a, b - a))
                insults = np.bincount(_owners(words.first)[np.isin(words.hashes, marked)], minlength=b - a) > 0
                yield pa.record_batch([*[c.slice(a, b - a) for c in batch.columns], pa.array(quality), pa.array(insults)],
                                      names=[*batch.schema.names, "quality", "toxic"])

    schema = StructType([*docs.schema.fields, StructField("quality", DoubleType()), StructField("toxic", BooleanType())])
    return docs.mapInArrow(scored, schema).withColumn("kept", (F.col("quality") >= 0.5) & ~F.col("toxic"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its wording is toxic."""
    docs = documents(spark, folder).select("doc_id", "text")
    return score(docs, toxic=toxic_words(docs, documents(spark, folder, "labels"))).drop("text")
