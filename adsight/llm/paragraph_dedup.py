"""Find paragraphs that repeat across (or within) documents, edited ones included.

Every line of ``MIN_WORDS`` words or more is a paragraph.  MinHash signatures over
its word shingles are cut into bands; paragraphs that agree on a band are compared
by exact Jaccard similarity of their shingles.  Of each connected group all
paragraphs but the first are to be removed.

Passages also repeat inside longer lines and across short ones.  For these, every run
of ``WINDOW`` words is a paragraph whose signature is its smallest shingle hash.
Neighbouring runs mostly share it, which leaves one signature for about every 23 words.
Where two texts have a run in common, they have this shingle in common, and ``PASSAGE``
words that begin or end with it.  So these words are the key that passages are joined
by, and every shared run of ``WINDOW`` words is found, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored
from adsight.llm.near_dedup import GRAM, labelled_shingles, linked_groups, narrow, text_keys
from adsight.llm.word_hashes import BASE, Words, grams, mixed, slices, words_of

MIN_WORDS = 40
SIMILARITY = 0.8
#: A pair of similarity 0.8 agrees on one of 10 bands of 3 hashes with a probability of 99.9 %.
BANDS, BAND_ROWS = 10, 3
#: Words of a run that is found wherever it stands, and of the passages reported for it.
WINDOW, PASSAGE = 50, 25


def _bands(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band hashes of texts that all have shingles, one row per text."""
    out = []
    for band in range(BANDS):
        key = np.full(len(first) - 1, band + 1, np.uint64)
        for row in range(BAND_ROWS):
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * (band * BAND_ROWS + row) + 3) | 1) & (1 << 64) - 1)
            key = mixed(key + np.minimum.reduceat(values * factor, first[:-1]))
        out.append(key)
    return np.stack(out, 1).view(np.int64)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, text)`` to one row per paragraph with its place, signature and shingles."""
    for batch in batches:
        texts = batch.column("text")
        for i in range(0, len(batch), 1000):
            rows, starts, lines = [], [], []
            for row, text in enumerate(texts.slice(i, 1000).to_pylist(), i):
                at = 0
                for line in (text or "").split("\n"):
                    if len(line) >= 2 * MIN_WORDS - 1:
                        rows.append(row)
                        starts.append(at)
                        lines.append(line)
                    at += len(line) + 1
            found = pa.array(lines, pa.string())
            for a, b in slices(found):
                words = words_of(found.slice(a, b - a))
                long = np.flatnonzero(np.diff(words.first) >= MIN_WORDS)
                if not len(long):
                    continue
                values, first = labelled_shingles(words)
                keep = np.repeat(np.diff(words.first) >= MIN_WORDS, np.diff(first))
                values, first = values[keep], np.concatenate([[0], np.cumsum(np.diff(first)[long])])
                at = long + a
                yield pa.record_batch([
                    batch.column("doc").take(pa.array([rows[k] for k in at])), pa.array([starts[k] for k in at], pa.int32()),
                    pa.array([starts[k] + len(lines[k]) for k in at], pa.int32()), text_keys(values, first),
                    pa.array(np.diff(first), pa.int32()), pa.array(list(_bands(values, first)), pa.list_(pa.int64())), narrow(values, first),
                ], names=["doc", "start", "stop", "same", "n", "bands", "content"])


def passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of the ``PASSAGE`` words on either side of each run's smallest shingle."""
    hashes, reach = grams(words.hashes, GRAM), WINDOW - GRAM + 1
    if len(hashes) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # The low bits name the place, so that minima tell where they stand and ties go to the first.
    bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    low, width = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    count = len(hashes) - reach + 1
    low = np.minimum(low[:count], low[reach - width:][:count])
    stop = words.ends_of_text()
    at = np.unique(low[np.arange(count) + WINDOW <= stop[:count]] & bits).astype(np.int64)
    begin = np.repeat(words.first[:-1], np.diff(words.first))
    start = np.concatenate([at[at + PASSAGE <= stop[at]], (at + GRAM - PASSAGE)[at + GRAM - PASSAGE >= begin[at]]])
    text = np.searchsorted(words.first, start, "right") - 1
    values = np.zeros(len(start), np.uint64)
    for j in range(PASSAGE):
        values = values * BASE + words.hashes[start + j]
    values = mixed(values)
    # A text that goes on repeating a few words has a smallest shingle at each of them: one passage in a row is enough.
    block = (start - words.first[text]) // PASSAGE
    order = np.lexsort((start, block, values, text))
    keys = np.stack([text, values.view(np.int64), block])[:, order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
    kept = np.sort(order[new])
    return text[kept], start[kept], values[kept]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, text)`` to one row per passage with its place and hash."""
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for a, b in slices(texts):
            own = texts.slice(a, b - a)
            words = words_of(own)
            text, start, same = passages(words)
            if not len(text):
                continue
            points = np.zeros(len(words.folded) + 1, np.int32)  # code points before each byte
            np.cumsum((words.folded & 0xC0) != 0x80, out=points[1:])
            before = np.concatenate([[0], np.cumsum(pc.utf8_length(own).to_numpy())])[text]
            yield pa.record_batch([
                batch.column("doc").take(pa.array(text + a)), pa.array(points[words.starts[start]] - before, pa.int32()),
                pa.array(points[words.ends[start + PASSAGE - 1]] - before, pa.int32()), pa.array(same.view(np.int64)),
            ], names=["doc", "start", "stop", "same"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with an exact Jaccard similarity of ``SIMILARITY`` or more."""
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
            a, b = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            both = len(np.intersect1d(a, b))
            kept.append(both >= SIMILARITY * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _packed(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text"))


def _repeated(placed: DataFrame, order: str, name: str) -> DataFrame:
    """``(doc, start, stop, class, removed)`` for the rows of ``placed`` whose class has several."""
    leading = F.struct(F.col("doc")[order].isNull().alias("none"), F.col("doc")[order].alias("order"), "start", "row")
    groups = stored(placed.groupBy("class").agg(F.count(F.lit(1)).alias("size"), F.min(leading).alias("first"))
                    .filter("size > 1").select("class", F.col("first.row").alias("first")), name)
    return placed.join(groups.hint("merge"), "class").select("doc", "start", "stop", "class", (F.col("row") != F.col("first")).alias("removed"))


def repeated_lines(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``(doc, start, stop, class, removed)`` for every line of ``MIN_WORDS`` words or more that has a copy, edited or not.

    ``doc`` holds the columns of the document but its text; ``start`` and ``stop``
    count code points.  ``removed`` is false for the first paragraph of a group by
    ``order`` (nulls last) and place.  Null, empty and short texts have no paragraphs.
    """
    packed = _packed(docs, text)
    kind = packed.schema["doc"].dataType.simpleString()
    found = stored(numbered(packed.mapInArrow(
        _paragraphs, f"doc {kind}, start int, stop int, same bigint, n int, bands array<bigint>, content binary")), "paragraphs")
    classes = stored(linked_groups(found, _similar, lambda shingles: shingles), "paragraph-classes")
    return _repeated(found.join(classes, "same").select("row", "doc", "start", "stop", "class"), order, "repeated-classes")


def repeated_passages(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``(doc, start, stop, class, removed)`` for passages of ``PASSAGE`` words that occur more than once, as ``repeated_lines``.

    Passages overlap.  Together they lie in every run of ``WINDOW`` words that two
    texts share; shorter runs are found where they happen to hold one.  Equal rows of
    ``docs`` are copies of each other, and texts of any length are read to their end.
    """
    packed = _packed(docs, text)
    found = stored(numbered(packed.mapInArrow(
        _passages, f"doc {packed.schema['doc'].dataType.simpleString()}, start int, stop int, same bigint")), "passages")
    return _repeated(found.withColumnRenamed("same", "class"), order, "repeated-passages")


def repeated_paragraphs(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``repeated_lines`` and ``repeated_passages`` of ``docs``; ``whole_line`` tells them apart."""
    lines, parts = repeated_lines(docs, text, order), repeated_passages(docs, text, order)
    return lines.withColumn("whole_line", F.lit(True)).unionAll(parts.withColumn("whole_line", F.lit(False)))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated paragraphs of all documents."""
    return repeated_paragraphs(documents(spark, folder).select("doc_id", "text")).select("doc.doc_id", "start", "stop", "class", "removed", "whole_line")
