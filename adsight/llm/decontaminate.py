"""Find training documents that contain passages of benchmark items.

A *window* is ``SPAN`` consecutive words of an item; an item of fewer words is one
window.  Texts are compared by winnowing: of the k-grams in every stretch as long
as a window, the one with the smallest hash is the stretch's fingerprint.  Equal
stretches have equal fingerprints, so no shared window can be missed.  Where a
document's fingerprint occurs in the benchmark the hit is extended to whole
windows, and the passages found are compared word by word in a join.

A document carries its candidate passages as strings.  Copies of a passage are
therefore resolved once, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored
from adsight.llm.word_hashes import BASE, Words, grams, lowest, mixed, slices, words_of

#: Words of a window.
SPAN = 10
#: Words of a fingerprinted k-gram.
GRAM = 5
#: Bits of the filter that holds the benchmark's fingerprints and windows: 16 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 27
_FILTER_BUCKET = 8 * 4096
#: Windows in one Arrow batch, however long the text that they come from.
BATCH_WINDOWS = 1 << 16


def _prints(words: Words, span: int) -> np.ndarray:
    """Fingerprint of the ``span`` words from each word on."""
    gram = min(GRAM, span)
    return lowest(grams(words.hashes, gram), span - gram + 1)


def _slots(hashes: np.ndarray, span: int, salt: int) -> np.ndarray:
    """Places of hashes in the filter."""
    return mixed(hashes + np.uint64(2 * span + salt)) & np.uint64(FILTER_BITS - 1)


def _starts(words: Words, span: int) -> np.ndarray:
    """True for each word from which ``span`` words of its text follow."""
    at = np.arange(max(0, len(words.hashes) - span + 1))
    return at + span <= words.ends_of_text()[:len(at)]


def _windows(spans: tuple[int, ...] | None):
    """Arrow function: ``(key, text)`` to ``(key, span, at, print, words, slots)``, one row per window.

    ``spans`` None: the windows of benchmark items; else all windows of these lengths.
    """
    fields = [("span", pa.int32()), ("at", pa.int32()), ("print", pa.int64()), ("words", pa.string()), ("slots", pa.list_(pa.int64()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in slices(texts):
                words = words_of(texts.slice(a, b - a))
                counts = np.diff(words.first)
                for span in spans or range(1, SPAN + 1):
                    own = _starts(words, span)
                    if not spans and span < SPAN:
                        own &= np.repeat(counts, counts)[:len(own)] == span
                    starts = np.flatnonzero(own)
                    if not len(starts):
                        continue
                    all_prints, all_whole = _prints(words, span), grams(words.hashes, span)
                    for k in range(0, len(starts), BATCH_WINDOWS):
                        at = starts[k:k + BATCH_WINDOWS]
                        row = np.searchsorted(words.first, at, "right") - 1
                        prints = all_prints[at]
                        places = np.stack([_slots(prints, span, 0), _slots(all_whole[at], span, 1)], 1).astype(np.int64)
                        columns = [np.full(len(at), span, np.int32), (at - words.first[row]).astype(np.int32), prints.view(np.int64),
                                   [words.text(i, i + span) for i in at], list(places)]
                        yield pa.record_batch([batch.column(0).slice(a, b - a).take(pa.array(row)),
                                               *[pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)]],
                                              names=[batch.schema.names[0], *[n for n, _ in fields]])

    return run


WINDOW_COLUMNS = "span int, at int, print bigint, words string, slots array<bigint>"


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of benchmark items with the id (as a string) of an item that holds them."""
    keyed = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return keyed.mapInArrow(_windows(None), f"item string, {WINDOW_COLUMNS}").drop("at").distinct()


def _filter(windows: DataFrame) -> np.ndarray:
    """The benchmark's fingerprints and windows as a bitmap of fixed size."""
    place = F.col("slot") + 1
    parts = (windows.select(F.explode("slots").alias("slot"))
             .groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():  # at most FILTER_BITS / _FILTER_BUCKET rows of 4 KB
        start = (part - 1) * _FILTER_BUCKET // 8
        found[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _passages(spans: tuple[int, ...], shared):
    """Arrow function: add ``n_words`` and the candidate passages of each text."""
    def held(slots: np.ndarray) -> np.ndarray:
        return (shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def covered(words: Words) -> np.ndarray:
        """Marks +1 and -1 where windows in the benchmark begin and end, summed up."""
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        for span in spans:
            hits = np.flatnonzero(held(_slots(_prints(words, span), span, 0)) & _starts(words, span))
            whole = np.zeros(len(hits), np.uint64)
            for j in range(span):
                whole = whole * BASE + words.hashes[hits + j]
            hits = hits[held(_slots(mixed(whole), span, 1))]
            np.add.at(steps, hits, 1)
            np.add.at(steps, hits + span, -1)
        return np.cumsum(steps)[:-1] > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            counts, passages = [], []
            for a, b in slices(texts):
                words = words_of(texts.slice(a, b - a))
                counts.append(np.diff(words.first))
                found: list[dict[str, int]] = [{} for _ in range(b - a)]
                inside = covered(words)
                if inside.any():
                    borders = np.zeros(len(inside) + 1, bool)
                    borders[words.first[:-1]] = True
                    borders[1:-1] |= inside[1:] != inside[:-1]
                    borders[-1] = True
                    edges = np.flatnonzero(borders)
                    for s, e in zip(edges[:-1], edges[1:], strict=True):
                        if inside[s]:
                            own = found[int(np.searchsorted(words.first, s, "right")) - 1]
                            passage = words.text(s, e)
                            own[passage] = own.get(passage, 0) + 1
                passages += [list(x.items()) for x in found]
            out = [batch.column(n) for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*out, pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(passages, pa.map_(pa.string(), pa.int64()))],
                                  names=[*[n for n in batch.schema.names if n != "text"], "n_words", "passages"])

    return run





def _covered_words(starts: Column) -> Column:
    """Words under windows given as sorted ``(at, span)``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, w: F.struct(F.greatest(acc["end"], w["at"] + w["span"]).alias("end"),
                                (acc["n"] + F.greatest(F.lit(0), w["at"] + w["span"] - F.greatest(acc["end"], w["at"]))).alias("n")))["n"]


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its columns but the text, then what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside windows of the benchmark) and
    ``items`` (sorted ids, as strings, of the items with such windows).  Null and
    empty texts have no words; items without a word have no windows; items with a
    null id count as hits but are not listed.  Columns of ``docs`` named like the
    added ones are replaced.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(items, item_id, item_text), "benchmark-windows")
    spans = tuple(sorted(r[0] for r in windows.select("span").distinct().collect()))  # SPAN values at most
    shared = spark.sparkContext.broadcast(_filter(windows))

    kept = [c for c in docs.columns if c not in (text, "n_words", "n_hit", "items")]
    packed = numbered(docs.select(F.struct(*kept).alias("doc") if kept else F.lit(None).cast("int").alias("doc"), F.col(text).alias("text")))
    kind = packed.schema["doc"].dataType.simpleString()
    found = stored(packed.select("doc", "row", "text").mapInArrow(
        _passages(spans, shared), f"doc {kind}, row bigint, n_words bigint, passages map<string,bigint>"), "passages")

    # Every window names its passage, so passages go by a digest: naming them by their text would take the square of its length.
    shares = (found.filter(F.size("passages") > 0).select("row", F.explode("passages").alias("passage", "times"))
              .withColumn("mark", F.sha2("passage", 256)))
    exact = (shares.select("mark", "passage").distinct()
             .mapInArrow(_windows(spans or (SPAN,)), f"mark string, {WINDOW_COLUMNS}").drop("slots")
             .join(windows.drop("slots"), ["print", "span", "words"]))
    resolved = stored(exact.groupBy("mark").agg(
        _covered_words(F.sort_array(F.collect_set(F.struct("at", "span")))).alias("hit"),
        F.collect_set("item").alias("found")), "passage-items")
    by_row = shares.join(resolved, "mark").groupBy("row").agg(
        F.sum(F.col("times") * F.col("hit")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))).alias("items"))
    columns = [*(["doc.*"] if kept else []), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
               F.coalesce("items", F.array().cast("array<string>")).alias("items")]
    clean = found.filter(F.size("passages") == 0).withColumns({"n_hit": F.lit(None).cast("long"), "items": F.lit(None).cast("array<string>")})
    return clean.select(*columns).unionAll(found.filter(F.size("passages") > 0).join(by_row, "row", "left").select(*columns))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of a corpus with its benchmark table."""
    found = contamination(documents(spark, folder).select("doc_id", "text"), documents(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
