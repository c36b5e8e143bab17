"""Remove passages that an earlier document already holds, to the byte.

A byte goes if it lies in a string of ``SPAN`` bytes that also occurs in a document
with a smaller id.  Strings are judged on the input, not on what is left of it.

Suffix arrays find them.  As no single one can hold a corpus, texts are first cut so
that equal strings meet.  Every string of ``SPAN`` bytes has an anchor, the one of its
``GRAM``-byte parts with the smallest hash, which equal strings share.  Neighbouring
strings with the same anchor form a *stretch* of at most ``2 * SPAN - GRAM`` bytes.

1. Tasks read the texts and deal their stretches into buckets by the anchor's hash,
   as packed hashes.  There, a stretch that an earlier document has as a whole is
   removed at once.  One whose anchor also occurs in a different stretch has to be
   compared; most anchors are unique and end here.
2. The stretches to compare are read from the texts and gathered by anchor in blocks.
   For each block a suffix array is built in two stages: only suffixes smaller than
   their successors are sorted directly, the others follow from these in a scan of
   the buckets by first byte.  Neighbours with ``SPAN`` bytes in common are equal
   strings, and all but those of the earliest document are removed.
3. An anchor may stand at the edge of a passage that very many documents share, with
   another continuation in each.  The strings of such crowded anchors are hashed one
   by one and grouped, which never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, stored
from adsight.llm.word_hashes import BASE, mixed, slices

#: Shortest repeated string, in bytes.
SPAN = 50
#: Bytes of an anchor.
GRAM = 16
#: Bytes of text handled at once; longer texts are cut for finding stretches, with an overlap.
CHUNK = 2 << 20
#: Bytes of text whose stretches make up one bucket, on average.
BUCKET = 16 << 20
#: Different stretches of one anchor that a chunk sends to its bucket; where there are more, all but one go on to be compared.
LOCAL = 16
#: Stretches of one anchor that are compared in one suffix array.
CROWD = 4096
#: Bytes of stretches in one suffix array.
BLOCK = 1 << 18
OPEN, REMOVED, COMPARED, CROWDED = range(4)
_PLACE = [("id", np.int64), ("mark", np.int32), ("start", np.int32), ("length", np.uint8)]
_STRETCH = [("anchor", np.uint64), ("content", np.uint64), *_PLACE, ("kind", np.uint8)]
_VERDICT = "id bigint, mark int, start int, length int, anchor bigint"


def _ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, end to end, and where each ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)), at[1:] - at[0]


def stretches(raw: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Place, anchor hash and content hash of every stretch of texts that lie end to end."""
    count = len(raw) - SPAN + 1
    if count <= 0:
        return {"at": np.zeros(0, np.int64), "length": np.zeros(0, np.int64), "anchor": np.zeros(0, np.uint64), "content": np.zeros(0, np.uint64)}
    grams, width, factor = raw.astype(np.uint64) + np.uint64(1), 1, int(BASE)
    while width < GRAM:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        width, factor = 2 * width, factor * factor & (1 << 64) - 1
    hashes = mixed(grams)
    # The low bits name the place, so that minima tell where they stand and ties go to the first.
    bits = np.uint64((1 << (CHUNK * 2).bit_length()) - 1)
    low, width, reach = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64), 1, SPAN - GRAM + 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    anchors = (np.minimum(low[:count], low[reach - width:][:count]) & bits).astype(np.int64)
    inside = np.ones(count, bool)
    for end in ends.tolist():
        inside[max(0, end - SPAN + 1):end] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return stretches(raw[:0], ends[:0])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors[at]) != 0) | (np.diff(at) != 1)]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    length = last - first + SPAN
    content = length.astype(np.uint64)
    for part in (first, first + (length - 2 * GRAM) // 2, first + length - 2 * GRAM):  # together they cover the stretch
        content = mixed(content * BASE + grams[part] * np.uint64(factor) + grams[part + GRAM])
    return {"at": first, "length": length, "anchor": hashes[anchors[first]], "content": content}


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _judged(found: np.ndarray, local: bool) -> np.ndarray:
    """Kind of each open stretch, as far as those at hand tell.

    A copy of an earlier document's stretch is ``REMOVED``.  In a bucket, the others
    are ``COMPARED`` if their anchor has several contents, else ``OPEN``: unique.  In a
    chunk (``local``) they stay ``OPEN``, unless an anchor has more than ``LOCAL``
    contents: then one is ``CROWDED`` and the rest ``COMPARED``.
    """
    order = np.lexsort((found["id"], found["content"], found["anchor"]))
    anchor, content, ids = (found[c][order] for c in ("anchor", "content", "id"))
    same, group = _runs(anchor, content), _runs(anchor)
    sizes = np.diff(np.append(same, len(order)))
    later = ids > np.repeat(ids[same], sizes)
    contents = np.diff(np.append(np.searchsorted(same, group), len(same)))
    members = np.diff(np.append(group, len(order)))
    kind = np.full(len(order), OPEN, np.uint8)
    if local:
        crowded = contents > LOCAL
        kind[np.repeat(crowded, members)] = COMPARED
        kind[group[crowded]] = CROWDED
    elif len(order):
        kind[np.repeat((contents > 1) | np.logical_or.reduceat(found["kind"][order] == CROWDED, group), members)] = COMPARED
    kind[later] = REMOVED
    out = np.empty_like(kind)
    out[order] = kind
    return out


def _dealt(buckets: int):
    """Arrow function: ``(id, mark, text)`` to packed stretches per bucket."""
    def packed(found: np.ndarray) -> pa.RecordBatch:
        found["kind"] = _judged(found, True)
        # What is decided already may go anywhere, so that no bucket gets all copies.
        spread = np.where((found["kind"] == OPEN) | (found["kind"] == CROWDED), found["anchor"], mixed(found["content"] + found["id"].astype(np.uint64)))
        bucket = ((spread >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        begins = _runs(bucket[order])
        parts = np.split(order, begins[1:])
        columns = [pa.array([found[c][p].tobytes() for p in parts], pa.binary()) for c, _ in _STRETCH]
        return pa.record_batch([pa.array(bucket[order[begins]], pa.int32()), *columns], names=["bucket", *[c for c, _ in _STRETCH]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            for a, b in slices(batch.column("text")):
                raw, ends = _ends(batch.column("text").slice(a, b - a))
                for begin in range(0, len(raw), CHUNK):
                    part = raw[begin:begin + CHUNK + SPAN - 1]
                    own = stretches(part, ends[(ends > begin) & (ends <= begin + len(part))] - begin)
                    if len(own["at"]):
                        at = own["at"] + begin
                        row = np.searchsorted(ends, at, "right")
                        found = np.zeros(len(at), _STRETCH)
                        found["anchor"], found["content"], found["length"] = own["anchor"], own["content"], own["length"]
                        found["id"], found["mark"] = ids[a + row], marks[a + row]
                        found["start"] = at - np.concatenate([[0], ends])[row]
                        yield packed(found)

    return run


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed stretches, sorted by bucket, to those that are removed (without ``anchor``) or to be compared."""
    def verdicts(rows: list[dict]) -> pa.RecordBatch:
        found = np.concatenate([np.rec.fromarrays([np.frombuffer(r[c], t) for c, t in _STRETCH], dtype=np.dtype(_STRETCH)) for r in rows])
        undecided = (found["kind"] == OPEN) | (found["kind"] == CROWDED)
        found["kind"][undecided] = _judged(found[undecided], False)
        found = found[found["kind"] != OPEN]
        return pa.record_batch([pa.array(found["id"]), pa.array(found["mark"]), pa.array(found["start"]), pa.array(found["length"].astype(np.int32)),
                                pa.array(found["anchor"].view(np.int64), mask=found["kind"] == REMOVED)], names=["id", "mark", "start", "length", "anchor"])

    rows: list[dict] = []
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield verdicts(rows)
                rows = []
            rows.append(row)
    if rows:
        yield verdicts(rows)


def suffix_order(text: np.ndarray, depth: int = SPAN) -> np.ndarray:
    """Suffixes of ``text`` sorted by their first ``depth`` bytes; the last byte must be 0.

    Stage one sorts the suffixes that are smaller than their successor.  Stage two
    goes through the buckets by first byte in rising order: once all smaller suffixes
    stand, the predecessors of these that are larger fall into their buckets in order.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16)))
    change = np.append(np.flatnonzero(step), n - 1)  # equal bytes take the type of the first change after them
    smaller = np.repeat(np.append(step, 1)[change] > 0, np.diff(change, prepend=-1))
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct].view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        found = [*induced[byte]]
        run = np.concatenate(found) if found else direct[:0]
        while len(run):  # runs of this byte, one longer each time
            run = run[run > 0] - 1
            run = run[text[run] == byte]
            found.append(run)
        done = np.concatenate([*found, direct[edges[byte]:edges[byte + 1]]])
        out.append(done)
        before = done[done > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        at = np.cumsum(np.bincount(first, minlength=256))
        for larger in np.unique(first).tolist():
            induced[larger].append(before[at[larger - 1]:at[larger]])
    return np.concatenate(out)


def repeated_strings(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, stop)``: runs of strings of ``SPAN`` bytes that a text with a smaller id holds too."""
    text = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)  # 0xFF is in no UTF-8 text; it becomes 0
    ends = np.flatnonzero(text == 0)
    order = suffix_order(text)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))[order]
    whole = ends[owner] - order >= SPAN
    order, owner = order[whole], owner[whole]
    if not len(order):
        return order, order, order
    words, width = text.astype(np.uint64), 1
    while width < 8:
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
        width *= 2
    common = np.ones(len(order) - 1, bool)  # whether neighbours have a common prefix of SPAN bytes
    for part in [*range(0, SPAN - 7, 8), SPAN - 8]:
        here = words[order + part]
        common &= here[1:] == here[:-1]
    begins = np.flatnonzero(np.concatenate([[True], ~common]))
    sizes = np.diff(np.append(begins, len(order)))
    held = ids[owner]
    later = held > np.repeat(np.minimum.reduceat(held, begins), sizes)
    hits = np.sort(order[later])
    if not len(hits):
        return hits, hits, hits
    new = np.flatnonzero(np.concatenate([[True], np.diff(hits) != 1]))
    first, last = hits[new], hits[np.append(new[1:], len(hits)) - 1]
    owner = np.searchsorted(ends, first)
    begin = np.concatenate([[0], ends + 1])[owner]
    return owner, first - begin, last - begin + SPAN


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, mark, text, places)`` to the bytes of every stretch to compare."""
    for batch in batches:
        for i in range(len(batch)):
            text = memoryview(batch.column("text")[i].as_buffer())
            places = pa.RecordBatch.from_struct_array(batch.column("places")[i].values)
            start, length = places["start"].to_pylist(), places["length"].to_pylist()
            for a in range(0, len(start), 10_000):
                part = [bytes(text[s:s + n]) for s, n in zip(start[a:a + 10_000], length[a:a + 10_000], strict=True)]
                row = pa.array(np.full(len(part), i))
                yield pa.record_batch([places["anchor"].slice(a, len(part)), batch.column("id").take(row), batch.column("mark").take(row),
                                       places["start"].slice(a, len(part)), pa.array(part, pa.binary())], names=["anchor", "id", "mark", "start", "piece"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches, sorted by anchor, to the places of repeated strings; an anchor's stretches share a suffix array."""
    def places(rows: pa.Table) -> pa.RecordBatch:
        ids, start = rows["id"].to_numpy(), rows["start"].to_numpy()
        # Equal stretches stand in the suffix array once, for the first document that has them.
        coded = rows["piece"].combine_chunks().dictionary_encode()
        code = coded.indices.to_numpy()
        order = np.lexsort((ids, code))
        begins = _runs(code[order])
        first = ids[order[begins]]
        piece, begin, stop = repeated_strings(coded.dictionary.to_pylist(), first)
        copies = np.flatnonzero(ids > first[code])
        lengths = pc.binary_length(rows["piece"]).to_numpy()
        # The strings found in a stretch go wherever the first document has it.
        firsts = order[ids[order] == first[code[order]]]
        held = np.searchsorted(code[firsts], [piece, piece + 1])
        times = held[1] - held[0]
        hit = np.repeat(np.arange(len(piece)), times)
        place = firsts[np.arange(len(hit)) - np.repeat(np.cumsum(times) - times - held[0], times)]
        row = pa.array(np.concatenate([copies, place]))
        return pa.record_batch([rows["id"].combine_chunks().take(row), rows["mark"].combine_chunks().take(row),
                                pa.array(np.concatenate([start[copies], start[place] + begin[hit]]), pa.int32()),
                                pa.array(np.concatenate([start[copies] + lengths[copies], start[place] + stop[hit]]), pa.int32())],
                               names=["id", "mark", "start", "stop"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        borders = [*_runs(anchors).tolist(), len(batch)]
        begin = 0
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            last = waiting[-1].column("anchor")[-1].as_py() if waiting and a == 0 else None
            if size >= BLOCK and anchors[a] != last:
                if a > begin:
                    waiting.append(batch.slice(begin, a - begin))
                yield places(pa.Table.from_batches(waiting))
                waiting, size, begin = [], 0, a
            size += (b - a) * SPAN
        waiting.append(batch.slice(begin))
    if waiting:
        yield places(pa.Table.from_batches(waiting))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, text, spans)`` to the merged spans and the bytes left."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            removed, kept = [], []
            for i in range(a, b):
                text, spans = memoryview(batch.column("text")[i].as_buffer() or b""), batch.column("spans")[i]
                merged: list[tuple[int, int]] = []
                left, end = [], 0
                if spans.is_valid:
                    cut = pa.RecordBatch.from_struct_array(spans.values)
                    start, stop = cut["start"].to_numpy(), cut["stop"].to_numpy()
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(stop[order])
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                    merged = list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist(), strict=True))
                for start, stop in merged:
                    left.append(text[end:start])
                    end = stop
                removed.append([{"start": s, "stop": e} for s, e in merged])
                kept.append(b"".join([*left, text[end:]]))
            yield pa.record_batch([batch.column("doc").slice(a, b - a), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                                   pa.array(kept, pa.binary())], names=["doc", "removed", "kept"])


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(doc, removed, kept)`` for every row of ``docs``.

    ``doc`` holds the columns of the row but its text.  ``removed`` lists the spans
    that go (byte offsets, ``stop`` exclusive, sorted, apart from each other), ``kept``
    the bytes left; a span may begin inside a character.  ``key`` is an integer that
    orders documents, null last.  Rows with equal keys do not remove each other's text.
    Null and empty texts, and those under ``SPAN`` bytes, lose nothing.
    """
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("mark", F.hash("text"))  # tells texts of one key apart
    texts = keyed.select("id", "mark", "text").filter(F.octet_length("text") >= SPAN)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET + 1
    packed = ", ".join(["bucket int", *[f"{c} binary" for c, _ in _STRETCH]])
    verdicts = stored(texts.mapInArrow(_dealt(buckets), packed).repartition(buckets, "bucket").sortWithinPartitions("bucket")
                      .mapInArrow(_settled, _VERDICT), "stretch-verdicts")

    asked = verdicts.filter("anchor is not null")
    crowded = stored(asked.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), "crowded-anchors")

    def pieces(part: DataFrame) -> DataFrame:
        """The bytes of the stretches in ``part``."""
        places = part.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("places"))
        # All columns stay, so that this join and the last one share a shuffle of the texts.
        return keyed.join(places, ["id", "mark"]).mapInArrow(_cut_out, "anchor bigint, id bigint, mark int, start int, piece binary")

    compared = (pieces(asked.join(crowded, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compared, "id bigint, mark int, start int, stop int"))

    strings = pieces(asked.join(crowded, "anchor")).select("anchor", "id", "mark", "start", "piece", F.explode(
        F.sequence(F.lit(0), F.octet_length("piece") - SPAN)).alias("at")).select(
        "anchor", "id", "mark", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(F.substring("piece", F.col("at") + 1, F.lit(SPAN))).alias("string"))
    first = strings.groupBy("anchor", "string").agg(F.min("id").alias("first"))
    one_by_one = strings.join(first, ["anchor", "string"]).filter("id > first").select("id", "mark", "start", (F.col("start") + SPAN).alias("stop"))

    copied = verdicts.filter("anchor is null").select("id", "mark", "start", (F.col("start") + F.col("length")).alias("stop"))
    spans = copied.unionAll(compared).unionAll(one_by_one).groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = keyed.schema["doc"].dataType.simpleString()
    return keyed.join(spans, ["id", "mark"], "left").mapInArrow(
        _kept, f"doc {kind}, removed array<struct<start: int, stop: int>>, kept binary")


def document_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    found = without_repeats(documents(spark, folder).select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc.doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
