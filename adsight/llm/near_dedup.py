"""Near-duplicate documents by order-sensitive sketches.

Texts are sequences of ``GRAM``-word shingles, numbered when they repeat.  Each
of ``BANDS`` hash functions picks the few shingles with the smallest hashes and
keeps them in text order; two texts share such a tuple only if they hold the
same shingles in the same order, as copies with small edits do.  Texts that
share a tuple are candidates.  A candidate pair is aligned word by word, within a
band around the diagonal: common shingles that run forward in both texts are the
seeds, and the words between two seeds are compared in step.  The pair is linked
when the aligned words make up ``SIMILARITY`` of all words of both.

Equal texts are one node, and groups are the connected components of the links.
They are found in three rounds, each of which only looks at texts that are still
apart, so that a group of any size costs a few comparisons per text:

1. In every bucket, all texts are aligned with the one that shares most buckets with
   others, as a rule the original of a group of edited copies.
2. Where a bucket still holds several groups, one text of each (another one from bucket
   to bucket) is aligned with up to ``PIVOTS`` of the others.
3. Texts that share a template but little else do not link to a pivot, and similar pairs
   among them may meet no common one.  So all texts of a bucket that are still apart are
   compared each with each, first by how often words of each of ``BINS`` kinds occur.
   Two texts have no more words in common than these counts allow, so no similar pair is
   lost, and few others are left to align.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.components import components
from adsight.llm.frames import documents, numbered, stored
from adsight.llm.word_hashes import Words, mixed, slices, words_of

GRAM = 5
SIMILARITY = 0.8
BANDS = 24
#: (fewest shingles, most shingles, shingles kept per tuple).  The ranges overlap, so that texts of similar length share one.
SCHEMES = ((1, 48, 2), (32, 1 << 62, 3))
#: Texts of a bucket that others in it are aligned with.
PIVOTS = 5
#: Kinds of words, by hash, that are counted in texts to tell quickly that two differ.
BINS = 1024
#: Texts of a bucket that one task compares with as many others at a time.
BLOCK = 512
#: Shingles expected below the threshold that spares sorting whole texts.
_EXPECTED = 24


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes that tell repeats in a text apart, and where each text's begin.

    A text of fewer than ``GRAM`` words is one shingle.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts > 0, np.maximum(1, counts - GRAM + 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    values = np.zeros(len(at), np.uint64)
    for j in range(GRAM):
        inside = at + j < words.first[text + 1]
        values = values * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words.hashes[np.minimum(at + j, len(words.hashes) - 1)], np.uint64(0)) if len(at) else values
    values = mixed(values)
    own = values ^ mixed(text.astype(np.uint64) + np.uint64(1))  # equal only within one text
    order = np.argsort(own, kind="stable")
    run = np.flatnonzero(np.concatenate([[True], own[order][1:] != own[order][:-1]])) if len(order) else np.zeros(0, int)
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
    return mixed(values + nth * np.uint64(0xC2B2AE3D27D4EB4F)), first


def text_keys(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Hash of each text's shingles in order; null for texts without words."""
    sizes = np.diff(first)
    whole = np.zeros(len(sizes), np.uint64)
    if len(values):
        position = np.arange(len(values)) - np.repeat(first[:-1], sizes)
        placed = mixed(values + position.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        whole[sizes > 0] = np.add.reduceat(placed, first[:-1][sizes > 0])
    return pa.array(mixed(whole).view(np.int64), pa.int64(), mask=sizes == 0)


def narrow(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The words or shingles of each text as 32-bit hashes, for comparing two texts."""
    halves = (values >> np.uint64(32)).astype(np.uint32)
    return pa.array([halves[s:e].tobytes() for s, e in zip(first[:-1], first[1:], strict=True)], pa.binary())


def _tuples(values: np.ndarray, first: np.ndarray, keep: int, chosen: np.ndarray, band: int) -> np.ndarray:
    """For each chosen text, the hash of its ``keep`` lowest shingles in text order."""
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    hashed = mixed(values ^ np.uint64((0x9FB21C651E98DF25 * (band + 1) + keep) & (1 << 64) - 1))
    share = np.minimum(1.0, _EXPECTED / np.maximum(sizes, 1))
    limit = np.where(share >= 1, 2.0 ** 63, share * 2.0 ** 63).astype(np.uint64)
    while True:
        low = np.flatnonzero((hashed >> np.uint64(1)) <= limit[text])
        short = chosen & (np.bincount(text[low], minlength=len(sizes)) < np.minimum(keep, sizes))
        if not short.any():
            break
        limit[short] = 1 << 63
    low = low[chosen[text[low]]]
    low = low[np.lexsort((hashed[low], text[low]))]
    begins = np.searchsorted(text[low], np.arange(len(sizes)))
    low = np.sort(low[np.arange(len(low)) - begins[text[low]] < keep])
    out = np.full(len(sizes), keep, np.uint64)
    begins = np.searchsorted(text[low], np.arange(len(sizes)))
    nth = np.arange(len(low)) - begins[text[low]]
    for j in range(keep):
        own = low[nth == j]
        out[text[own]] = mixed(out[text[own]] * np.uint64(0x9E3779B97F4A7C15) + values[own])
    return mixed(out + np.uint64(band))[chosen]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, doc, text)`` to ``(row, doc, same, n, bands, content)``; the content is the text's words."""
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for a, b in slices(texts):
            words = words_of(texts.slice(a, b - a))
            values, first = labelled_shingles(words)
            sizes = np.diff(first)
            bands: list[list[np.ndarray]] = [[] for _ in sizes]
            for least, most, keep in SCHEMES:
                chosen = (sizes >= least) & (sizes <= most)
                if chosen.any():
                    found = np.stack([_tuples(values, first, keep, chosen, i) for i in range(BANDS)], 1).view(np.int64)
                    for i, own in zip(np.flatnonzero(chosen), found, strict=True):
                        bands[i].append(own)
            yield pa.record_batch([
                batch.column("row").slice(a, b - a), batch.column("doc").slice(a, b - a), text_keys(values, first),
                pa.array(np.diff(words.first), pa.int32()), pa.array([np.concatenate(x) if x else np.zeros(0, np.int64) for x in bands], pa.list_(pa.int64())),
                narrow(words.hashes, words.first),
            ], names=["row", "doc", "same", "n", "bands", "content"])


def shingles_of(words: np.ndarray) -> np.ndarray:
    """32-bit hash of the ``GRAM`` words from each word on; a shorter text is one shingle."""
    out = np.zeros(max(1, len(words) - GRAM + 1), np.uint64)
    for j in range(min(GRAM, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(out)]
    return (mixed(out) >> np.uint64(32)).astype(np.uint32)


def _rising(steps: np.ndarray) -> np.ndarray:
    """Places of a longest rising subsequence."""
    if (np.diff(steps) > 0).all():
        return np.arange(len(steps))
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(steps), -1)
    for at, x in enumerate(steps.tolist()):
        i = bisect_left(ends, x)
        ends[i:i + 1], last[i:i + 1] = [x], [at]
        if i:
            before[at] = last[i - 1]
    out = [last[-1]]
    while before[out[-1]] >= 0:
        out.append(int(before[out[-1]]))
    return np.array(out[::-1])


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of all words of two texts that lie on their best banded alignment.

    Shingles that occur once in each text are the seeds.  Those that stray from the
    diagonal by more than a quarter of the shorter text cannot be part of an alignment
    that reaches 0.8.
    Between seeds, words are compared in step with the seed before, or,
    from the first difference on, with the seed after: whichever aligns more.
    """
    (x, at_x, n_x), (y, at_y, n_y) = (np.unique(shingles_of(t), return_index=True, return_counts=True) for t in (a, b))
    x, at_x, y, at_y = x[n_x == 1], at_x[n_x == 1], y[n_y == 1], at_y[n_y == 1]
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    at_x, at_y = at_x[i], at_y[j]
    near = np.abs(at_x - at_y) <= max(1, (1 - SIMILARITY) / SIMILARITY * min(len(a), len(b)))
    order = np.argsort(at_x[near])
    at_x, at_y = at_x[near][order], at_y[near][order]
    place = np.arange(len(a))
    if len(at_x):
        chain = _rising(at_y)
        at_x, at_y = at_x[chain], at_y[chain]
    if not len(at_x) or min(at_x[0], at_y[0]) > 0:  # both texts also begin and end together
        at_x, at_y = np.append(0, at_x), np.append(0, at_y)
    gap = np.maximum(np.searchsorted(at_x, place, "right") - 1, 0)
    shift, limit = at_y - at_x, np.append(at_y[1:], len(b))[gap]

    def equal(other: np.ndarray) -> np.ndarray:
        inside = (other >= 0) & (other < limit)
        return inside & (a == b[np.where(inside, other, 0)])

    ahead = equal(place + shift[gap])
    # Where words were put in or left out, what follows is in step with the next seed.
    slips = np.flatnonzero(~ahead)
    own, first = np.unique(gap[slips], return_index=True)
    slip = np.full(len(at_x), len(a))
    slip[own] = slips[first]
    back = place + np.append(shift[1:], len(b) - len(a))[gap]
    behind = np.where(place < slip[gap], ahead, equal(back) & (back >= (slip + shift)[gap]))
    aligned = int(np.maximum(np.bincount(gap[ahead], minlength=len(at_x)), np.bincount(gap[behind], minlength=len(at_x))).sum())
    return aligned / (len(a) + len(b) - aligned)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that are similar enough."""
    for batch in batches:
        kept = [aligned_share(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= SIMILARITY
                for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _counted(parts):
    """Arrow function: ``(node, buckets, content)`` to ``(node, buckets, counts)``, a byte for each of ``BINS`` kinds of parts, 255 for more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.minimum(np.bincount(parts(np.frombuffer(own, np.uint32)) % BINS, minlength=BINS), 255).astype(np.uint8).tobytes()
                      for own in batch.column("content").to_pylist()]
            yield pa.record_batch([batch.column("node"), batch.column("buckets"), pa.array(counts, pa.binary())], names=["node", "buckets", "counts"])

    return run


def _alike(members: pa.Table) -> pa.Table:
    """Pairs ``(a, b)`` between two blocks of a bucket, or within one, whose counts allow for ``SIMILARITY``.

    Only the first of the ``buckets`` that two texts share names them.
    """
    node, n, root, block, low, high, bucket = (members.column(c).to_numpy() for c in ("node", "n", "root", "block", "low", "high", "bucket"))
    counts = np.frombuffer(b"".join(members.column("counts").to_pylist()), np.uint8).reshape(-1, BINS)
    buckets = members.column("buckets").to_pylist()
    others, found = np.flatnonzero(block == high), [np.zeros((2, 0), np.int64)]
    for i in np.flatnonzero(block == low):
        fits = (root[others] != root[i]) & (np.minimum(n[others], n[i]) >= SIMILARITY * np.maximum(n[others], n[i]) - 1e-6)
        if low[0] == high[0]:
            fits &= node[others] < node[i]
        near = others[fits]
        differ = (np.maximum(counts[near], counts[i]) - np.minimum(counts[near], counts[i])).sum(1, dtype=np.int64)
        both = n[near].astype(np.int64) + n[i]
        own = set(buckets[i])
        partners = node[[j for j in near[both - differ >= SIMILARITY * (both + differ) - 1e-6] if min(own.intersection(buckets[j])) == bucket[0]]]
        found.append(np.stack([np.maximum(partners, node[i]), np.minimum(partners, node[i])]))
    a, b = np.concatenate(found, 1)
    return pa.table({"a": a, "b": b})


def _pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``(node, n, bucket, root)`` with the ``pivots`` of their buckets, where lengths fit and roots differ."""
    pairs = members.join(pivots, "bucket").select("node", "n", "root", F.explode(F.array_distinct("pivots")).alias("pivot"))
    fits = F.least("n", "pivot.n") >= SIMILARITY * F.greatest("n", "pivot.n")
    return pairs.filter((F.col("root") != F.col("pivot.root")) & fits).select(
        F.greatest("node", "pivot.node").alias("a"), F.least("node", "pivot.node").alias("b")).distinct()


def _with_centres(members: DataFrame) -> DataFrame:
    """Pairs of each text with the one of its bucket that shares most buckets with others."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centre = F.max(F.struct("weight", "node", "n")).alias("top")
    tops = stored(members.join(weights, "node").groupBy("bucket").agg(centre).select(
        "bucket", F.array(F.struct("top.node", "top.n", F.col("top.node").alias("root"))).alias("pivots")), "bucket-centres")
    return _pairs(members.withColumn("root", F.col("node")), tops)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Pairs of one text of each root in a bucket of ``(node, n, bucket, root)`` with up to ``PIVOTS`` of the others."""
    drawn = F.xxhash64("node", "bucket")
    envoys = stored(members.groupBy("bucket", "root").agg(F.min(F.struct(drawn.alias("drawn"), "node", "n")).alias("e")).select(
        "bucket", "root", "e.node", "e.n"), "bucket-envoys")
    pivots = stored(envoys.groupBy("bucket").agg(F.array(*[
        F.max(F.struct(F.xxhash64("node", "bucket", F.lit(i)).alias("drawn"), "node", "n", "root")) for i in range(PIVOTS)]).alias("pivots")).select(
        "bucket", F.transform("pivots", lambda p: F.struct(p["node"].alias("node"), p["n"].alias("n"), p["root"].alias("root"))).alias("pivots")), "bucket-pivots")
    return _pairs(envoys, pivots)


def _still_apart(members: DataFrame, group: DataFrame) -> DataFrame:
    """``(bucket, node, n, size, root)`` for the buckets whose texts lie in several groups."""
    rooted = stored(members.join(group.hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-members")
    apart = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("bucket")
    return rooted.join(apart.hint("merge"), "bucket")


def _links(pairs: DataFrame, sketched: DataFrame, similar) -> DataFrame:
    """The similar ones of ``pairs``."""
    pairs = stored(pairs, "candidate-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    # All sides grow with the corpus, so none is broadcast, however small this one is.
    texts = stored(sketched.select("row", "content").join(paired.hint("merge"), "row"), "candidate-texts")
    left = texts.select(F.col("row").alias("a"), F.col("content").alias("left"))
    right = texts.select(F.col("row").alias("b"), F.col("content").alias("right"))
    found = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "left", "right")
    return stored(found.mapInArrow(similar, "a bigint, b bigint"), "links")


def _each_with_each(members: DataFrame, sketched: DataFrame, parts) -> DataFrame:
    """All pairs ``(a, b)`` of a bucket of ``(bucket, node, n, size, root)`` that may be similar and whose roots differ.

    A large bucket is cut into blocks, and each pair of blocks is compared on its own.
    """
    nodes = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # one for each band at most
    counts = stored(sketched.select(F.col("row").alias("node"), "content").join(nodes.hint("merge"), "node").select("node", "buckets", "content").mapInArrow(
        _counted(parts), "node bigint, buckets array<bigint>, counts binary"), "word-counts")
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = dealt.join(counts.hint("merge"), "node").select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n", "root", "buckets", "counts")
    return placed.groupBy("bucket", "low", "high").applyInArrow(_alike, "a bigint, b bigint").distinct()


def _joined(group: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root)`` with the groups joined that ``links`` connect."""
    if links.isEmpty():
        return group
    return stored(components(links.unionAll(group.select(F.col("node").alias("a"), F.col("root").alias("b")))), "linked-texts")


def linked_groups(sketched: DataFrame, similar, parts) -> DataFrame:
    """``(same, class)``: the group of every distinct text of ``(row, same, n, bands, content)``.

    ``same`` is equal for equal texts.  ``similar`` is an Arrow function that keeps the
    similar ones of pairs ``(a, b, left, right)`` of contents.  ``parts`` takes a content
    to the hashes of its ``n`` parts, such as words; similar contents must have
    ``SIMILARITY`` of the parts of both in common.
    """
    copies = sketched.filter("same is not null").groupBy("same").agg(F.min("row").alias("node"))
    copies = stored(copies, "equal-texts")
    texts = sketched.join(copies.select(F.col("node").alias("row")), "row").select("row", "n", "bands")
    keys = texts.select(F.col("row").alias("node"), "n", F.explode("bands").alias("bucket"))
    shared = stored(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "shared-buckets")
    members = stored(keys.join(shared, "bucket"), "bucket-members")
    group = stored(components(_links(_with_centres(members), sketched, similar)), "linked-texts")

    apart = stored(_still_apart(members.filter("size > 2"), group), "members-apart")
    if not apart.isEmpty():
        group = _joined(group, _links(_with_pivots(apart), sketched, similar))
        apart = stored(_still_apart(members.filter("size > 2"), group), "members-apart")
        if not apart.isEmpty():
            group = _joined(group, _links(_each_with_each(apart, sketched, parts), sketched, similar))

    return copies.join(group, "node", "left").select("same", F.coalesce("root", "node").alias("class"))


def near_duplicates(docs: DataFrame, text: str = "text", prefer: str = "doc_id") -> DataFrame:
    """``(row, doc, class, kept)``: each row of ``docs`` (without its text) with its group and whether it stays.

    ``doc`` holds the columns of the row; ``class`` is the number of the group;
    ``kept`` is true for one row of each group, the one with the smallest
    ``prefer`` (nulls last).  Equal texts (by words) always share a group.  A text
    without words is a group of its own.
    """
    rows = numbered(docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text")))
    sketched = stored(rows.select("row", "doc", "text").mapInArrow(
        _sketches, f"row bigint, doc {rows.schema['doc'].dataType.simpleString()}, same bigint, n int, bands array<bigint>, content binary"),
        "sketches")
    classes = stored(linked_groups(sketched, _aligned, lambda words: words), "text-classes")
    wordless = sketched.filter("same is null").select("row", "doc", F.col("row").alias("class"))
    labelled = stored(sketched.filter("same is not null").join(classes, "same").select("row", "doc", "class").unionAll(wordless), "near-duplicates")
    leading = F.struct(F.col("doc")[prefer].isNull().alias("none"), F.col("doc")[prefer].alias("prefer"), "row")
    first = labelled.groupBy("class").agg(F.min(leading).alias("first"))
    return labelled.join(first.select(F.col("first.row").alias("row"), F.lit(True).alias("kept")), "row", "left").select(
        "row", "doc", "class", F.coalesce("kept", F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one document of each group that stays."""
    found = near_duplicates(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc.doc_id", "class", "kept")
