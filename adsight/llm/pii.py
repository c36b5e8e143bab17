"""Find personal data by form, and by the words around it.

E-mail addresses, IP addresses, card and phone numbers have a recognisable form.
They also appear in recognisable places ("my number is ..."), where other
identifiers stand that no form gives away.  So the known entities are seeds: the
words around them are patterns, patterns lead to further identifier-like strings,
and both are scored in turn over the whole corpus.  Ordinary words in the same place
speak against a pattern; unknown identifier-like strings, which it is to discover, do
not.  What trusted patterns single out is reported as kind ``id``, beside the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored
from adsight.llm.word_hashes import grams, slices, words_of

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, which keeps the search linear in long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Identifier-like strings: no white space, at least four digits.
TOKEN = re.compile(r"[^\s\"'<>(),;:=|*#$&]{5,64}")
ROUNDS = 3
#: Distinct trusted strings that a pattern must surround, and their share of these and of ordinary words there.
MIN_SUPPORT = 5
MIN_SHARE = 0.8
#: Least share of trusted ones among all identifier-like strings that a pattern surrounds.
MIN_KNOWN = 0.2
#: Slots of the table that tells whether a pattern is worth counting; several patterns share one in a large corpus.
SLOTS = 1 << 22
#: Bytes of words that white space parts; A-Z count as a-z.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[0x41:0x5B] = range(0x61, 0x7B)
SPACED[0] = 1
SPACED[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  The local part is looked up backwards from each @."""
    done = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def seeds(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, stop)`` of all entities known by their form, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and identifier-like strings with the word patterns around them."""
    spans, at = [], 0
    for start, _, stop in known:
        if start >= at:
            spans.append((start, stop, True))
            at = stop
    free, at = [], 0
    for start, stop, _ in [*spans, (len(text), len(text), True)]:
        for m in TOKEN.finditer(text, at, start):
            token = m[0].rstrip(".!?")
            if sum(c in "0123456789" for c in token) >= 4:
                free.append((m.start(), m.start() + len(token), False))
        at = stop
    out = []
    for start, stop, seed in [*spans, *free]:
        before = text[max(0, start - 60):start].lower().split()[-2:]
        after = text[stop:stop + 40].lower().split()[:1]
        patterns = ([" ".join([*before, "_"])] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])
        out.append({"start": start, "stop": stop, "seed": seed, "value": text[start:stop], "patterns": patterns})
    return out


SPAN = "array<struct<start:int,rank:int,stop:int>>"
MENTION = "array<struct<start:int,stop:int,seed:boolean,value:string,patterns:array<bigint>>>"
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("stop", pa.int32())]))
_MENTION = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("seed", pa.bool_()), ("value", pa.string()), ("patterns", pa.list_(pa.int64()))]))


def _hashed(named: list[list[dict]]) -> None:
    """Replace the patterns of all mentions, three words each, by their hashes."""
    found = [m for own in named for m in own]
    words = words_of(pa.array([p for m in found for p in m["patterns"]], pa.string()), SPACED)
    hashes = iter(grams(words.hashes, 3)[::3].view(np.int64).tolist())
    for m in found:
        m["patterns"] = [next(hashes) for _ in m["patterns"]]


def _ordinary(enough: np.ndarray):
    """Arrow function: ``(pattern, word)`` for words without digits or @ in the place of an identifier.

    ``enough`` has a number for each slot: patterns there are settled once 2 to this
    power different words are known, and further ones are not told; 0 where none is wanted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gap = words_of(pa.array(["_"]), SPACED).hashes[0]
        told = np.zeros((2, 0), np.int64)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for a, b in slices(texts):
                words = words_of(texts.slice(a, b - a), SPACED)
                marks = np.zeros(len(words.folded) + 1, np.int32)
                np.cumsum(((words.folded >= 0x30) & (words.folded < 0x3A)) | (words.folded == 0x40), out=marks[1:])
                plain = marks[words.ends] == marks[words.starts]
                at = np.arange(len(plain))
                begin, stop = np.repeat(words.first[:-1], np.diff(words.first)), words.ends_of_text()
                keys, slots = [], []
                for fits, around in ((at - 2 >= begin, (-2, -1, None)), ((at > begin) & (at + 1 < stop), (-1, None, 1))):
                    own = np.flatnonzero(plain & fits)
                    three = np.stack([np.full(len(own), gap) if k is None else words.hashes[own + k] for k in around], 1)
                    pattern = grams(three.ravel(), 3)[::3]
                    known = enough[(pattern & np.uint64(SLOTS - 1)).astype(np.int64)] > 0
                    keys.append(pattern[known])
                    slots.append(words.hashes[own[known]])
                found = np.stack([np.concatenate(keys), np.concatenate(slots)]).view(np.int64)
                told = np.unique(np.concatenate([told, found], axis=1), axis=1)
                nth = np.arange(told.shape[1]) - np.searchsorted(told[0], told[0])
                told = told[:, nth < 1 << enough[told[0] & SLOTS - 1].astype(np.int64)]
        yield pa.record_batch([pa.array(told[0]), pa.array(told[1])], names=["pattern", "word"])

    return run


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, doc, text)`` to ``(row, doc, known, mentions)``; texts without @ or digits are not looked into."""
    for batch in batches:
        texts = batch.column("text").fill_null("")
        known: list[list] = [[] for _ in range(len(batch))]
        named: list[list] = [[] for _ in range(len(batch))]
        for i in pc.indices_nonzero(pc.match_substring_regex(texts, "[@0-9]")).to_pylist():
            text = texts[i].as_py()
            own = seeds(text)
            known[i] = [{"start": a, "rank": k, "stop": b} for a, k, b in own]
            named[i] = mentions(text, own)
        _hashed(named)
        yield pa.record_batch([batch.column("row"), batch.column("doc"), pa.array(known, _SPAN), pa.array(named, _MENTION)],
                              names=["row", "doc", "known", "mentions"])


def _trusted(links: DataFrame, ordinary: DataFrame | None) -> DataFrame:
    """Patterns ``(pattern, values)`` trusted after ``ROUNDS`` rounds; without ``ordinary``, all that may be, whatever ordinary words say."""
    for nth in range(ROUNDS):
        good = links.groupBy("pattern").agg(F.sum(F.col("trusted").cast("int")).alias("support"), F.count(F.lit(1)).alias("values"))
        good = good.filter((F.col("support") >= MIN_SUPPORT) & (F.col("support") >= MIN_KNOWN * F.col("values")))
        if ordinary is not None:
            good = good.join(ordinary.hint("merge"), "pattern", "left").fillna(0, ["ordinary"])
            good = good.filter(F.col("support") >= MIN_SHARE * (F.col("support") + F.col("ordinary")))
        good = stored(good.select("pattern", "values"), "trusted-patterns")
        if nth + 1 < ROUNDS:
            reached = stored(links.join(good, "pattern", "left_semi").select("value").distinct(), "trusted-values")
            links = links.join(reached.withColumn("reached", F.lit(True)), "value", "left").select(
                "pattern", "value", (F.col("trusted") | F.coalesce("reached", F.lit(False))).alias("trusted"))
    return good


def trusted_patterns(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns ``(pattern, values)`` that surround trusted strings and few ordinary words, after ``ROUNDS`` rounds.

    ``found`` has ``(value, seed, patterns)``, one row per mention in ``texts (text)``.
    Seeds are trusted from the start; a string becomes trusted through a trusted pattern.
    Ordinary words are looked up only for patterns that would be trusted without them:
    trust only spreads, so no other pattern can come to need them.  Where they outnumber
    what all strings around a pattern could make up for, their exact number does not matter.
    """
    links = stored(found.select("value", "seed", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.max("seed").alias("trusted")), "pattern-links")
    most = _trusted(links, None).groupBy(F.col("pattern").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.max("values").alias("values")).toArrow()
    enough = np.zeros(SLOTS, np.uint8)
    enough[most["slot"].to_numpy()] = np.ceil(np.log2(most["values"].to_numpy() * (1 - MIN_SHARE) / MIN_SHARE + 2))
    ordinary = texts.select("text").mapInArrow(_ordinary(enough), "pattern bigint, word bigint").distinct()
    return _trusted(links, stored(ordinary.groupBy("pattern").agg(F.count(F.lit(1)).alias("ordinary")), "ordinary-words"))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc, spans)``: each row of ``docs`` (without its text) and its personal data by position.

    A span has ``start``, ``rank`` (of its kind in ``KINDS``) and ``stop``, in code
    points with ``stop`` exclusive.  Null and empty texts have none.  Equal rows stay
    rows of their own.
    """
    rows = numbered(docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text")))
    kind = rows.schema["doc"].dataType.simpleString()
    found = stored(rows.select("row", "doc", "text").mapInArrow(_scan, f"row bigint, doc {kind}, known {SPAN}, mentions {MENTION}"), "mentions")
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = trusted_patterns(each, rows)
    new = (each.filter(~F.col("seed")).select("row", "start", "stop", F.explode("patterns").alias("pattern"))
           .join(patterns, "pattern", "left_semi").drop("pattern").distinct().groupBy("row").agg(
               F.collect_list(F.struct("start", F.lit(KINDS.index("id")).alias("rank"), "stop")).alias("more")))
    plain = found.filter(F.size("mentions") == 0).select("doc", F.col("known").alias("spans"))
    rich = found.filter(F.size("mentions") > 0).join(new, "row", "left")
    return plain.unionAll(rich.select("doc", F.sort_array(F.concat("known", F.coalesce("more", F.array().cast(SPAN)))).alias("spans")))


def document_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    found = personal_data(documents(spark, folder).select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
                        F.sha2(joined(F.filter("spans", lambda s: s["rank"] < 4)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
