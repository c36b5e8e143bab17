"""Token ids of whole texts by byte-pair encoding, and texts from ids.

White space always ends a token, so a text is encoded run by run, and a run that
comes up again is looked up.  Long *unsplit* text (a run of more than
``LEAF`` characters, or a text of more than ``PIECE``) is encoded as a tree:
both halves on their own, then joined.  At a join, a window around the cut is
encoded anew and widened until it yields a token of the left half and one of the
right half, at the same places.  Every pair of neighbouring tokens in the result
is then one that the encoder itself puts side by side, which makes the result
equal to encoding the text in one go.

Texts of more than ``PIECE`` characters are cut into pieces that Spark spreads
over its tasks; the pieces are joined per text in the same way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from struct import pack
from sys import getsizeof
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adsight.llm.frames import documents, numbered, stored

#: Longest run of characters without white space that is encoded in one go.
LEAF = 4096
#: Longest text that one task encodes alone.
PIECE = 1 << 16
#: Bytes of runs and ids that a worker remembers.  The first runs it meets are kept, which frequent ones are among.
REMEMBERED = 48 << 20
#: Runs that the tokenizer encodes in one call; what it returns takes far more memory than the ids.
CALL = 4096
#: Characters of text whose runs are looked up together.
LOOKED_UP = 1 << 19
VOCABULARY = "word_bpe_49k.json"
#: Python takes these for white space, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Runs between what the tokenizer takes for white space.
RUN = re.compile(rf"(?:\S|[{SEPARATORS}])+")


class Encoded(NamedTuple):
    """Token ids and the places in the text where they begin and end."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, a: int, b: int | None = None) -> Encoded:
        return Encoded(self.ids[a:b], self.starts[a:b], self.ends[a:b])


@cache
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are parallel already
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _plain(text: str, offset: int, path: str) -> Encoded:
    found = tokenizer(path).encode(text, add_special_tokens=False)
    places = np.array(found.offsets, np.int64).reshape(-1, 2) + offset
    return Encoded(np.array(found.ids, np.int32), places[:, 0], places[:, 1])


def _common(x: Encoded, y: Encoded) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that both have at the same place.

    Tokens for single bytes of a character don't count: another character may share them.
    """
    def keys(e: Encoded) -> tuple[np.ndarray, np.ndarray]:
        alone = np.ones(len(e.ids), bool)
        alone[1:] &= e.starts[1:] != e.starts[:-1]
        alone[:-1] &= e.starts[1:] != e.starts[:-1]
        at = np.flatnonzero(alone)
        return at, e.starts[at] * (1 << 24) + e.ids[at]

    (at_x, x_keys), (at_y, y_keys) = keys(x), keys(y)
    _, i, j = np.intersect1d(x_keys, y_keys, assume_unique=True, return_indices=True)
    i, j = at_x[i], at_y[j]
    same = x.ends[i] == y.ends[j]
    return i[same], j[same]


def join(text: str, left: Encoded, right: Encoded, cut: int, begin: int, end: int, encode: Callable[[str, int], Encoded]) -> Encoded:
    """Tokens of ``text[begin:end]`` from those of its parts before and after ``cut``."""
    reach = 32
    while True:
        a, b = max(begin, cut - reach), min(end, cut + reach)
        if a > begin:  # start where a token starts, not inside 's and the like
            i = int(np.searchsorted(left.starts, a, "right")) - 1
            while i > 0 and (text[left.starts[i]] == "'" or left.starts[i] < left.ends[i - 1]):
                i -= 1
            a = int(left.starts[i]) if i > 0 else begin
        window = encode(text[a:b], a)
        i, j = _common(left, window)
        from_left = (i[-1], j[-1]) if len(i) else None
        if a == begin:
            from_left = from_left or (0, 0)
        if from_left and b < end:
            k, m = _common(window.part(from_left[1]), right)
            if len(k):
                return _chained(left.part(0, from_left[0]), window.part(from_left[1], from_left[1] + k[0]), right.part(m[0]))
        elif from_left:
            return _chained(left.part(0, from_left[0]), window.part(from_left[1]))
        reach *= 2


def _chained(*parts: Encoded) -> Encoded:
    return Encoded(*[np.concatenate(x) for x in zip(*parts, strict=True)])


def encode_tree(text: str, path: str, leaf: int = LEAF, begin: int = 0, end: int | None = None) -> Encoded:
    """Tokens of ``text[begin:end]``: both halves, then their join."""
    end = len(text) if end is None else end
    encode = lambda part, offset: _plain(part, offset, path)
    if end - begin <= leaf:
        return encode(text[begin:end], begin)
    cut = (begin + end) // 2
    return join(text, encode_tree(text, path, leaf, begin, cut), encode_tree(text, path, leaf, cut, end), cut, begin, end, encode)


def runs_in(text: str) -> list[str]:
    """Runs of characters between white space."""
    return RUN.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class Runs:
    """Token ids of texts, by runs between white space; remembers the runs it has seen, from task to task."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, run: str, ids: bytes) -> None:
        self.known[run] = ids
        self.size += self._weight(run, ids)

    @staticmethod
    def _weight(run: str, ids: bytes) -> int:
        return getsizeof(run) + getsizeof(ids) + 100  # and the entry itself

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text."""
        runs = [runs_in(x) for x in texts]
        new = list(set().union(*runs).difference(self.known))
        short = [x for x in new if len(x) <= LEAF]
        for i in range(0, len(short), CALL):
            part = short[i:i + CALL]
            for run, one in zip(part, tokenizer(self.path).encode_batch_fast(part, add_special_tokens=False), strict=True):
                ids = one.ids
                self._learn(run, pack(f"={len(ids)}i", *ids))
        for run in new:
            if len(run) > LEAF:
                self._learn(run, encode_tree(run, self.path).ids.tobytes())
        out = [b"".join(map(self.known.__getitem__, own)) for own in runs]
        while self.size > REMEMBERED:
            self.size -= self._weight(*self.known.popitem())
        return out


@cache
def runs_of(path: str) -> Runs:
    """The memory of this worker process."""
    return Runs(path)


@cache
def token_strings(path: str) -> pa.Array:
    """Tokens by id."""
    loaded = tokenizer(path)
    return pa.array([loaded.id_to_token(i) for i in range(loaded.get_vocab_size())], pa.string())


def _id_lists(ids: list[bytes]) -> pa.Array:
    sizes = np.cumsum([0, *[len(x) // 4 for x in ids]])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _groups(texts: pa.Array, size: int = LOOKED_UP) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` characters."""
    begin, total = 0, 0
    for i, n in enumerate(pc.utf8_length(texts).to_pylist()):
        total += n
        if total >= size:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = runs_of(path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for a, b in _groups(texts):
                ids = _id_lists(runs.encode(texts.slice(a, b - a).to_pylist()))
                yield pa.record_batch([batch.column("row").slice(a, b - a), batch.column("doc").slice(a, b - a), ids], names=["row", "doc", "ids"])

    return run


def _cut(piece: int):
    """Arrow function: ``(row, text)`` to one row per ``piece`` characters, cut in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py()
                for at in range(0, len(text), piece):
                    yield pa.record_batch([batch.column("row").slice(i, 1), pa.array([at], pa.int32()), pa.array([text[at:at + piece]])],
                                          names=["row", "at", "text"])

    return run


def _encode_pieces(path: str):
    """Arrow function: tokens and their places for pieces of long texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                at, text = batch.column("at")[i].as_py(), batch.column("text")[i].as_py()
                found = encode_tree(text, path)
                yield pa.record_batch([batch.column("row").slice(i, 1), pa.array([at], pa.int32()), pa.array([text]),
                                       *[pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in found]],
                                      names=["row", "at", "text", "ids", "starts", "ends"])

    return run


def _join_pieces(path: str):
    """Arrow function: ids of long texts from their pieces, joined pairwise."""
    encode = lambda part, offset: _plain(part, offset, path)

    def whole(pieces: list[dict]) -> bytes:
        text = "".join(p["text"] for p in pieces)
        parts = []
        for p in pieces:
            ids, starts, ends = (np.frombuffer(p[k], np.int32) for k in ("ids", "starts", "ends"))
            parts.append((Encoded(ids, starts + np.int64(p["at"]), ends + np.int64(p["at"])), p["at"], p["at"] + len(p["text"])))
        while len(parts) > 1:
            paired = [(join(text, x, y, cut, begin, end, encode), begin, end)
                      for (x, begin, cut), (y, _, end) in zip(parts[::2], parts[1::2], strict=False)]
            parts = paired + parts[len(paired) * 2:]
        return parts[0][0].ids.astype(np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch([batch.column("row").slice(i, 1), _id_lists([whole(batch.column("pieces")[i].as_py())])], names=["row", "ids"])

    return run


def encode_texts(docs: DataFrame, path: str, text: str = "text", piece: int = PIECE) -> DataFrame:
    """``(doc, ids)``: each row of ``docs`` (without its text) and the token ids of its whole text.

    Null and empty texts, and those of white space only, have no ids.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    short = (rows.filter(F.coalesce(F.length("text"), F.lit(0)) <= piece).withColumn("row", F.lit(0).cast("long"))
             .select("row", "doc", "text").mapInArrow(_encode(path), f"row bigint, doc {kind}, ids array<int>"))
    long = stored(numbered(rows.filter(F.length("text") > piece)), "long-texts")
    pieces = long.select("row", "text").mapInArrow(_cut(piece), "row bigint, at int, text string")
    encoded = pieces.repartition("row", "at").mapInArrow(
        _encode_pieces(path), "row bigint, at int, text string, ids binary, starts binary, ends binary")
    together = encoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "text", "ids", "starts", "ends"))).alias("pieces"))
    whole = together.mapInArrow(_join_pieces(path), "row bigint, ids array<int>")
    return short.select("doc", "ids").unionAll(long.select("row", "doc").join(whole, "row").select("doc", "ids"))


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included; null ids count as none.

    A tokenizer without a decoder puts a space between tokens, which array operations do for whole batches.
    """
    def texts_of(lists: pa.ListArray) -> pa.Array:
        if tokenizer(path).decoder is None:
            flat = lists.fill_null([])
            tokens = token_strings(path).take(flat.flatten())
            offsets = pa.array(np.cumsum([0, *pc.list_value_length(flat).to_pylist()]), pa.int32())
            return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        return pa.array(tokenizer(path).decode_batch([x or [] for x in lists.to_pylist()], skip_special_tokens=False), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                yield pa.record_batch([*part.columns, texts_of(part.column(ids))], names=[*batch.schema.names, to])

    base = encoded.drop(to)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema)
    return base.mapInArrow(run, f"{columns}, `{to}` string")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document.

    ``vocabulary`` is a tokenizer file that every executor can read; by default
    ``VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    both = decode_ids(encode_texts(documents(spark, folder).select("doc_id", "text"), path), path)
    return both.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
