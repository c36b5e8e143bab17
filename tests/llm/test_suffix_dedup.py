import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from adsight.llm import suffix_dedup
from adsight.llm.suffix_dedup import SPAN


def by_hand(docs):
    """``(id, n_bytes, n_removed, n_spans, digest)``: the first holder of every string, from a dictionary."""
    raw = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, b in raw:
        for a in range(len(b) - SPAN + 1):
            s = b[a:a + SPAN]
            first[s] = min(i, first.get(s, i))
    out = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for a in range(len(b) - SPAN + 1):
            if first[b[a:a + SPAN]] < i:
                gone[a:a + SPAN] = True
        left = bytes(c for c, g in zip(b, gone) if not g)
        out.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(left).hexdigest()))
    return sorted(out)


def test_suffixes_come_in_order():
    random.seed(1)
    for letters in (1, 2, 3, 200):
        for n in (1, 2, 40, 700):
            text = bytes(random.randrange(1, letters + 1) * random.choice([1, 1, 0]) for _ in range(n)) + b"\0"
            found = suffix_dedup.suffix_order(np.frombuffer(text, np.uint8)).tolist()
            assert sorted(found) == list(range(n + 1))
            prefixes = [text[i:i + SPAN].ljust(SPAN, b"\0") for i in found]
            assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_leftovers_match_a_dictionary_of_all_strings(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, suffix_dedup.document_leftovers(spark, tables).collect())) == by_hand(docs)


def made_texts():
    random.seed(2)
    word = lambda: "".join(random.choice("abé") for _ in range(random.randrange(2, 9)))
    some = lambda n: " ".join(word() for _ in range(n))
    passage, line = some(30), "x" * 60
    texts = [None, "", "short", "a" * 400, "a" * 90, passage, some(40), f"{some(9)}{passage}{some(9)}", passage[:70], passage[5:60] + some(20) + passage[20:90]]
    texts += [f"{some(6)}{line}{some(6)}" for _ in range(60)]  # one line, other surroundings each time
    texts += [texts[7]] * 5 + [f"{line}\n" * 30, "\0" * 70, "\0" * 51]
    return texts


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 500}, {"LOCAL": 1, "CHUNK": 200}, {"LOCAL": 1, "BLOCK": 1}])
def test_results_do_not_depend_on_how_texts_are_cut(monkeypatch, limits):
    """The steps of a task, in this process, so that their limits can be set."""
    for name, value in limits.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = [t for t in made_texts() if t and len(t.encode()) >= SPAN]
    docs = dict(zip(random.sample(range(1000), len(texts)), texts))
    batch = pa.record_batch([pa.array(docs), pa.array([0] * len(docs), pa.int32()), pa.array(docs.values())], names=["id", "mark", "text"])
    gone = {i: np.zeros(len(t.encode()), bool) for i, t in docs.items()}
    asked = []
    dealt = pa.Table.from_batches(suffix_dedup._dealt(3)(iter([batch]))).sort_by("bucket").to_batches()
    for r in pa.Table.from_batches(suffix_dedup._settled(iter(dealt))).to_pylist():
        stop = r["start"] + r["length"]
        if r["anchor"] is None:
            gone[r["id"]][r["start"]:stop] = True
        else:
            asked.append({**r, "piece": docs[r["id"]].encode()[r["start"]:stop]})
    pieces = pa.Table.from_pylist(sorted(asked, key=lambda r: r["anchor"])).to_batches(max_chunksize=7)
    for r in pa.Table.from_batches(suffix_dedup._compared(iter(pieces))).to_pylist():
        gone[r["id"]][r["start"]:r["stop"]] = True
    left = {i: hashlib.sha256(bytes(c for c, g in zip(t.encode(), gone[i]) if not g)).hexdigest() for i, t in docs.items()}
    assert left == {r[0]: r[-1] for r in by_hand(docs.items())}


def test_crowded_anchors_are_compared_string_by_string(spark, monkeypatch):
    texts = made_texts()
    monkeypatch.setattr(suffix_dedup, "CROWD", 2)
    found = suffix_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc.doc_id, hashlib.sha256(r.kept).hexdigest()) for r in found) == [(r[0], r[-1]) for r in by_hand(enumerate(texts))]


def test_empty_repeated_and_keyless_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert suffix_dedup.without_repeats(frame([])).isEmpty()
    text = "".join(map(str, range(40)))
    found = suffix_dedup.without_repeats(frame([(1, text), (1, text), (1, text + "more"), (None, text), (None, "other")])).collect()
    assert sorted((str(r.doc.doc_id), len(r.kept)) for r in found) == [("1", 70), ("1", 70), ("1", 74), ("None", 0), ("None", 5)]
