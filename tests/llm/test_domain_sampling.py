import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from adsight.llm import domain_sampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def by_hand(docs, target):
    """Every step in plain Python, over ``(doc_id, text)`` rows and target texts."""
    def buckets(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2) for i in range(len(words) - n + 1)]

    own = {i: buckets(text) for i, text in docs}
    s, t = Counter(b for _, x in own.values() for b in x), Counter(b for text in target for b in buckets(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = {}
    for i, (n, x) in own.items():
        weight = sum(map(gain, x)) // len(x) if x else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [i, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[:25 * len(fit) // 100], 1):
        out[i][4] = rank
    return sorted(map(tuple, out.values()))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_weights_and_draw_match_plain_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("text").collect()]
    found = domain_sampling.benchmark_like_documents(spark, tables).collect()
    assert sorted(map(tuple, found)) == by_hand(docs, target)


def test_odd_rows(spark):
    texts = [None, "", " .!? ", "É" * 70000, "A-b  a\tB\x7f1", " ".join(["same words again"] * 30000), " ".join(["same words again"] * 7), None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, score string, doc string")
    target = spark.createDataFrame([("same words",), (None,)], "text string")
    found = domain_sampling.resampled(docs, target, drawn=100).select("doc.doc_id", "n_features", "weight", "score", "rank").collect()
    assert [r[:4] for r in sorted(map(tuple, found))] == [r[:4] for r in by_hand(enumerate(texts), ["same words"])]
    assert {r.doc_id for r in found if r["rank"]} == {5, 6}
    keyless = docs.selectExpr("cast(null as int) doc_id", "text").unionAll(docs.select("doc_id", "text"))
    assert domain_sampling.resampled(keyless, target).count() == 16
    assert domain_sampling.resampled(docs.limit(0), target.limit(0)).isEmpty()
