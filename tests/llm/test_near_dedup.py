import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adsight.llm import components, near_dedup, paragraph_dedup


def groups(found):
    out = defaultdict(set)
    for r in found:
        out[r["class"]].add(r.doc.doc_id)
    return {frozenset(x) for x in out.values()}


def test_edited_copies_are_grouped_and_others_left_alone(spark):
    random.seed(1)
    text = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    rows, expected = [], []
    for size in (60, 90, 400, 3000):
        base = text(size)
        inserted = base[:size // 2] + ["new"] + base[size // 2:]
        shuffled = base[size // 2:] + base[:size // 2]
        ids = range(len(rows), len(rows) + 5)
        rows += [" ".join(x) for x in (base, inserted, base, shuffled, text(size))]
        expected += [{ids[0], ids[1], ids[2]}, {ids[4]}]
        expected += [{ids[3]}]  # the same shingles in another order are no near copy
    rows += [None, "", "one two", "One, two!", "one two three"]
    n = len(rows)
    expected += [{n - 5}, {n - 4}, {n - 3, n - 2}, {n - 1}]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id int, text string, class string")
    found = near_dedup.near_duplicates(docs).collect()
    assert groups(found) == {frozenset(x) for x in expected}
    assert {r.doc.doc_id for r in found if r.kept} == {min(x) for x in expected}


def test_every_link_of_a_large_group_of_copies_is_found(spark):
    random.seed(2)
    base = [f"w{random.randrange(5000)}" for _ in range(200)]
    copies = []
    for _ in range(300):
        copy = list(base)
        for _ in range(random.randrange(1, 4)):
            copy[random.randrange(200)] = f"n{random.random()}"
        copies.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([" ".join(base), *copies])), "doc_id int, text string")
    assert sum(r.kept for r in near_dedup.near_duplicates(docs).collect()) == 1


@pytest.mark.parametrize("changed", [0.02, 0.05])
def test_copies_with_changed_words_are_linked(spark, changed):
    random.seed(8)
    text = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    rows, similar = [], []
    for i in range(150):
        base = text(random.choice([80, 400]))
        copy = [f"n{random.randrange(10**9)}" if random.random() < changed else w for w in base]
        rows += [base, copy]
        kept = sum(x == y for x, y in zip(base, copy))
        if kept / (2 * len(base) - kept) >= 0.8:
            similar.append({2 * i, 2 * i + 1})
    found = groups(near_dedup.near_duplicates(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id int, text string")).collect())
    assert all(len(g) <= 2 for g in found)
    assert len(similar) > 140 and sum(pair in found for pair in similar) >= 0.97 * len(similar)


def best_alignment(a, b):
    """Longest common subsequence by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b):
            row[j + 1] = above[j] + 1 if x == y else max(above[j + 1], row[j])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_alignment_is_close_to_the_best_one():
    random.seed(9)
    short = 0
    for _ in range(150):
        a = [random.randrange(300) for _ in range(random.choice([3, 40, 200]))]
        b = list(a)
        for _ in range(random.randrange(1 + len(a) // 12)):
            at = random.randrange(len(b))
            b[at:at + random.choice([0, 1, 1, 2])] = [random.randrange(300)]
        found = near_dedup.aligned_share(np.array(a, np.uint32), np.array(b, np.uint32))
        best = best_alignment(a, b)
        assert found <= best + 1e-9
        short += found < best - 0.06
    assert short <= 3  # several edits within a few words can hide what lies between them
    assert near_dedup.aligned_share(np.arange(100, dtype=np.uint32), np.roll(np.arange(100, dtype=np.uint32), 50)) < 0.5


def test_similar_pairs_are_found_among_texts_that_share_a_template(spark):
    random.seed(3)
    template = [f"t{i}" for i in range(340)]
    own = lambda n: [f"w{random.random()}" for _ in range(n)]
    rows = [template + own(60) for _ in range(600)]
    pairs = []
    for _ in range(80):
        text = template + own(60)
        pairs.append({len(rows), len(rows) + 1})
        rows += [text, text[:-25] + own(25)]  # 371 of 396 shingles in common
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id int, text string")
    assert groups(near_dedup.near_duplicates(docs).collect()) == {frozenset({i}) for i in range(600)} | {frozenset(p) for p in pairs}


def test_components_match_a_search_by_hand(spark):
    random.seed(4)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(80)] + [(2000, i) for i in range(2001, 2100)]
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, top(x)) for x in root)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id int, text string")).isEmpty()


def test_similar_texts_are_found_where_even_rare_shingles_are_crowded(spark):
    random.seed(5)
    texts = []
    for _ in range(150):
        base = random.sample(range(20), 10)
        texts += [set(base), {*base[1:], random.choice([x for x in range(20) if x not in base])}]
    texts = [set(x) for x in {tuple(sorted(t)) for t in texts}]
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if len(a & texts[j]) >= 0.8 * len(a | texts[j]):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    rows = [(i, i, 10, [1], bytearray(np.array(sorted(t), np.uint32).tobytes())) for i, t in enumerate(texts)]
    sketched = spark.createDataFrame(rows, "row long, same long, n int, bands array<long>, content binary")
    found = {r["same"]: r["class"] for r in near_dedup.linked_groups(sketched, paragraph_dedup._similar, lambda x: x).collect()}
    assert len({(root[i], found.get(i, i)) for i in range(len(texts))}) == len(set(root)) == len({found.get(i, i) for i in range(len(texts))})


def test_pairs_with_changes_all_over_are_found_in_a_crowded_bucket(spark):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(120):
        text = rng.integers(0, 1 << 32, 100, np.uint32)
        edited = text.copy()
        edited[5::12] = rng.integers(0, 1 << 32, 8, np.uint32)  # 92 of 108 words in common, but few runs of five
        texts += [text, edited]
    rows = [(i, i, 100, [1], bytearray(t.tobytes())) for i, t in enumerate(texts)]
    sketched = spark.createDataFrame(rows, "row long, same long, n int, bands array<long>, content binary")
    found = {r["same"]: r["class"] for r in near_dedup.linked_groups(sketched, near_dedup._aligned, lambda words: words).collect()}
    assert found == {i: i - i % 2 for i in range(240)}


def test_blocks_of_a_bucket_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    test_pairs_with_changes_all_over_are_found_in_a_crowded_bucket(spark)


def test_pairs_are_named_once_and_only_where_enough_words_can_agree():
    rng = np.random.default_rng(7)
    text = rng.integers(0, 1 << 32, 700, np.uint32)
    close, far = text.copy(), text.copy()
    close[:40] = rng.integers(0, 1 << 32, 40, np.uint32)
    far[300:400] = rng.integers(0, 1 << 32, 100, np.uint32)  # 600 of 800 words in common
    shared = [3, 5, 9]
    batch = pa.record_batch({"node": [1, 2, 3], "buckets": [shared] * 3, "content": [x.tobytes() for x in (text, close, far)]})
    counted = pa.Table.from_batches(near_dedup._counted(lambda words: words)([batch]))
    same = {c: [0] * 3 for c in ("block", "low", "high")}
    pairs = []
    for bucket in shared:
        members = pa.table({"node": [1, 2, 3], "n": [700] * 3, "root": [1, 2, 3], "bucket": [bucket] * 3, **same,
                            "buckets": [shared] * 3, "counts": counted["counts"]})
        pairs += near_dedup._alike(members).to_pylist()
    assert pairs == [{"a": 2, "b": 1}]
