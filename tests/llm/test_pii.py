import random
import re

import numpy as np
import pyarrow as pa

from adsight.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def checksum(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_hand(text):
    rules = [(EMAIL, lambda t: True), (IP, lambda t: max(map(int, t.split("."))) <= 255),
             (CARD, lambda t: 12 <= len(digits(t)) <= 19 and checksum(digits(t))), (PHONE, lambda t: 9 <= len(digits(t)) <= 15)]
    return sorted((m.start(), i, m.end()) for i, (p, fits) in enumerate(rules) for m in p.finditer(text) if fits(m[0]))


def test_entities_by_form_match_a_plain_search():
    random.seed(7)
    parts = ["a", "b.c", "@", "x@y.z", "_", "é", "1", "42", "255", "256", ".", "-", " ", "+", "+49 (30) ", "4111 1111 1111 1111", "10.0.0.1", "000", "(", "\n", "٣"]
    for _ in range(4000):
        text = "".join(random.choice(parts) for _ in range(random.randrange(25)))
        assert pii.seeds(text) == by_hand(text), text


def test_very_long_runs_take_linear_time():
    assert pii.seeds("a" * 300_000 + " x@y.zz " + "7" * 300_000 + "+1" + " " * 100_000) == [(300_001, 0, 300_007)]


def test_contexts_of_known_entities_reveal_unknown_identifiers(spark):
    # All numbers are made up for this test.
    rows = [(i, f"Dear team, my contact is user{i}@mail.example for now") for i in range(20)]
    rows += [(100 + i, f"Well, my contact is QX-{i}2345-B for now") for i in range(4)] + [(200, "Sold 123456 units in total"), (201, None), (202, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc.doc_id: [(s.start, pii.KINDS[s.rank], s.stop) for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert found[0] == [(25, "email", 43)]
    assert all(found[100 + i] == [(20, "id", 30)] for i in range(4))
    assert found[200] == found[201] == found[202] == []
    assert pii.personal_data(docs.limit(0)).isEmpty()


def test_as_many_unknown_identifiers_as_seeds_are_found_but_not_after_common_words(spark):
    # All numbers are made up for this test.
    rows = [f"Hello, my contact is user{i}@mail.example for now" for i in range(20)]
    rows += [f"Hello, my contact is QX-{i + 10}345-B for now" for i in range(20)]
    words = "red green blue tall short warm cold quick slow loud".split()
    rows += [f"We saw the letter from user{i}@mail.example today" for i in range(8)] + [f"We saw the letter from {w}ville today" for w in words]
    rows += [f"We saw the letter from {i + 10}345-KL today" for i in range(8)]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").selectExpr("text", "text as copy")
    found = {r.doc.copy: [r.doc.copy[s.start:s.stop] for s in r.spans if pii.KINDS[s.rank] == "id"] for r in pii.personal_data(docs).collect()}
    assert len(found) == len(rows)
    assert {t for t in rows if found[t]} == {t for t in rows if "QX-" in t}


def test_ordinary_words_are_told_only_until_a_pattern_is_settled():
    texts = pa.array([f"the word{chr(97 + i)}{chr(97 + j)} of" for i in range(20) for j in range(20)])
    enough = np.full(pii.SLOTS, 3, np.uint8)
    found = pa.Table.from_batches(pii._ordinary(enough)(iter([pa.record_batch([texts], names=["text"])] * 3))).to_pandas()
    assert found.groupby("pattern").size().max() == 8 and not found.duplicated().any()
