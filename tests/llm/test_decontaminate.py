import random
import re

from adsight.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for k in range(max(1, len(w) - 9)) if w else []:
            window = w[k:k + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def test_hits_match_a_search_by_hand(spark):
    random.seed(3)
    pool = [f"w{i}" for i in range(30)] + ["É", "日本", "Straße"]
    text = lambda n: " ".join(random.choice(pool) for _ in range(n))
    items = [(1, text(25)), (2, text(12)), (3, "Rare phrase!"), (4, None), (5, "..."), (None, text(14)), (7, text(10))]
    items += [(10, items[0][1]), (1, items[1][1])]
    docs = [None, "", "--", text(400), "a rare, PHRASE b rare phrase", "rare"]
    docs += [f"{text(8)} {(t or '').upper()}; {text(5)}" for _, t in items]
    docs += [" ".join((items[0][1] or "").split()[3:13]), items[0][1] + " " + items[1][1] + " x " + items[0][1]]
    frame = spark.createDataFrame([(i % 7, t, "kept", 5) for i, t in enumerate(docs)], "doc_id int, text string, row string, n_hit int")
    found = decontaminate.contamination(frame, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.row for r in found} == {"kept"}
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == order((i % 7, *by_hand(t, items)) for i, t in enumerate(docs))


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c")], "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert [(r.n_words, r.n_hit) for r in decontaminate.contamination(docs, none).collect()] == [(3, 0)]
    assert decontaminate.contamination(docs.limit(0), none).isEmpty()


def test_long_passages(spark):
    item = " ".join(f"w{i}" for i in range(70_000))
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "neither")], "doc_id int, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame([(5, item)], "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == [(1, 70_002, 70_000, ["5"]), (2, 1, 0, [])]
