import random

from adsight.llm import paragraph_dedup


def test_repeated_and_edited_paragraphs_are_found_where_they_stand(spark):
    random.seed(5)
    text = lambda n: [f"w{random.randrange(9000)}" for _ in range(n)]
    passage = text(60)
    edited = [*passage[:30], "other", *passage[31:]]
    short = " ".join(text(12))
    docs = [None, "", short, f"{short}\n{' '.join(text(50))}", f"é😀\n{' '.join(passage)}\n{short}", f"{' '.join(text(80))}\n{' '.join(edited)}",
            f"{' '.join(passage)}\n{' '.join(passage)}"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id int, text string, start string")
    found = paragraph_dedup.repeated_lines(frame).collect()
    assert len({r["class"] for r in found}) == 1
    assert sorted((r.doc.doc_id, docs[r.doc.doc_id][r.start:r.stop], r.removed) for r in found) == sorted([
        (4, " ".join(passage), False), (5, " ".join(edited), True), (6, " ".join(passage), True), (6, " ".join(passage), True)])
    assert paragraph_dedup.repeated_paragraphs(frame.limit(0)).isEmpty()


def covered(found, docs):
    """Code points of each document that repeated passages cover."""
    out = [set() for _ in docs]
    for r in found:
        out[r.doc.doc_id].update(range(r.start, r.stop))
    return out


def test_shared_runs_are_found_inside_lines_and_across_them(spark):
    random.seed(6)
    text = lambda n: [random.choice(["é", "w", "😀"]) + str(random.randrange(9000)) for _ in range(n)]
    docs, shared = [None, "", "same " * 300, "same " * 200], {2: "same " * 290, 3: "same " * 190}
    for i in range(60):
        passage = text(random.choice([50, 55, 90]))
        for _ in range(random.choice([2, 3])):
            own = [*text(random.randrange(70)), *passage, *text(random.randrange(70))]
            shared[len(docs)] = passage
            docs.append("".join(w + random.choice([" ", ", ", "\n"]) for w in own))
    alone = range(len(docs), len(docs) + 60)
    docs += [" ".join(text(200)) for _ in alone]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id int, text string, class string")
    found = paragraph_dedup.repeated_passages(frame).collect()
    parts = covered(found, docs)
    assert all(parts[i] for i in shared) and not any(parts[i] for i in [0, 1, *alone])
    for r in found:
        words = paragraph_dedup.words_of(paragraph_dedup.pa.array([docs[r.doc.doc_id][r.start:r.stop]]))
        assert len(words.starts) == paragraph_dedup.PASSAGE
        if r.doc.doc_id > 3:
            assert set(docs[r.doc.doc_id][r.start:r.stop].replace(",", "").split()) <= set(shared[r.doc.doc_id])
    # A text that repeats one word is covered but for its last passage.
    assert len(parts[2]) >= 5 * (300 - paragraph_dedup.PASSAGE) - 15 and len(parts[3]) >= 5 * (200 - paragraph_dedup.PASSAGE) - 15
    firsts = [r["class"] for r in found if not r.removed]
    assert len(firsts) == len(set(firsts)) == len({r["class"] for r in found})
    both = paragraph_dedup.repeated_paragraphs(frame)
    assert both.filter("not whole_line").count() == len(found)
    assert paragraph_dedup.repeated_paragraphs(frame.limit(0)).isEmpty()
