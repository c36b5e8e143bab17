import os
import random

import pytest

from adsight.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
PARTS = ["the", "ation", "a", "1", "'s", "'", "!!", "\u00e9", "e\u0301", "ß", "…", "😀", "THE", "<|endoftext|>", "İ", " ", "\n", "'re", "\ud55c", "\u1100\u1161"]


def whole(text):
    return bpe.tokenizer(PATH).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("parts", [PARTS, [p for p in PARTS if p.strip()], ["a", "b", "th", "e"]])
def test_halves_join_to_the_encoding_of_the_whole(parts):
    random.seed(len(parts))
    for _ in range(300):
        text = "".join(random.choice(parts) for _ in range(random.randrange(300)))
        assert bpe.encode_tree(text, PATH, leaf=random.choice([16, 50])).ids.tolist() == whole(text)


def test_ids_and_texts_match_the_tokenizer(spark):
    random.seed(9)
    texts = [None, "", " \n", "Hello, World's end", "x" * 20000, "".join(random.choice(PARTS) for _ in range(9000)), " ".join(["same words"] * 4000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = bpe.decode_ids(bpe.encode_texts(docs, PATH, piece=5000), PATH)
    for r in found.collect():
        ids = whole(texts[r.doc.doc_id])
        assert r.ids == ids
        assert r.decoded == bpe.tokenizer(PATH).decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), PATH).isEmpty()


def test_only_what_the_tokenizer_takes_for_white_space_parts_runs(spark):
    # Control characters put between letters for this test.
    texts = [f"a{chr(c)}b {chr(c)} c" for c in range(0x3100) if c < 0x100 or chr(c).isspace() or 0x2000 <= c < 0x2070]
    texts += ["a\x1cb\x1d\x1e c\x1f", "\x1c"]
    found = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), PATH).collect()
    assert {r.doc.doc_id: r.ids for r in found} == {i: whole(t) for i, t in enumerate(texts)}
