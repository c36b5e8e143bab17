import re

from pyspark.sql import functions as F

from adsight.llm import secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = [("assign", ASSIGN, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
         ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
# Credentials made up for these tests.
TEXTS = [None, "", "no secrets here", 'é😀 PassWord: "hunter22" token=abc api_key = ' + "0123456789abcdef" * 2, "token: token: abcdefgh",
         "AKIA" + "A" * 16 + " AKIAAKIA AKIA" + "B" * 30, "deadbeef" * 3, "f" * 23, "secret=" + "a1" * 3000, "passwd==x=yzabc\nSECRET : 'q-w.e/r+t'"]


def by_hand(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, fits) in enumerate(KINDS)
             for m in pattern.finditer(text or "") if fits(m)]
    return ",".join(x[2] for x in sorted(found))


def scan(spark, rows):
    return secret_scan.secrets(spark.createDataFrame(rows, "doc_id int, source string, text string"))


def test_base_spans_match_a_search_by_hand(spark):
    found = scan(spark, [(i, None, t) for i, t in enumerate(TEXTS)])
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    assert {r[0]: r[1] for r in found.select("doc.doc_id", secret_scan.joined(base)).collect()} == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_copied_examples_are_told_from_keys_of_one_owner(spark):
    # Both keys are made up for this test.
    example, own = "sk-Example0123456789abcXYZ", "sk-Own9876543210zyxwvuABC"
    rows = [(i, f"site{i % 4}", f"use {example} as key, password={example}") for i in range(40)] + [(100, "site1", f"my key {own} and {own}")]
    found = {r.doc_id: (r.text, r.spans) for r in scan(spark, rows).select(
        "doc.doc_id", secret_scan.redacted(F.col("doc.text"), F.col("secrets")).alias("text"), secret_scan.joined(F.col("secrets")).alias("spans")).collect()}
    assert found[100][0] == "my key [SECRET] and [SECRET]"
    assert found[0] == (rows[0][2], f"assign:{len('use  as key, ') + len(example)}:{len(rows[0][2])}")


def test_empty_table(spark):
    assert scan(spark, []).isEmpty()
