import re
from collections import Counter

from pyspark.sql import functions as F

from adsight.llm import quality_rules as rules

PROSE = " ".join(f"word{i}" for i in range(40))
# Texts made up for these tests, odd ones included.
TEXTS = [None, "", " \n\t ", "one", PROSE, f"{PROSE}\n{PROSE}", "a b c d e f g h " * 3, "x y é 😀 #$%\n#$%\n\n#$%", "w " * 5000,
         "a b c d e f g h i a b c d e f g h", "\r\nA\r\nA\r\n", " lead and trail "]
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_count_by_hand(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    found = {r.id: tuple(r[c] for c in COLUMNS) for r in rules.measure(docs).collect()}
    assert found == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_unusual_documents_go_and_usual_ones_stay_in_every_group(spark):
    usual = [(i, " ".join(f"w{i}x{j}" for j in range(30)), lang, source)
             for i, (lang, source) in enumerate([("en", "a"), ("en", None), (None, "b")] * 20)]
    junk = [(1000 + i, " ".join(f"w{j}###$$$" for j in range(30)), lang, source)
            for i, (lang, source) in enumerate([("en", "a"), ("en", None), (None, "b")])]
    measured = rules.measure(spark.createDataFrame(usual + junk, "doc_id int, text string, lang string, source string"))
    found = {r.doc_id: r.kept for r in rules.judge(measured, rules.learn_thresholds(measured)).collect()}
    assert len(found) == 63
    assert {i for i, kept in found.items() if not kept} == {1000, 1001, 1002}


def test_junk_goes_however_much_of_a_source_it_makes_up(spark):
    # Source -> share of junk in percent.  All texts are made up for this test.
    sources = {"clean": 0, "tidy": 0, "fair": 5, "poor": 15, "bad": 40, "worse": 70, "hot": 100}
    rows = [(source, i % 100 < junk, " ".join(f"w{i}x{j}" + "#$" * (i % 100 < junk) for j in range(25)), "en")
            for source, junk in sources.items() for i in range(2000 if source == "hot" else 200)]
    measured = rules.measure(spark.createDataFrame(rows, "source string, junk boolean, text string, lang string"))
    found = rules.judge(measured, rules.learn_thresholds(measured))
    assert found.filter("kept = junk").groupBy("source", "junk").count().collect() == []


def test_an_empty_table_gives_an_empty_result(spark):
    measured = rules.measure(spark.createDataFrame([], "doc_id int, text string, lang string, source string"))
    assert rules.judge(measured, rules.learn_thresholds(measured)).isEmpty()


def test_labelled_good_documents_are_kept_and_bad_ones_are_not(spark, sf01):
    verdicts = rules.document_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    share = {r.quality: r.share for r in verdicts.filter("not base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98
    assert share[0] < 0.1
