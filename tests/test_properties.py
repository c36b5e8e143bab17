import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adsight.functions.numbers import repair_price_text
from adsight.functions.text import STOP_WORDS, tokenize, word_count

PRICE_CHARS = "0123456789..,$ -€Rsn/a٣"
TEXT_CHARS = "ab cAB_é\tÉ\n9 4x日本😀,.!- "


def _repair(text):
    kept = re.sub(r"[^0-9.]", "", text)
    if "." in kept:
        head, tail = kept.split(".", 1)
        kept = head + "." + tail.replace(".", "")
    return None if kept in ("", ".") else float(kept)


def _tokens(text):
    words = re.findall(r"[^\W]{2,}", text.lower())
    return [w for w in words if w not in STOP_WORDS and not w.isdigit()]


def _words(text):
    return len(re.split(r"[ \t\n\x0b\f\r]+", text))



@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=PRICE_CHARS, max_size=14), min_size=1, max_size=200))
def test_price_repair_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "price string")
    got = [r[0] for r in df.select(repair_price_text("price")).collect()]
    assert got == [_repair(v) for v in values]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=TEXT_CHARS, max_size=40), min_size=1, max_size=200))
def test_tokens_and_word_counts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    got = df.select(tokenize("text"), word_count("text")).collect()
    assert [r[0] for r in got] == [_tokens(v) for v in values]
    assert [r[1] for r in got] == [_words(v) for v in values]


def _bin_by_edges(v, bins, edge):
    if v is None or v < edge(1) or v > edge(bins + 1):
        return None
    for b in range(1, bins + 1):
        if edge(b) <= v < edge(b + 1) or (b == bins and v == edge(bins + 1)):
            return b
    return None


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.floats(min_value=-0.1, max_value=1.1, allow_nan=False),
                          st.integers(min_value=0, max_value=50).map(lambda b: b / 50.0)),
                min_size=1, max_size=300))
def test_ctr_bins_follow_their_edges(spark, values):
    from pyspark.sql import functions as F

    from adsight.operators.ads import assign_bin
    df = spark.createDataFrame([(float(v),) for v in values], "ctr double")
    def edge_col(b):
        return (b - 1).cast("double") / F.lit(50.0)
    got = [r[0] for r in df.select(assign_bin(F.col("ctr"), 50, edge_col)).collect()]
    assert got == [_bin_by_edges(float(v), 50, lambda b: (b - 1) / 50.0) for v in values]
