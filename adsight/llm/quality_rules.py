"""Quality rules whose cutoffs come from the corpus itself.

Fixed cutoffs suit one language or one kind of page.  Here every document gets
a few measures, the measures of each (language, source) group go into mergeable
quantile sketches, and a document is rejected when a measure lies far outside
what is usual in its group.  What is usual comes from the middle and the lower end
of a group, which junk does not reach until it makes up half of it; and no source
may stray too far from its language, so one that is mostly junk does not pass as
usual.  A language with a single source has nothing else to be held against.

Two base rules hold everywhere: a document needs ``MIN_WORDS`` words, and at most
``MAX_REPEAT_PERCENT`` percent of its words may lie in passages that the text
repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, let, stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Words in a passage when looking for repeats.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Size parameter of the quantile sketches: a rank error of about 1 % or less.
SKETCH_K = 400
#: Rows that a group needs before its own quantiles count; smaller groups use their language's.
MIN_GROUP = 200
#: Measure -> how far beyond the median it may lie at least, whatever the spread.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.40, "repeat_share": 0.25, "word_length": 4.0}
#: Fence: median + FENCE * (median - 10th percentile).
FENCE = 4.0
#: How many times as far from its language's median as the language's own fence a source's limit may lie.
SOURCE_REACH = 2.0
#: Quantiles by which each source, large or small, enters its language's sketch.
SOURCE_POINTS = 20


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of each word."""
    def covered(starts: Column) -> Column:
        # A window covers the words up to the next repeated window's start, at most its own length.
        step = F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, s: F.struct((s + WINDOW).alias("end"), (acc["n"] + s + WINDOW - F.greatest(acc["end"], s)).alias("n")))
        return step["n"]

    def repeated_starts(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
        kept = F.filter(ordered, lambda w, i: ((i > 0) & same(i, i - 1)) | same(i, i + 1))
        return F.array_sort(F.transform(kept, lambda w: w["at"]))

    def from_windows(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(ordered, lambda o: covered(repeated_starts(o))))

    def windows_of(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))

    return let(hashes, lambda h: F.when(F.size(h) <= WINDOW, 0).otherwise(let(windows_of(h), from_windows)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules rest on; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_lines`` (lines with a word) and ``n_repeat_words`` (words in 8-word
    passages that occur twice or more).  Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, f"{SPACE}+"), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))
    found = docs.withColumn("_measures", F.struct(counts.alias("w"), by_line.alias("l"), symbols.cast("long").alias("s")))
    return found.withColumns({
        "n_words": F.col("_measures.w.n_words"), "word_chars": F.col("_measures.w.word_chars"),
        "n_symbols": F.col("_measures.s"), "n_dup_lines": F.col("_measures.l.n_dup_lines"),
        "n_repeat_words": F.col("_measures.w.n_repeat_words"), "n_lines": F.col("_measures.l.n_lines"),
    }).drop("_measures")


def _shares() -> dict[str, Column]:
    per = lambda n, d: F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(d)), F.lit(0.0))
    return {"symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
            "repeat_share": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words")}


def learn_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of each measure for every (language, source) group, nulls being a group too.

    Groups below ``MIN_GROUP`` rows take the limits of their language, in whose
    sketch every source weighs the same.  Larger ones have their own, up to
    ``SOURCE_REACH`` times as far out as their language's.
    """
    shares = _shares()
    groups = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(m) for m, c in shares.items()])
    groups = stored(groups, "quality-sketches")
    ranks = F.array(*[F.lit((i + 0.5) / SOURCE_POINTS) for i in range(SOURCE_POINTS)])
    points = groups.select("lang", F.inline(F.arrays_zip(*[
        F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in shares])).alias(*shares))
    langs = points.groupBy("lang").agg(*[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(f"{m}_all") for m in shares])

    def limit(name: str) -> Column:
        def fence(sketch: str, reach: float = 1.0) -> Column:
            at = lambda rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
            return at(0.5) + reach * F.greatest(F.lit(MEASURES[name]), FENCE * (at(0.5) - at(0.1)))

        own = F.least(fence(name), fence(f"{name}_all", SOURCE_REACH))
        return F.when(F.col("n") >= MIN_GROUP, own).otherwise(fence(f"{name}_all"))

    joined = groups.alias("g").join(langs.alias("a"), F.col("g.lang").eqNullSafe(F.col("a.lang")))
    return joined.select("g.lang", "g.source", *[limit(m).alias(f"max_{m}") for m in shares])


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` by joining each document with the limits of its group."""
    limits = limits.select(F.struct("*").alias("_limits"))
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("_limits.lang"))
                           & F.col(source).eqNullSafe(F.col("_limits.source")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, value in _shares().items():
        usual = usual & F.coalesce(value <= F.col(f"_limits.max_{name}"), F.lit(True))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & usual).drop("_limits")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a corpus."""
    measured = stored(measure(documents(spark, folder).select("doc_id", "text", "lang", "source")).drop("text"),
                      "quality-measures")
    return judge(measured, learn_thresholds(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
