"""Find credentials in a corpus and tell live-looking ones from copied examples.

A token that many owners publish is an example from some manual; one that only
a single owner has looks live.  Candidates are hashed, and for every hash the
whole corpus is asked how many repositories and how many owners hold it.

Kinds of spans, in the order used for ties:

* ``assign`` -- a value of ``MIN_VALUE`` characters or more assigned to a name such as ``password``;
* ``access`` -- access key ids that start with ``AKIA``;
* ``hex``    -- hexadecimal strings of ``MIN_HEX`` characters or more;
* ``key``    -- other long strings that mix letters and digits, reported only when
  few owners have them: corpus-wide frequency is what makes them credentials.

Everything runs as built-in expressions, aggregates, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored

MIN_VALUE = 6
MIN_HEX = 24
#: A value that so many owners hold is a shared example.
SHARED_OWNERS = 3
#: Kind -> (pattern, group that holds the secret itself).
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0),
    "hex": (rf"[0-9a-f]{{{MIN_HEX},}}+", 0),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9][A-Za-z+/_=-]*+[0-9][A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z][0-9+/_=-]*+[A-Za-z])"
            r"[A-Za-z0-9+/_=-]{20,}+", 0),
}
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind in text order: text skipped before, length, value hash; null when there are none.

    The length before a match is that of the piece which ``split`` leaves there.
    """
    pattern, group = PATTERNS[kind]
    regex = F.lit(pattern)
    value = F.regexp_extract_all(text, regex, F.lit(group))
    whole = F.regexp_extract_all(text, regex, F.lit(0)) if group else value
    found = F.arrays_zip(F.split(text, pattern, -1).alias("skipped"), whole.alias("whole"), value.alias("value"))
    described = F.transform(F.filter(found, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        F.length(m["skipped"]).alias("before"), F.length(m["whole"]).alias("length"),
        F.length(m["value"]).alias("value_length"), F.sha2(m["value"], 256).alias("value")))
    return F.when(text.rlike(pattern), described)


def candidates(docs: DataFrame, text: str, owner: str, repository: str, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, spans)``: numbered rows with their own columns packed in ``doc``, and every candidate's position.

    Positions count code points; ``stop`` is exclusive.
    """
    rows = numbered(docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.col(owner).cast("string").alias("owner"),
                                F.col(repository).cast("string").alias("repository"),
                                F.coalesce(F.col(text), F.lit("")).alias("body")))
    rows = stored(rows.select("row", "doc", "owner", "repository", F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), _matches(F.col("body"), kind).alias("matches"))
        for i, kind in enumerate(PATTERNS)]).alias("kinds")), "secret-candidates")
    each = rows.select("row", "owner", "repository", F.explode("kinds").alias("k")).select(
        "row", "owner", "repository", "k.rank", "k.kind", F.posexplode("k.matches").alias("nth", "m"))
    upto = Window.partitionBy("row", "rank").orderBy("nth")
    spans = each.withColumn("stop", F.sum(F.col("m.before") + F.col("m.length")).over(upto)).select(
        "row", "owner", "repository", "rank", "kind", (F.col("stop") - F.col("m.length")).alias("start"), "stop",
        F.col("m.value").alias("value"), F.col("m.value_length").alias("value_length"))
    return rows, spans.filter((F.col("kind") != "assign") | (F.col("value_length") >= MIN_VALUE))


def ownership(spans: DataFrame) -> DataFrame:
    """For each value: the distinct repositories and owners that hold it; nulls count as one owner or repository."""
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("value", "owner").agg(F.count("one").alias("n"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))


def secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
            keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (its columns, or those in ``keep``) and ``secrets``, an array sorted by position.

    Each secret has ``kind``, ``start``, ``stop``, ``n_owners``, ``n_repositories``
    and ``live`` (fewer than ``SHARED_OWNERS`` owners).  Null and empty texts
    have none.  A ``key`` inside an earlier span is not repeated.
    """
    rows, spans = candidates(docs, text, owner, repository, keep)
    spans = stored(spans, "secret-spans")
    owners = stored(ownership(spans), "secret-owners")
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    known = (spans.drop("owner", "repository").join(owners, "value")
             .withColumn("live", F.col("n_owners") < SHARED_OWNERS)
             .filter(F.col("kind").isin(*BASE_KINDS) | F.col("live"))
             .withColumn("reached", F.coalesce(F.max("stop").over(before), F.lit(0))))
    known = known.filter(F.col("kind").isin(*BASE_KINDS) | (F.col("start") >= F.col("reached")))
    by_row = known.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "rank", "stop", "kind", "live", "n_owners", "n_repositories"))).alias("secrets"))
    none = F.array().cast(by_row.schema["secrets"].dataType)
    hit = F.exists("kinds", lambda k: k["matches"].isNotNull())
    with_hits = rows.filter(hit).select("row", "doc").join(by_row, "row", "left").select("doc", F.coalesce("secrets", none).alias("secrets"))
    return rows.filter(~hit).select("doc", none.alias("secrets")).unionAll(with_hits)


def redacted(text: Column, found: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every live secret replaced by ``mask``; shared examples stay."""
    live = F.filter(found, lambda s: s["live"])
    # Spans may overlap: each is cut to what lies beyond the farthest end before it.
    merged = F.aggregate(live, F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out")), lambda acc, s: F.struct(
        F.greatest(acc["end"], s["stop"]).alias("end"),
        F.when(s["stop"] <= acc["end"], acc["out"]).otherwise(F.concat(
            acc["out"],
            F.when(s["start"] >= acc["end"],
                   F.concat(F.substring(text, (acc["end"] + 1).cast("int"), (s["start"] - acc["end"]).cast("int")), F.lit(mask)))
            .otherwise(F.lit("")))).alias("out")))
    rest = F.concat(merged["out"], F.substring(text, (merged["end"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(live) > 0, rest).otherwise(text)


def joined(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a document is a repository of its source."""
    found = secrets(documents(spark, folder).select("doc_id", "source", "text"), keep=["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
