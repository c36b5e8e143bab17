"""Decide on pages by their address: curated rules first, then mined ones.

Curated rules name a host and a path prefix.  For addresses that none of them
fits, frequent-pattern mining over labelled pages finds the combinations of address
tokens (host labels, path words, query keys) that mostly lead to bad pages.  They
become rules.  Those below the support and confidence limits are pruned, as are those
that a shorter rule already covers.  An inverted index, keyed by the rarest token of
each rule, matches them: an address meets only rules whose key it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.llm.frames import documents, numbered, stored

#: (host, path prefix, verdict)
CURATED = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
           ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Bad pages that must hold a token combination, however many pages there are: bad hosts are mostly small.
MIN_PAGES = 20
#: Share of bad pages among those that hold the combination.
MIN_CONFIDENCE = 0.8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or for text without ``://``."""
    part = lambda i: F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, ADDRESS, i)).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def curated_rule(host: Column, path: Column, rules=CURATED) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits; null when none does."""
    chain = F.lit(None)
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        chain = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels and the words in them, path words without digits, query keys."""
    tag = lambda name, values: F.transform(F.array_remove(values, ""), lambda x: F.concat(F.lit(f"{name}:"), x))
    query = F.regexp_extract_all(url, F.lit(r"[?&]([A-Za-z_]+)="), F.lit(1))
    return F.array_distinct(F.concat(
        tag("host", F.split(host, r"\.")), tag("word", F.array_except(F.split(host, r"[.-]"), F.split(host, r"\."))), tag("path", F.split(path, r"[/.0-9]+")),
        tag("query", F.coalesce(query, F.array().cast("array<string>")))))


def _held(tokens: str, found: str) -> Column:
    return F.size(F.array_except(tokens, found)) == 0


def _longer(sets: str) -> Column:
    """All sets with one token more that two sorted ``sets`` make, which differ in their last token only."""
    start = lambda s: F.slice(s, F.lit(1), F.size(s) - 1)
    return F.flatten(F.transform(sets, lambda s: F.transform(
        F.filter(sets, lambda t: (start(s) == start(t)) & (F.element_at(s, -1) < F.element_at(t, -1))), lambda t: F.concat(s, F.slice(t, -1, 1)))))


def mine(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``(key, tokens, confidence)`` from rows ``(tokens, bad)``.

    Single tokens are rules where they suffice; the others are combined, by one token
    more in each round.  A set grows on only while it is frequent, no rule yet, and on
    fewer pages than each of its parts: one on the same pages as a part says nothing
    new.  Null labels and no labelled rows give no rules.
    """
    rows = stored(numbered(labelled.filter("bad is not null").select(F.array_distinct("tokens").alias("tokens"), "bad"), "page"), "labelled-pages")
    counts = [F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad_pages")]
    share = F.col("bad_pages") / F.col("pages")
    often = stored(rows.select("bad", F.explode("tokens").alias("token")).groupBy("token").agg(*counts).filter(F.col("bad_pages") >= min_pages), "frequent-tokens")
    rules = often.filter(share >= min_confidence).select(F.col("token").alias("key"), F.array("token").alias("tokens"), share.alias("confidence"))

    held = rows.select("page", "bad", F.explode(F.transform("tokens", lambda t: F.array(t))).alias("tokens"))
    grown = often.select(F.array("token").alias("tokens"), "pages", "bad_pages").filter(share < min_confidence)
    while not grown.isEmpty():
        sets = held.join(grown.select("tokens"), "tokens").groupBy("page", "bad").agg(F.sort_array(F.collect_list("tokens")).alias("sets"))
        held = stored(sets.select("page", "bad", F.explode(_longer("sets")).alias("tokens")), "longer-sets")
        parts = held.groupBy("tokens").agg(*counts).filter(F.col("bad_pages") >= min_pages).select(
            F.col("tokens").alias("whole"), F.struct("pages", "bad_pages").alias("n"), F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("tokens"))
        found = parts.join(grown.select("tokens", "pages"), "tokens").filter("pages > n.pages").groupBy("whole", "n").agg(F.count(F.lit(1)).alias("parts"))
        found = stored(found.filter(F.col("parts") == F.size("whole")).select(F.col("whole").alias("tokens"), "n.*"), "token-sets")
        # Pages are looked up by the rarest token of a rule: only those that hold it can match.
        good = found.filter(share >= min_confidence).select("tokens", share.alias("confidence"), F.explode("tokens").alias("token"))
        rules = rules.unionAll(good.join(often, "token").groupBy("tokens", "confidence").agg(F.min(F.struct("pages", "token")).alias("rarest")).select(
            "rarest.token", "tokens", "confidence"))
        grown = found.filter(share < min_confidence)
    return stored(rules, "mined-rules")


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``(page, host, path, rule, verdict, confidence)`` for each row of ``pages``.

    ``page`` holds the row's columns.  ``rule`` is the curated rule, if any;
    ``confidence`` is that of the strongest mined rule, where no curated one fits.
    Pages that no rule speaks against are allowed, and so are null addresses.
    """
    host, path = host_and_path(F.col("address"))
    rows = numbered(pages.select(F.struct("*").alias("page"), F.col(url).alias("address")))
    rows = rows.withColumns({"host": host, "path": path})
    rows = stored(rows.select("row", "page", "host", "path", curated_rule(F.col("host"), F.col("path")).alias("curated"),
                              tokens(F.col("address"), F.col("host"), F.col("path")).alias("found")), "addresses")
    open_rows = rows.filter("curated is null").select("row", "found", F.explode("found").alias("key"))
    hits = open_rows.join(rules, "key").filter(_held("tokens", "found"))
    strongest = hits.groupBy("row").agg(F.max("confidence").alias("confidence"))
    return rows.join(strongest, "row", "left").select(
        "page", "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce("curated.verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page.

    An address ends in the number of the document it shows; pages of toxic or
    low-quality documents are the bad examples to learn from.
    """
    pages = documents(spark, folder, "pages").select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    labels = documents(spark, folder, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    labelled = pages.select(F.regexp_extract(path, r"([0-9]+)[^0-9]*$", 1).try_cast("long").alias("doc_id"), tokens(F.col("url"), host, path).alias("tokens"))
    labelled = labelled.join(labels.filter("bad is not null"), "doc_id")
    return judge(pages, mine(labelled)).select("page.page_id", "host", "path", "rule", "verdict")
