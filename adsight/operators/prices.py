"""Price repair of the raw review dump (one JSON document per line).

Lines are parsed with ``try_parse_json`` into VARIANT values, which keep the
JSON type of every field: a number, a boolean, a string, a JSON null and an
absent key are all told apart without a schema.  A line counts as a JSON
object only when it holds exactly one, with nothing but white space around it.  Records are rewritten as ``map<string, variant>``, so
unknown and nested fields pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.numbers import repair_price_text

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

STATUS_INVALID = "invalid"
STATUS_ABSENT = "absent"
STATUS_NULL = "null"
STATUS_NUMBER = "number"
STATUS_CLEANED = "cleaned"
STATUS_FAILED = "failed"
STATUS_NESTED = "nested"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    """True when a VARIANT value is a JSON number of any kind."""
    t = _json_type(v)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_integer(v: Column) -> Column:
    """True when a VARIANT value is a whole JSON number (``3.0`` counts)."""
    t = _json_type(v)
    return t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``doc`` (the parsed object, NULL unless the line is a JSON object)."""
    # The parser stops after the first value.  Inside a list, anything that follows it on the line shifts or hides the end mark.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(',"end"]')))
    at = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    alone = (_json_type(at(1)) == "STRING") & (F.try_variant_get(listed, "$[1]", "string") == "end") & at(2).isNull()
    return lines.withColumn("doc", F.when(_json_type(at(0)).startswith("OBJECT") & alone, at(0)))


def price_outcome(field: str = "price") -> dict[str, Column]:
    """Per-line ``status`` and repaired ``price`` (expects ``doc`` from ``parse_lines``).

    A price that is an object or a list is ``nested``: neither cleaned nor an error.
    """
    doc = F.col("doc")
    pv = F.try_variant_get(doc, f"$.{field}", "variant")
    text = F.when(_json_type(pv) == "STRING", F.try_variant_get(pv, "$", "string"))
    repaired = repair_price_text(text)
    number = F.when(is_number(pv) | (_json_type(pv) == "BOOLEAN"), F.try_variant_get(pv, "$", "double"))
    status = (F.when(doc.isNull(), F.lit(STATUS_INVALID))
              .when(pv.isNull(), F.lit(STATUS_ABSENT))
              .when(F.is_variant_null(pv), F.lit(STATUS_NULL))
              .when(number.isNotNull(), F.lit(STATUS_NUMBER))
              .when(repaired.isNotNull(), F.lit(STATUS_CLEANED))
              .when(_json_type(pv) != "STRING", F.lit(STATUS_NESTED))
              .otherwise(F.lit(STATUS_FAILED)))
    price = F.when(status == STATUS_NUMBER, number).when(status == STATUS_CLEANED, repaired)
    return {"status": status, "price": price}


def price_repair_status(lines: DataFrame, field: str = "price") -> DataFrame:
    """One row per line: its repair outcome and the repaired value."""
    outcome = price_outcome(field)
    return parse_lines(lines).select("line_no", outcome["status"].alias("status"),
                                     outcome["price"].alias("price"))


def price_cleaning_audit(lines: DataFrame, field: str = "price") -> DataFrame:
    """Repaired strings, and failures (invalid lines, JSON nulls, unrepairable strings)."""
    return audit_counts(price_repair_status(lines, field))


def repair_all(lines: DataFrame, field: str = "price") -> DataFrame:
    """Every line with its outcome: ``(line_no, status, record, line)``.

    ``record`` is the repaired JSON text of a valid record (NULL for an
    invalid line) and ``line`` keeps the raw text of invalid lines only, so
    one parse feeds the repaired records, the quarantine and the audit.
    Numbers and booleans become doubles, repairable strings their number;
    JSON null, unrepairable strings and an absent key stay as they were.
    """
    outcome = price_outcome(field)
    with_outcome = parse_lines(lines).withColumns({"status": outcome["status"], "_new": outcome["price"]})
    as_map = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
    rewritten = F.transform_values(
        as_map,
        lambda k, v: F.when((k == F.lit(field)) & F.col("_new").isNotNull(),
                            F.col("_new").cast("variant")).otherwise(v))
    invalid = F.col("status") == STATUS_INVALID
    return with_outcome.select("line_no", "status", F.when(~invalid, F.to_json(rewritten)).alias("record"),
                               F.when(invalid, F.col("line")).alias("line"))


def repair_records(lines: DataFrame, field: str = "price") -> DataFrame:
    """Valid records with the price repaired: ``(line_no, record, status)``."""
    return repair_all(lines, field).where(F.col("record").isNotNull()).select("line_no", "record", "status")


def audit_counts(status: DataFrame) -> DataFrame:
    """Cleaned and error counts from a frame with a ``status`` column."""
    return status.agg(
        F.count_if(F.col("status") == STATUS_CLEANED).alias("cleaned_count"),
        F.count_if(F.col("status").isin(STATUS_INVALID, STATUS_NULL, STATUS_FAILED)).alias("error_count"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with their line number."""
    return parse_lines(lines).where(F.col("doc").isNull()).select("line_no", "line")


def _typed(doc: Column, name: str, kind: str) -> Column:
    v = F.try_variant_get(doc, f"$.{name}", "variant")
    t = _json_type(v)
    if kind == "double":
        return F.when(is_number(v), F.try_variant_get(v, "$", "double"))
    if kind == "long":
        return F.when(is_integer(v), F.try_variant_get(v, "$", "long"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))


RECORD_FIELDS = [
    ("user_id", "string"), ("parent_asin", "string"), ("asin", "string"), ("rating", "double"),
    ("helpful_vote", "long"), ("verified_purchase", "boolean"), ("timestamp", "long"),
    ("title", "string"), ("text", "string"),
]


def scan_records(lines: DataFrame) -> DataFrame:
    """Typed top-level fields of every valid record; a wrong JSON type gives NULL."""
    parsed = parse_lines(lines).where(F.col("doc").isNotNull())
    doc = F.col("doc")
    cols = [_typed(doc, name, kind).alias(name) for name, kind in RECORD_FIELDS]
    has_price = F.try_variant_get(doc, "$.price", "variant").isNotNull()
    return parsed.select("line_no", *cols, has_price.alias("has_price"))
