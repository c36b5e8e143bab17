"""Price repair jobs over the raw review dump (``review_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adsight.operators import prices
from adsight.session import work_folder
from adsight.sources.sinks import write_csv, write_json_lines, write_parquet
from adsight.sources.tables import read_parquet, read_table


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_lines")


def price_repair_status(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of the price repair for every line."""
    return prices.price_repair_status(_lines(spark, tables))


def price_cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of repaired prices and of failures."""
    return prices.price_cleaning_audit(_lines(spark, tables))


def review_price_repair(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Repair every record's price and write the records back as JSON lines.

    One parse of the dump is staged as Parquet; from it come ``records``
    (JSON lines in line order, nulls kept), ``quarantine`` (lines that are
    not JSON objects, with their line numbers) and ``audit`` (cleaned and
    error counts, one CSV row).  Returns the repaired records.
    """
    out = output_dir or work_folder(spark, "review-price-repair")
    staged = os.path.join(out, "staged")
    write_parquet(prices.repair_all(_lines(spark, tables)), staged)
    result = read_parquet(spark, staged)
    records = result.where(result.record.isNotNull()).select("line_no", "record")
    write_json_lines(records.orderBy("line_no"), os.path.join(out, "records"), column="record")
    write_parquet(result.where(result.status == prices.STATUS_INVALID).select("line_no", "line"),
                  os.path.join(out, "quarantine"))
    write_csv(prices.audit_counts(result), os.path.join(out, "audit"), single_file=True)
    return records


def review_line_scan(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Typed records of the dump; lines that are not JSON objects are quarantined."""
    out = output_dir or work_folder(spark, "review-line-scan")
    lines = _lines(spark, tables)
    write_parquet(prices.quarantined_lines(lines), os.path.join(out, "quarantine"))
    return prices.scan_records(lines)


def _line_is_object_sql() -> str:
    return ("COALESCE(json_type(j::JSON) = 'OBJECT' AND regexp_matches(line, '\\}[ \\t\\n\\r]*$'), false)")


_PV = "json_extract(j::JSON, '$.price')"
_PTYPE = f"json_type({_PV})"
_PSTR = "json_extract_string(j::JSON, '$.price')"
_KEPT = f"regexp_replace({_PSTR}, '[^0-9.]', '', 'g')"
_ONE_DOT = (f"(CASE WHEN strpos({_KEPT}, '.') > 0 THEN split_part({_KEPT}, '.', 1) || '.' || "
            f"replace(substr({_KEPT}, strpos({_KEPT}, '.') + 1), '.', '') ELSE {_KEPT} END)")
_REPAIRED = f"(CASE WHEN {_ONE_DOT} IN ('', '.') THEN NULL ELSE TRY_CAST({_ONE_DOT} AS DOUBLE) END)"

PRICE_REPAIR_STATUS_SQL = f"""
WITH v AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM review_lines),
     l AS (SELECT line_no, line, j, {_line_is_object_sql()} AS ok FROM v),
     t AS (SELECT line_no, ok,
                  CASE WHEN ok THEN {_PTYPE} END AS ptype,
                  CASE WHEN ok THEN {_PSTR} END AS pstr,
                  CASE WHEN ok THEN {_REPAIRED} END AS repaired,
                  CASE WHEN ok AND {_PTYPE} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                       THEN TRY_CAST({_PSTR} AS DOUBLE)
                       WHEN ok AND {_PTYPE} = 'BOOLEAN' THEN CASE WHEN {_PSTR} = 'true' THEN 1.0 ELSE 0.0 END
                  END AS num
           FROM l)
SELECT line_no,
       CASE WHEN NOT ok THEN 'invalid' WHEN ptype IS NULL THEN 'absent' WHEN ptype = 'NULL' THEN 'null'
            WHEN ptype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'BOOLEAN') THEN 'number'
            WHEN ptype = 'VARCHAR' AND repaired IS NOT NULL THEN 'cleaned' ELSE 'failed' END AS status,
       CASE WHEN ptype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'BOOLEAN') THEN num
            WHEN ptype = 'VARCHAR' THEN repaired END AS price
FROM t
"""

PRICE_CLEANING_AUDIT_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE status = 'cleaned') AS BIGINT) AS cleaned_count,
       CAST(COUNT(*) FILTER (WHERE status IN ('invalid', 'null', 'failed')) AS BIGINT) AS error_count
FROM ({PRICE_REPAIR_STATUS_SQL}) s
"""



def _typed_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(json_extract(j::JSON, {path}))"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(j::JSON, {path}) AS DOUBLE) END"
    if kind == "long":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j::JSON, {path}) AS BIGINT) END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN json_extract_string(j::JSON, {path}) = 'true' END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j::JSON, {path}) END"


REVIEW_LINE_SCAN_SQL = f"""
WITH v AS (SELECT line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM review_lines),
     l AS (SELECT line_no, line, j, {_line_is_object_sql()} AS ok FROM v)
SELECT line_no, {", ".join(f"{_typed_sql(n, k)} AS {n}" for n, k in prices.RECORD_FIELDS)},
       json_extract(j::JSON, '$.price') IS NOT NULL AS has_price
FROM l WHERE ok
"""
