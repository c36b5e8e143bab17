"""Ingest feeds kept as CSV (with a header) or JSON lines into the Parquet layout the jobs read.

Each feed is read with its declared schema, so no inference pass runs and a
malformed value becomes NULL instead of changing a column's type; required
columns are checked against the file header first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsight.sources.schemas import TABLES
from adsight.sources.sinks import write_parquet
from adsight.sources.tables import read_csv, read_json_lines, read_parquet, table_path


def ingest_csv_feed(spark: SparkSession, source: str, name: str, feeds: str,
                    multiline: bool = False) -> DataFrame:
    """Convert one CSV feed into ``<feeds>/<name>.parquet`` and return it."""
    schema = TABLES[name]
    header = spark.read.option("header", True).option("multiLine", multiline).csv(source).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{source} lacks columns of {name}: {missing}")
    df = read_csv(spark, source, schema=_in_header_order(schema, header), multiline=multiline)
    out = table_path(feeds, name)
    write_parquet(df.select(*[f.name for f in schema.fields]), out)
    return read_parquet(spark, out)


def ingest_json_feed(spark: SparkSession, source: str, name: str, feeds: str) -> DataFrame:
    """Convert one JSON-lines feed (one object per line) into ``<feeds>/<name>.parquet``."""
    schema = TABLES[name]
    out = table_path(feeds, name)
    write_parquet(read_json_lines(spark, source, schema), out)
    return read_parquet(spark, out)


def _in_header_order(schema, header: list[str]):
    """The declared schema laid out in the file's column order (CSV binds by position)."""
    from pyspark.sql import types as T
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name.get(c, T.StructField(c, T.StringType())) for c in header])
