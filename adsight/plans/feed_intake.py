"""Bring raw CSV feeds in as typed tables and set malformed records aside.

A record is malformed when it lacks fields, has too many, or holds a value that
does not read as its column's type.  Such records are kept with their text, as
they stood in the file, so that the sender can mend and resend them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.plans.ingest import _in_header_order
from adsight.session import work_folder
from adsight.sources.schemas import TABLES
from adsight.sources.sinks import write_parquet
from adsight.sources.tables import csv_reader, read_parquet, require_columns, table_path

RECORD = "_malformed_record"
#: The feeds that the ad jobs start from.
AD_FEEDS = ("displays", "impressions")


def malformed_path(folder: str, name: str) -> str:
    """Where the malformed records of feed ``name`` are kept."""
    return os.path.join(folder, f"{name}.malformed")


def take_in(spark: SparkSession, source: str, name: str, folder: str) -> DataFrame:
    """Store the CSV feed at ``source`` as ``<folder>/<name>.parquet`` and return that table.

    ``source`` is a file or a folder of files with one header, whose order of
    columns is free; surplus columns are dropped.  Malformed records go to
    ``malformed_path`` as ``(file, record)``.  Text keeps its line breaks, so a
    file is read by one task: large feeds should come as many files.  A missing
    feed or column raises before anything is written, and so does a file whose
    header differs from the others'.
    """
    columns = [f.name for f in TABLES[name].fields]
    raw = csv_reader(spark, multiline=True).csv(source)
    require_columns(raw, columns, source)
    laid = T.StructType([*_in_header_order(TABLES[name], raw.columns).fields, T.StructField(RECORD, T.StringType())])
    reader = csv_reader(spark, multiline=True).schema(laid).option("columnNameOfCorruptRecord", RECORD)
    parsed = reader.option("mode", "PERMISSIVE").option("enforceSchema", False).csv(source)
    # Parsed once; both tables are then cut from the typed rows.
    staged = work_folder(spark, f"{name}-intake")
    write_parquet(parsed.select(*columns, RECORD, F.col("_metadata.file_path").alias("_file")), staged)
    rows = read_parquet(spark, staged)
    write_parquet(rows.where(F.col(RECORD).isNotNull()).select(F.col("_file").alias("file"), F.col(RECORD).alias("record")),
                  malformed_path(folder, name))
    write_parquet(rows.where(F.col(RECORD).isNull()).select(*columns), table_path(folder, name))
    return read_parquet(spark, table_path(folder, name))


def take_in_ad_feeds(spark: SparkSession, sources: dict[str, str], folder: str) -> DataFrame:
    """Store the display and impression feeds under ``folder``; returns the displays."""
    lacking = [name for name in AD_FEEDS if name not in sources]
    if lacking:
        raise ValueError(f"no source given for: {lacking}")
    stored = {name: take_in(spark, sources[name], name, folder) for name in AD_FEEDS}
    return stored["displays"]
