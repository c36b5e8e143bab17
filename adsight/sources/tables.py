"""Readers for the input feeds and the formats the jobs hand over in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from adsight.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset each)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None, verify: bool = False) -> DataFrame:
    """Read one input feed with its declared schema.

    Fails loudly when the dataset is missing.  With a declared schema Spark
    fills columns absent from the files with NULL; ``verify`` instead checks
    the stored schema (file footers only) and raises when a needed column is
    missing.  ``columns`` narrows the projection early; Catalyst would prune
    anyway, but it documents intent.
    """
    schema = TABLES[name]
    path = table_path(folder, name)
    if verify:
        stored = set(spark.read.parquet(path).columns)
        needed = columns or [f.name for f in schema.fields]
        missing = [c for c in needed if c not in stored]
        if missing:
            raise ValueError(f"{name} at {path} lacks required columns: {missing}")
    df = spark.read.schema(schema).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset written by one of the jobs."""
    return spark.read.parquet(path)


# Our CSV writers emit NULL as an unquoted empty field and '' as a quoted
# empty field.  The parser returns its null marker for the former and its
# empty marker for the latter, so reading with a null marker that is not ''
# keeps the two apart.
_UNQUOTED_EMPTY = "\u0000"


def csv_reader(spark: SparkSession, multiline: bool = False) -> DataFrameReader:
    """Reader of the CSV dialect that ``sinks.write_csv`` writes, without a schema."""
    return (spark.read.option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read CSV with a header, as written by ``sinks.write_csv``.

    With a schema no inference pass runs; without one, types are inferred.
    ``multiline`` must be set for files whose text fields contain newlines.
    NULL and empty strings are told apart.
    """
    reader = csv_reader(spark, multiline)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON lines; with a schema no inference pass runs.

    Mixed-type fields infer as strings.  For feeds with malformed lines use
    ``read_text_lines`` and ``operators.prices.parse_lines`` instead, which
    keep the malformed lines aside rather than turning them into NULL rows.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines (or any text) file as ``(line_no, line)``.

    Line numbers come from ``monotonically_increasing_id`` and are unique but
    not consecutive; feeds that carry their own line number should be read as
    tables instead.
    """
    from pyspark.sql import functions as F
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str = "input") -> DataFrame:
    """Raise when any required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
    return df


def select_present(df: DataFrame, columns: list[str], required: tuple[str, ...] = (), what: str = "input") -> DataFrame:
    """Project the listed columns that exist, in list order; guard the required ones."""
    require_columns(df, list(required), what)
    return df.select(*[c for c in columns if c in df.columns])
