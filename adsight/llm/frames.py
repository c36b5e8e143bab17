"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that any executor can read, so a lost
    executor costs only the tasks it was running.  Columns can be pruned when
    reading, unlike with ``checkpoint()``.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str = "row") -> DataFrame:
    """Add a number that is unique to each row; it is stable once ``stored``."""
    return df.withColumn(column, F.monotonically_increasing_id())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
