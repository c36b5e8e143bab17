"""Live ad traffic: hourly displays, views, clicks and click-through rate per platform.

Both feeds are read as streams and meet on display_id, so that an impression
counts whether it arrives before or after its display.  As a partner may always
come late, each micro-batch leaves what it brought beside the checkpoint, summed up
per display: a row for a display and one for its impressions, however many
there were.  A later batch reads the earlier rows in the range of its own
displays, adds up what is new per hour and platform, and books it on the table of
the batch before, which corrects hours long past as well as the current one.

The sink holds one folder per micro-batch with the whole table, a row per hour
and platform, however many displays there were.  A batch that is replayed after
a failure starts from the same earlier folder and overwrites its own, so nothing
is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.numbers import click_through_rate
from adsight.sources.schemas import DISPLAYS, IMPRESSIONS
from adsight.streaming.aggregates import _stream
from adsight.streaming.changelog import run_to_end

KEYS = ["window_start", "platform"]
COUNTS = ["displays", "total_views", "total_clicks"]
#: ``updated_by`` is the micro-batch that last changed the row.
TRAFFIC = "window_start timestamp, platform string, displays long, total_views long, total_clicks long, updated_by long"
#: What a micro-batch brought for one display; hour and platform are null in the rows for impressions.
ARRIVED = "display_id long, window_start timestamp, platform string, displays long, total_views long, total_clicks long"
HOUR = 3_600_000_000


def utc_hour(ts: str) -> Column:
    """Start of the UTC hour that holds a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def traffic_events(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """What each display row, and each pair of a display row and an impression, adds to its hour.

    Impressions without a click flag, or without a display, add nothing.
    """
    shown = displays.select("display_id", utc_hour("ts").alias("window_start"), "platform")
    flagged = impressions.where(F.col("clicked").isNotNull()).select("display_id", F.col("clicked").cast("long").alias("clicked"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    views = shown.join(flagged, "display_id").select(
        *KEYS, zero.alias("displays"), one.alias("total_views"), F.when(F.col("clicked") == 1, one).otherwise(zero).alias("total_clicks"))
    return shown.select(*KEYS, one.alias("displays"), zero.alias("total_views"), zero.alias("total_clicks")).unionAll(views)


def _batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch_id={batch_id}")


def _booking(sink: str):
    """``foreachBatch`` function: the table after this batch, from the table before it."""
    def book(events: DataFrame, batch_id: int) -> None:
        table = events.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("updated_by", F.lit(batch_id).cast("long"))
        if batch_id > 0:
            table = table.unionByName(events.sparkSession.read.schema(TRAFFIC).parquet(_batch_folder(sink, batch_id - 1)))
            table = table.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("updated_by").alias("updated_by"))
        table.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    return book


def arrivals(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Both feeds as one: what each row counts, under its display.  Impressions without a click flag are left out."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    shown = displays.select("display_id", utc_hour("ts").alias("window_start"), "platform", one.alias("displays"), zero.alias("total_views"), zero.alias("total_clicks"))
    return shown.unionAll(impressions.where(F.col("clicked").isNotNull()).select(
        "display_id", F.lit(None).cast("timestamp"), F.lit(None).cast("string"), zero, one, F.when(F.col("clicked") == 1, one).otherwise(zero)))


def _news(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What the rows of ``arrived`` add to each hour, alone and together with ``earlier`` ones."""
    rows = arrived.withColumn("new", F.lit(True))
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("new", F.lit(False)))
    split = lambda c: (F.sum(F.when(F.col("new"), F.col(c)).otherwise(0)).alias(f"new_{c}"), F.sum(F.when(F.col("new"), 0).otherwise(F.col(c))).alias(f"old_{c}"))
    shown = rows.where("displays > 0").groupBy("display_id", *KEYS).agg(*split("displays"))
    flagged = rows.where("displays = 0").groupBy("display_id").agg(*split("total_views"), *split("total_clicks"))
    added = lambda c: F.coalesce(F.col("new_displays") * (F.col(f"new_{c}") + F.col(f"old_{c}")) + F.col("old_displays") * F.col(f"new_{c}"), F.lit(0))
    return shown.join(flagged, "display_id", "left").select(
        *KEYS, F.col("new_displays").alias("displays"), *[added(c).alias(c) for c in COUNTS[1:]]).where("displays > 0 OR total_views > 0")


def _publishing(sink: str, seen: str):
    """``foreachBatch`` function over ``arrivals``: keep them per display in ``seen`` and book what they add."""
    book = _booking(sink)

    def publish(rows: DataFrame, batch_id: int) -> None:
        read = rows.sparkSession.read
        rows.groupBy("display_id", *KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).write.mode("overwrite").parquet(_batch_folder(seen, batch_id))
        arrived, earlier = read.schema(ARRIVED).parquet(_batch_folder(seen, batch_id)), None
        if batch_id > 0:
            least, most = arrived.agg(F.min("display_id"), F.max("display_id")).first()
            earlier = read.schema(f"{ARRIVED}, batch_id long").parquet(seen).where(
                (F.col("batch_id") < batch_id) & F.col("display_id").between(F.lit(least), F.lit(most))).drop("batch_id")
        book(_news(arrived, earlier), batch_id)

    return publish


def run_traffic_stream(spark: SparkSession, displays_path: str, impressions_path: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> int | None:
    """Process all displays and impressions available now; returns the last batch id."""
    rows = arrivals(_stream(spark, displays_path, DISPLAYS, max_files_per_trigger),
                    _stream(spark, impressions_path, IMPRESSIONS, max_files_per_trigger))
    return run_to_end(rows.writeStream.outputMode("append").foreachBatch(_publishing(sink, os.path.join(checkpoint, "displays")))
                      .option("checkpointLocation", checkpoint))


def current_traffic(spark: SparkSession, sink: str) -> DataFrame:
    """The table as of the last batch; ``updated_by`` tells which rows that batch changed."""
    log = spark.read.schema(f"{TRAFFIC}, batch_id long").parquet(sink)
    newest = log.select("batch_id").distinct().agg(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == newest).select(
        *KEYS, *COUNTS, click_through_rate("total_clicks", "total_views").alias("ctr"), "updated_by")
