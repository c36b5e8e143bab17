"""Streaming per-ad statistics and per-user features.

Both queries keep their state in Spark's state store (checkpointed with the
query), emit updated rows in ``update`` mode and publish them through the
idempotent changelog sink.  Results therefore do not depend on how input
rows are split into micro-batches, and a query stopped and restarted on the
same checkpoint neither loses nor double counts rows.

Per-user features need a join of displays and impressions on display_id
where either side may arrive first.  Instead of a stream-stream join (which
would keep every raw row as state), both feeds are unioned into one stream
of per-display contributions and aggregated by display_id: the state holds
one small row per display.  The per-user roll-up reads the current
per-display table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsight.functions.numbers import click_through_rate
from adsight.operators.users import user_features_from_facts
from adsight.sources.schemas import DISPLAYS, IMPRESSIONS
from adsight.streaming.changelog import batch_writer, compact, latest, run_to_end

AD_STATE = "ad_id long, total_views long, total_clicks long"
DISPLAY_STATE = ("display_id long, uuid string, display_rows long, impression_rows long, clicked_sum long, "
                 "click_rows long")


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(as_glob(path))


def as_glob(path: str) -> str:
    """The same path written as a one-match glob pattern.

    The file stream source treats a plain path as the partition base folder,
    which fails for a dataset stored as one Parquet file; a glob matches the
    file itself, or every file below a dataset folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def ad_stats_stream(impressions: DataFrame) -> DataFrame:
    """Streaming per-ad views and clicks (the rate is derived when reading)."""
    return (impressions.groupBy("ad_id")
            .agg(F.count("clicked").alias("total_views"),
                 F.coalesce(F.sum("clicked"), F.lit(0)).cast("long").alias("total_clicks")))


def display_contributions(displays: DataFrame, impressions: DataFrame) -> DataFrame:
    """Streaming per-display facts: uuid, display rows and the display's impression figures.

    Impressions carry no uuid, so the state is keyed by display_id alone and
    takes the uuid of its display rows; display rows sharing a display_id
    are copies of one another, so they agree on it.
    """
    zero = F.lit(0).cast("long")
    d = displays.select("display_id", "uuid", F.lit(1).cast("long").alias("d"), zero.alias("i"),
                        zero.alias("s"), zero.alias("c"))
    i = impressions.select("display_id", F.lit(None).cast("string").alias("uuid"), zero.alias("d"),
                           F.lit(1).cast("long").alias("i"),
                           F.coalesce(F.col("clicked"), F.lit(0)).cast("long").alias("s"),
                           F.when(F.col("clicked") == 1, 1).otherwise(0).cast("long").alias("c"))
    return (d.unionByName(i).groupBy("display_id")
            .agg(F.max("uuid").alias("uuid"), F.sum("d").alias("display_rows"), F.sum("i").alias("impression_rows"),
                 F.sum("s").alias("clicked_sum"), F.sum("c").alias("click_rows")))


def run_ad_stats_stream(spark: SparkSession, impressions_path: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> int | None:
    """Process all impressions available now into the per-ad changelog; returns the last batch id."""
    stats = ad_stats_stream(_stream(spark, impressions_path, IMPRESSIONS, max_files_per_trigger))
    return run_to_end(stats.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
               .option("checkpointLocation", checkpoint))


def current_ad_stats(spark: SparkSession, sink: str, snapshot: str | None = None,
                     snapshot_batch: int | None = None) -> DataFrame:
    """The per-ad table as of the last processed batch (optionally from a snapshot on)."""
    cur = latest(spark, sink, "ad_id", AD_STATE, snapshot, snapshot_batch)
    return cur.withColumn("ctr", click_through_rate("total_clicks", "total_views"))


def run_display_stream(spark: SparkSession, displays_path: str, impressions_path: str, sink: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> int | None:
    """Process all displays and impressions available now into the per-display changelog.

    Returns the last batch id.
    """
    displays = _stream(spark, displays_path, DISPLAYS, max_files_per_trigger)
    impressions = _stream(spark, impressions_path, IMPRESSIONS, max_files_per_trigger)
    state = display_contributions(displays, impressions)
    return run_to_end(state.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
               .option("checkpointLocation", checkpoint))


def current_user_features(spark: SparkSession, sink: str, grain: str = "display",
                          snapshot: str | None = None, snapshot_batch: int | None = None) -> DataFrame:
    """Per-user features (either grain) from the current per-display table."""
    per_display = latest(spark, sink, "display_id", DISPLAY_STATE, snapshot, snapshot_batch)
    return user_features_from_facts(per_display.where(F.col("display_rows") > 0), grain)


def compact_ad_stats(spark: SparkSession, sink: str, output: str, through: int,
                     snapshot: str | None = None, snapshot_batch: int | None = None) -> None:
    """Snapshot the per-ad changelog as of batch ``through`` into ``output``."""
    compact(spark, sink, "ad_id", AD_STATE, output, through, snapshot, snapshot_batch)


def compact_display_state(spark: SparkSession, sink: str, output: str, through: int,
                          snapshot: str | None = None, snapshot_batch: int | None = None) -> None:
    """Snapshot the per-display changelog as of batch ``through`` into ``output``."""
    compact(spark, sink, "display_id", DISPLAY_STATE, output, through, snapshot, snapshot_batch)


def stream_folders(base: str) -> tuple[str, str]:
    """Sink and checkpoint locations under one base folder."""
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")
