"""An idempotent, replayable sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written to ``<path>/batch_id=<n>``
with overwrite, so a batch that is replayed after a failure replaces its
own output instead of adding to it.  Together with the query checkpoint
this gives exactly-once results.  ``latest`` folds the changelog into the
current table: for each key, the row of the highest batch id.

The changelog grows by one folder per micro-batch.  ``compact`` writes the
table as of a given batch to a snapshot folder; ``latest`` and later
compactions given that snapshot read only the batches after it, which the
``batch_id`` partition filter prunes at listing time, so the cost of a read
follows the batches since the last snapshot, not the whole history.  Old
batch folders are left in place for the owner of the sink to remove.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """``foreachBatch`` function writing one folder per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def _fold(spark: SparkSession, path: str, key: str, schema: str, snapshot: str | None,
          snapshot_batch: int | None, through: int | None) -> DataFrame:
    if (snapshot is None) != (snapshot_batch is None):
        raise ValueError("a snapshot needs the batch id it was taken at, and only then")
    log = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    if snapshot is not None:
        log = log.where(F.col("batch_id") > F.lit(snapshot_batch))
        base = spark.read.schema(schema).parquet(snapshot).withColumn("batch_id", F.lit(snapshot_batch).cast("long"))
        log = base.unionByName(log)
    if through is not None:
        log = log.where(F.col("batch_id") <= F.lit(through))
    value_cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    others = [c for c in value_cols if c != key]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest(spark: SparkSession, path: str, key: str, schema: str, snapshot: str | None = None,
           snapshot_batch: int | None = None) -> DataFrame:
    """Current value of every key: its row from the last batch that updated it.

    With ``snapshot`` (written by ``compact`` through ``snapshot_batch``),
    the snapshot stands in for every batch up to ``snapshot_batch``.
    """
    return _fold(spark, path, key, schema, snapshot, snapshot_batch, None)


def compact(spark: SparkSession, path: str, key: str, schema: str, output: str, through: int,
            snapshot: str | None = None, snapshot_batch: int | None = None) -> None:
    """Write the table as of batch ``through`` to ``output``, a new folder.

    ``through`` must be a batch the query has finished; an earlier snapshot
    (and the batch it was taken at) saves reading the batches it covers.
    """
    if snapshot_batch is not None and through < snapshot_batch:
        raise ValueError("cannot compact to a batch before the snapshot")
    _fold(spark, path, key, schema, snapshot, snapshot_batch, through).write.mode("errorifexists").parquet(output)


def run_to_end(query_builder) -> int | None:
    """Start a query that processes everything available and wait for it.

    Returns the id of the last batch the query ran, or None when it had no
    new input; that id is what ``compact`` takes as ``through``.
    """
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Only progress reports of batches that reached the sink count.
    ran = [p["batchId"] for p in query.recentProgress if "addBatch" in (p.get("durationMs") or {})]
    return max(ran) if ran else None
