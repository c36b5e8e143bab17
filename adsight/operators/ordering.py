"""Global orderings computed without funnelling rows through one task.

Spark has no distributed global ``row_number``: a window without
``partitionBy`` moves every row into a single partition.  ``with_positions``
instead range-partitions the rows on the ordering, checkpoints them so that
partition ids and partition sizes come from the same materialisation, numbers
the rows inside each partition and adds the sizes of all earlier partitions.
Only one row per partition (a bounded table) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.session import reliable_checkpoint

_PART = "_range_part"
_LOCAL = "_local_total"
_OFFSET = "_offset"


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   weight: str | None = None) -> DataFrame:
    """Add a global running total along ``order``.

    Without ``weight`` it is the 1-based position (``order`` must be a total
    order for positions to be unique).  With ``weight`` it is the running sum
    of that column, ties included row by row.
    """
    parted = reliable_checkpoint(
        df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id()))
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    within = (Window.partitionBy(_PART).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = parted.withColumn(_LOCAL, F.sum(w).over(within))
    sizes = parted.groupBy(_PART).agg(F.sum(w).alias("_size"))
    # One row per range partition: bounded by the shuffle partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(_OFFSET))
    return (local.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
            .drop(_PART, _LOCAL, _OFFSET))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows along ``order`` with their 1-based position.

    Planned as a per-partition top-n followed by a merge of at most
    ``n * partitions`` rows; the final numbering sees only ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def kth_smallest(values: DataFrame, column: str, k_of_n) -> DataFrame:
    """One-row frame ``(column, n)``: the ``k``-th smallest non-null value and their count.

    ``k_of_n`` maps the count column ``n`` to the 1-based rank wanted, e.g.
    ``lambda n: F.ceil(n / 2)`` for the lower median.  Equal values are
    collapsed to ``(value, count)`` first, so the ordered running count only
    sees distinct values; the answer is an element of the data, never an
    interpolation, and NULL when there are no values.
    """
    counted = (values.where(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("_cnt")))
    running = with_positions(counted, [F.col(column).asc()], name="_running", weight="_cnt")
    # The last running count is the total; reading it off the checkpointed
    # counts avoids a second pass over the values.
    n = F.coalesce(running.agg(F.max("_running")).scalar(), F.lit(0)).cast("long")
    picked = running.where(F.col("_running") >= k_of_n(n)).agg(F.min(column)).scalar()
    spark = values.sparkSession
    return spark.range(1).select(picked.alias(column), n.alias("n"))
