"""Dense zero-based positions for sorted rows, computed without a single-partition window.

Rows are range-partitioned on the sort key and sorted within partitions; a row's
position is the row count of all earlier partitions plus its position in its own. Only
the per-partition counts (one row per partition) meet in a window, and they are
broadcast back, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsim.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def row_positions(rows: DataFrame, order: list[Column], position_column: str = "pos") -> DataFrame:
    """Add the zero-based position of each row in the total order ``order``.

    The numbered table is checkpointed to the shared checkpoint folder before the
    offsets are applied, so positions stay fixed if a task is retried. ``order`` must be
    a total order (ties broken), or tied rows get an arbitrary but fixed order.
    """
    checkpoint_root(rows.sparkSession)
    numbered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__mid", F.monotonically_increasing_id())
                .withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _POSITION_BITS))
                .drop("__mid")
                .checkpoint(eager=True))
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__offset"))
    return (numbered.join(F.broadcast(offsets), "__pid")
            .withColumn(position_column, (F.col("__offset") + F.col("__pos")).cast("long"))
            .drop("__pid", "__pos", "__offset"))


def dense_index(values: DataFrame, column: str, index_column: str = "idx") -> DataFrame:
    """Map each distinct non-null value of ``column`` to its zero-based ascending rank."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return row_positions(distinct, [F.col(column).asc()], index_column)
