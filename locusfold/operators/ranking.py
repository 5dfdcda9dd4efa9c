"""Distributed global ranking.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. ``global_rank`` gives the same 1..n numbering over a total order
while keeping the work spread: rows are range-partitioned and sorted on the
order keys, numbered inside each partition, and shifted by the row counts of
the partitions before them (one small row per partition, broadcast). The
numbered rows are saved once with a reliable checkpoint, so every use sees
the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key); rows equal
    in every key would get an arbitrary relative order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = (df.repartitionByRange(max(n, 1), *order)
              .sortWithinPartitions(*order)
              .withColumn("_rk_part", F.spark_partition_id())
              .withColumn("_rk_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id is (partition << 33) + position in partition,
    # so after the local sort it numbers rows consecutively within a partition.
    local = part.withColumn("_rk_local", F.col("_rk_mid") - F.shiftleft(F.col("_rk_part").cast("bigint"), 33))
    # Positions and per-partition counts must come from one partitioning. Range
    # boundaries are sampled per shuffle, so two evaluations of the plan could
    # cut differently; saving the numbered rows once (a reliable checkpoint in
    # the shared checkpoint folder) fixes them for both uses and for retries.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    offsets = counts.withColumn(
        "_rk_off",
        F.coalesce(F.sum("_rk_n").over(
            Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_rk_part", "_rk_off")), "_rk_part")
                 .withColumn(name, F.col("_rk_off") + F.col("_rk_local") + 1)
                 .drop("_rk_part", "_rk_mid", "_rk_local", "_rk_off"))
