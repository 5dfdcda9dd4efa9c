"""False discovery rates over the whole association table (Benjamini-Hochberg).

A pair's rate needs the number of pairs with a smaller p-value and the least ratio among larger
ones. Both are running values over the distinct p-values in order. These are cut into ranges, each
worked on by one task, and one row per range carries the values across the cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def association_fdr(assoc: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per trait and variant: its least valid p-value and ``q``, the false discovery rate at which it counts."""
    spark = assoc.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (assoc.filter(F.col("cpg").isNotNull() & F.col("pval").between(0, 1))
                  .groupBy("cpg", "snp").agg(F.min("pval").alias("pval")))
    checkpoint_root(spark)
    values = (pairs.groupBy("pval").agg(F.count(F.lit(1)).alias("pairs"))
                   .repartitionByRange(n, "pval").withColumn("part", F.spark_partition_id()).checkpoint())
    parts, everything = Window.orderBy("part"), Window.partitionBy()
    before = values.groupBy("part").agg(F.sum("pairs").alias("own")).select(
        "part", (F.sum("own").over(parts) - F.col("own")).alias("before"), F.sum("own").over(everything).alias("all"))
    inside = Window.partitionBy("part").orderBy("pval")
    ratios = values.join(F.broadcast(before), "part").select(
        "part", "pval", (F.col("all") * F.col("pval") / (F.col("before") + F.sum("pairs").over(inside))).alias("ratio"))
    later = ratios.groupBy("part").agg(F.min("ratio").alias("least")).select(
        "part", F.min("least").over(parts.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    q = F.least(F.min("ratio").over(Window.partitionBy("part").orderBy(F.col("pval").desc())), "later")
    return pairs.join(ratios.join(F.broadcast(later), "part").select("pval", q.alias("q")), "pval").select("cpg", "snp", "pval", "q")
