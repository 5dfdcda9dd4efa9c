"""Weights that predict a trait from all its variants together, and causal effects between traits.

Marginal effects count a shared signal once for every variant that is correlated with it. Joint
weights w share it out: they solve ((1 - ridge) R + ridge I) w = effects over the whole genome.
R falls into segments without correlations between them, so each trait is solved segment by segment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import consistency as C
from .harmonise import trait_n
from .modules import ship_by_value
from .signals import strongest_z

RIDGE = 0.1
# Up to this many variants a system is solved directly, beyond by conjugate gradients on the stored entries.
DENSE = 2_000
RESIDUAL = 1e-10


def ld_segments(ld: DataFrame, partitions: int | None = None) -> DataFrame:
    """(idx, segment) of all variants in the matrix; no correlation reaches from one segment into another.

    Along the variants a segment ends where no stored pair reaches further. Variants are cut into ranges; one
    row per range carries how far pairs before it reach and how many segments began.
    """
    spark = ld.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = ld.filter("r <> 0").select(F.inline(F.array(F.struct(F.col("i").alias("idx"), F.col("j").alias("last")),
                                                       F.struct(F.col("j").alias("idx"), F.col("j").alias("last")))))
    checkpoint_root(spark)
    reach = (ends.groupBy("idx").agg(F.max("last").alias("last")).repartitionByRange(n, "idx")
                 .withColumn("part", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("idx")
    carried = reach.groupBy("part").agg(F.max("last").alias("own")).select("part", F.max("own").over(before).alias("carried"))
    earlier = F.greatest("carried", F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    begun = reach.join(F.broadcast(carried), "part").withColumn("begins", F.coalesce(F.col("idx") > earlier, F.lit(True)).cast("bigint"))
    counts = begun.groupBy("part").agg(F.sum("begins").alias("own")).select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("count"))
    return begun.join(F.broadcast(counts), "part").select("idx", (F.col("count") + F.sum("begins").over(inside)).alias("segment"))


def joint_weights(effect: np.ndarray, a: np.ndarray, b: np.ndarray, r: np.ndarray, ridge: float) -> np.ndarray:
    """Solve ((1 - ridge) R + ridge I) w = effect; R has ones on its diagonal and r at the places (a, b) and (b, a)."""
    p = len(effect)
    if p <= DENSE:
        matrix = np.eye(p)
        matrix[a, b] = matrix[b, a] = (1 - ridge) * r
        return np.linalg.solve(matrix, effect)

    def times(x: np.ndarray) -> np.ndarray:
        return x + (1 - ridge) * (np.bincount(a, r * x[b], p) + np.bincount(b, r * x[a], p))
    w, left = np.zeros(p), effect.astype(float)
    way, power = left.copy(), left @ left
    goal = power * RESIDUAL ** 2
    while power > goal:
        step = times(way)
        curve = way @ step
        if curve <= 0:
            raise ValueError("the correlation matrix is too far from positive semi-definite")
        w += power / curve * way
        left -= power / curve * step
        power, last = left @ left, power
        way = left + power / last * way
    return w


def prediction_weights(matched: DataFrame, ld: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Per trait and variant: its marginal effect and its joint weight.

    ``matched`` holds all harmonised rows of a trait, not only its locus. The effect is the z-score over the
    square root of the trait's sample size; traits without one are left out.
    """
    ship_by_value(C.__name__, __name__)
    sized = trait_n(matched).filter("n >= 1").select("cpg", "n")
    rows = strongest_z(matched).join(sized, "cpg").select("cpg", "idx", (F.col("Z") / F.sqrt("n")).alias("effect")).join(ld_segments(ld), "idx", "left")
    # A variant outside the matrix is correlated with none.
    alone = rows.filter("segment is null").select("cpg", "idx", "effect", F.col("effect").alias("weight"))
    rows = rows.filter("segment is not null")
    members = rows.select(F.struct("cpg", "segment").alias("group"), "idx")
    entries = C.matrix_rows(members, ld.filter("i <> j AND r <> 0"), "group").select("_key.*", "i", "j", "r")

    def solve(key: tuple, rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("idx")
        idx, effect = rows["idx"].to_numpy(dtype=np.int64), rows["effect"].to_numpy(dtype=float)
        i, j, r = C.unpacked(pairs)
        inside, a, b = C.places(idx, i, j)
        return pd.DataFrame({"cpg": key[0], "idx": idx, "effect": effect, "weight": joint_weights(effect, a, b, r[inside], ridge)})
    solved = rows.groupBy("cpg", "segment").cogroup(entries.groupBy("cpg", "segment")).applyInPandas(
        solve, "cpg string, idx bigint, effect double, weight double")
    return solved.unionByName(alone)


def trait_causality(matched: DataFrame, signals: DataFrame) -> DataFrame:
    """Causal effects between traits by Mendelian randomisation: exposure, outcome, instruments, effect and se.

    A trait's ``signals`` (cpg, idx) are its instruments. Where another trait has an effect at the same variant, that
    effect is regressed on the first one's, weighted by its precision. Every ordered pair with an instrument has a row.
    """
    finite = matched.filter(~F.isnan("Z") & (F.abs("Z") < float("inf")) & (F.col("se") > 0) & (F.col("se") < float("inf")))
    best = finite.groupBy("cpg", "idx").agg(F.max(F.struct(F.abs("Z").alias("size"), F.col("Z").alias("z"), (-F.col("se")).alias("se"))).alias("b"))
    effects = best.select("cpg", "idx", (-F.col("b.z") * F.col("b.se")).alias("effect"), (-F.col("b.se")).alias("se"))
    exposures = signals.select("cpg", "idx").distinct().join(effects, ["cpg", "idx"]).select(F.col("cpg").alias("exposure"), "idx", F.col("effect").alias("x"))
    outcomes = effects.select(F.col("cpg").alias("outcome"), "idx", F.col("effect").alias("y"), F.col("se").alias("s"))
    precision = F.sum(F.col("x") * F.col("x") / (F.col("s") * F.col("s")))
    return (exposures.join(outcomes, "idx").filter("exposure <> outcome").groupBy("exposure", "outcome")
            .agg(F.count(F.lit(1)).alias("instruments"), F.sum(F.col("x") * F.col("y") / (F.col("s") * F.col("s"))).alias("xy"), precision.alias("xx"))
            .filter("xx > 0").select("exposure", "outcome", "instruments", (F.col("xy") / F.col("xx")).alias("effect"), (1 / F.sqrt("xx")).alias("se")))
