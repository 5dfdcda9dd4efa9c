"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For every sample,
each word draws two gamma variates and an offset from a hash of the word, the
same in every text; from them and its weight follow a level and a value, and the
word with the least value is the text's sample. Two texts get the same sample
(word and level) with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Everything is a DataFrame expression. Texts are dealt out by id once; words are
counted and samples taken where a text lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import column

SAMPLES = 64
STEP_BITS = 12
LOG_BITS = 16
SPACE = " \t\n\x0b\f\r"


def gamma_draws(spark: SparkSession, bits: int, value: Column) -> Column:
    """An array of ``value`` of 2**bits draws (column draw) from the gamma distribution of shape 2, the same in every run.

    A draw is minus the logarithm of a product of two uniforms, one of them
    stratified over the draws.
    """
    n = 1 << bits
    first = (F.col("id") + 0.5) / n
    second = (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    rows = spark.range(n).select("id", (-F.log(first * second)).alias("draw"))
    pairs = F.sort_array(F.collect_list(F.struct("id", value.alias("value"))))
    return rows.agg(F.transform(pairs, lambda r: r["value"])).scalar()


def _sample(number: int) -> Column:
    """The least value over a text's words, with the sampled word and level in the low 32 bits."""
    h = F.xxhash64("term", F.lit(number))
    r = F.get("steps", h.bitwiseAND((1 << STEP_BITS) - 1).cast("int"))
    log_c = F.get("logs", F.shiftrightunsigned(h, 64 - LOG_BITS).cast("int"))
    offset = F.shiftrightunsigned(h, STEP_BITS).bitwiseAND((1 << 32) - 1) / F.lit(float(1 << 32))
    # A word that occurs once has weight 1 and so level 0.
    level = F.when(F.col("log_weight") == 0, F.lit(0).cast("bigint")).otherwise(F.floor(F.col("log_weight") / r + offset))
    value = log_c - r * (level - offset + 1)
    # Words with large steps win more often, so the bits that choose the step would tell words apart badly.
    word = F.shiftrightunsigned(h, STEP_BITS).bitwiseXOR(F.shiftleft(level, 7)).bitwiseAND((1 << 32) - 1)
    return F.min(F.shiftleft(((value + 64) * (1 << 23)).cast("bigint"), 32).bitwiseOR(word))


def fingerprints(texts: DataFrame, id_cols: list[str], text_col: str = "text", samples: int = SAMPLES,
                 dealt: bool = False) -> DataFrame:
    """The id columns and ``fingerprint`` of every row: 4 hex digits per sample.

    Words are what ASCII white space parts, in lower case; a null text counts as
    empty, and an empty text has the empty word. Equal texts have equal
    fingerprints, and repeated rows come back as often as they went in. ``dealt``
    says that rows with the same first id column already share a partition.
    """
    rows = texts.select(*[column(c).alias(f"id{i}") for i, c in enumerate(id_cols)],
                        F.btrim(F.lower(F.coalesce(column(text_col), F.lit(""))), F.lit(SPACE)).alias("text"))
    rows = rows if dealt else rows.repartition("id0")
    ids = [f"id{i}" for i in range(len(id_cols))]
    # The row number tells rows with equal ids apart; it is used only inside the partition that gave it.
    words = rows.withColumn("row", F.monotonically_increasing_id()).select(
        *ids, "row", F.explode(F.split("text", "[ \\t-\\r]+")).alias("word"))
    terms = words.select(*ids, "row", F.xxhash64("word").alias("term")).groupBy(*ids, "row", "term").agg(
        F.log(F.count("*").cast("double")).alias("log_weight"))
    terms = terms.withColumns({"steps": gamma_draws(texts.sparkSession, STEP_BITS, F.col("draw")),
                               "logs": gamma_draws(texts.sparkSession, LOG_BITS, F.log("draw"))})
    taken = terms.groupBy(*ids, "row").agg(*[_sample(i).alias(f"s{i}") for i in range(samples)])
    digits = [F.substring(F.hex(F.col(f"s{i}")), -4, 4) for i in range(samples)]
    return taken.select(*[F.col(f"id{i}").alias(c) for i, c in enumerate(id_cols)], F.concat(*digits).alias("fingerprint"))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of samples that two fingerprints have in common, from 0 to 1."""
    same = [(F.substring(one, 4 * i + 1, 4) == F.substring(other, 4 * i + 1, 4)).cast("int") for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
