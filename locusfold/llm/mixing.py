"""Mixing sources to target amounts, along a curriculum that changes over time.

Every source gets a target number of words. Its documents stand in a random but
fixed order, repeated as often as the target asks; the place of a copy in that
stream is the demand at which it is due. Each source also has a schedule of
weights over training time. Its integral, scaled to the target, is the source's
cumulative demand, and inverting it turns a copy's place into a training time.
Sorting the copies of all sources by time gives the mixture.

Places come from a histogram of sizes over hash ranges of each source, so no
task ever holds a whole source, and texts move once, for the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import column, saved

BUCKETS = 4096
BROADCAST_ROWS = 500_000
WORD_GAP = "[ \\t-\\r]+"


def word_count(text: Column) -> Column:
    """How many words, parted by ASCII white space, a text has; 0 for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.lit(0)).otherwise(F.size(F.split(bare, WORD_GAP))).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Targets of sources (source, source_size): ``share`` of all words, split by weight.

    Weights repeat over the sources in code point order, null last. No source
    gets more than ``most`` times its size; what is cut goes to the others by
    weight. Holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    pick = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", pick.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their cap in the order of cap / weight. The common amount per
    # weight, once all sources before a row are capped, is greatest at the solution.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = rows.withColumn("level", left / rest)
    return (level.withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
                 .select("source", "source_size", "weight", "target"))


def _time(share: Column, knots: Column) -> Column:
    """When a source has met this share (0 to 1) of its demand: inverts the integral of its schedule.

    The weights ``knots`` stand at even times from 0 to 1, with straight lines between.
    """
    parts = F.size(knots) - 1
    doubled = F.transform(F.sequence(F.lit(1), parts), lambda i: F.element_at(knots, i) + F.element_at(knots, i + 1))
    total = F.aggregate(doubled, F.lit(0.0), lambda a, x: a + x)
    # The part where the integral passes the wanted area: (its number, what of the area lies in it).
    start = F.struct(F.lit(1).alias("part"), (share * total).alias("left"))
    found = F.aggregate(F.sequence(F.lit(1), parts), start, lambda a, i: F.when(
        (a["part"] == i) & (i < parts) & (a["left"] > F.element_at(doubled, i)),
        F.struct((i + 1).alias("part"), (a["left"] - F.element_at(doubled, i)).alias("left"))).otherwise(a))
    first, last = F.element_at(knots, found["part"]), F.element_at(knots, found["part"] + 1)
    root = first + F.sqrt(F.greatest(first * first + (last - first) * found["left"], F.lit(0.0)))
    inside = F.when(root > 0, found["left"] / root).otherwise(F.lit(0.0))
    return F.least((found["part"] - 1 + inside) / parts, F.lit(1.0))


def mix(docs: DataFrame, size: Column, weights: list[float], schedules: dict[float, list[float]] | None = None,
        share: float = 1.5, most: float = 2.0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Draw documents so that every source meets its target, in curriculum order.

    ``size`` gives a document's words; ``schedules`` the weights over time for
    sources of a given weight (constant where absent). Documents are drawn whole,
    each at most ``most`` times, rounded up.

    Returns ``doc`` (a struct of the document's columns), size, source_size,
    target, copy (from 0) and time (0 to 1), one row per copy and sorted by time
    over the whole result. A document that is not drawn has one row, at the end,
    with copy and time null. Rows equal in id and size are drawn alike. An empty
    table gives no rows.
    """
    name = F.coalesce(column(source_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), size.cast("bigint").alias("size"), name.alias("s"),
                       column(source_col).isNull().alias("no_s"), F.xxhash64(column(id_col), size).alias("h"))
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(BUCKETS)))
    filled = saved(rows.groupBy("s", "no_s", "bucket").agg(F.sum("size").alias("words")), "histogram")
    sources = filled.groupBy("s", "no_s").agg(F.sum("words").alias("source_size")).withColumn(
        "source", F.when(~F.col("no_s"), F.col("s")))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most).select(
        F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("no_s"), "source_size", "weight", "target")
    before = F.sum("words").over(Window.partitionBy("s", "no_s").orderBy("bucket")) - F.col("words")
    knots = F.array(F.lit(1.0), F.lit(1.0))
    for weight, values in (schedules or {}).items():
        knots = F.when(F.col("weight") == weight, F.array(*[F.lit(float(v)) for v in values])).otherwise(knots)
    places = saved(filled.withColumn("before", before).join(targets, ["s", "no_s"]).withColumn("knots", knots), "places")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    # A source without words has target 0; its places are null and none of its documents is drawn.
    # A copy stands where its middle lies; documents of one bucket spread over the bucket's words by their hash.
    spread = F.pmod(F.floor(F.col("h") / BUCKETS), F.lit(1 << 20)) / F.lit(float(1 << 20))
    middle = F.col("before") + spread * (F.col("words") - F.col("size")) + F.col("size") / 2
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), lambda k: F.struct(
        k.alias("copy"), F.try_divide(k * F.col("source_size") + F.col("middle"), F.col("target")).alias("met"))), lambda c: c["met"] < 1)
    drawn = (rows.join(places, ["s", "no_s", "bucket"]).withColumn("middle", middle)
                 .select("doc", "size", "source_size", "target", "knots", "h", F.explode_outer(copies).alias("c")))
    time = F.when(F.col("c").isNotNull(), _time(F.col("c.met"), F.col("knots")))
    timed = drawn.select("doc", "size", "source_size", "target", "c.copy", time.alias("time"), "h")
    order = [F.col("time").asc_nulls_last(), F.col("h")]
    return timed.repartitionByRange(*order).sortWithinPartitions(*order).drop("h")
