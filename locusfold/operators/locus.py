"""Lead variant, locus window, batches of neighbouring traits and regions.

The lead of a trait is its cleaned row with the smallest valid p-value (ties:
smallest position, then id, then effect). The locus window keeps the trait's
rows on the lead's chromosome within +-1.5 Mb of the lead, both ends
included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import variants as V
from ..session import checkpoint_root
from .ranking import global_rank


def lead_snp(clean: DataFrame, least: DataFrame | None = None) -> DataFrame:
    """One row per trait with a valid p-value: cpg, snp, chr, pos, pval, Z.

    ``least`` (cpg, least) gives each trait's least p-value where it is known; only
    its traits get a lead.

    Two grouped steps, both with map-side partial aggregation so a heavy
    trait never sits in one task: a hash aggregate finds each trait's least
    p-value (a plain double, no sort), the rows at that p-value are kept by
    an equi-join, and the tie-break (position, id, effect) is a ``min`` over
    a struct of those few candidate rows only. A ``min`` over the struct of
    every row would run as a sort-based aggregate over the whole table.
    """
    valid = clean.filter(V.valid_pval("pval"))
    if least is None:
        least = valid.groupBy("cpg").agg(F.min("pval").alias("least"))
    candidates = valid.join(least.select("cpg", F.col("least").alias("pval")), ["cpg", "pval"], "left_semi")
    best = F.min(F.struct("pval", "pos", "snp", "beta_a1", "se", "chr", "Z")).alias("lead")
    return (candidates.groupBy("cpg").agg(best)
            .select("cpg", "lead.snp", "lead.chr", "lead.pos", "lead.pval", "lead.Z"))


def locus_window(clean: DataFrame, lead: DataFrame, half_width: int = V.WINDOW_HALF_WIDTH) -> DataFrame:
    """Cleaned rows on the lead's chromosome within +-half_width of the lead position.

    An equi-join on (cpg, chr) with the range as residual predicate, so the
    join stays a hash/sort-merge join; adaptive execution turns it into a
    broadcast join when the lead table is small and splits skewed traits.
    """
    bounds = lead.select("cpg", F.col("chr").alias("_lchr"), F.col("pos").alias("_lpos"))
    cond = ((clean["cpg"] == bounds["cpg"]) & (clean["chr"] == bounds["_lchr"])
            & clean["pos"].between(bounds["_lpos"] - half_width, bounds["_lpos"] + half_width))
    return clean.join(bounds, cond, "left_semi").select(*schemas.CLEAN_COLUMNS)


def locus_sizes(window: DataFrame) -> DataFrame:
    """Rows and distinct variant ids in each trait's window."""
    return (window.groupBy("cpg")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("snp").alias("distinct_snps")))


def leads_by_chr(clean: DataFrame, lead: DataFrame) -> DataFrame:
    """Per lead chromosome: traits, traits with rows on other chromosomes, best lead p."""
    chroms = clean.select("cpg", "chr").distinct()
    other = (chroms.join(lead.select("cpg", F.col("chr").alias("_lchr")), "cpg")
             .filter(F.col("chr") != F.col("_lchr"))
             .select("cpg").distinct().withColumn("_split", F.lit(True)))
    return (lead.join(other, "cpg", "left")
            .groupBy("chr")
            .agg(F.count(F.lit(1)).alias("traits"),
                 F.sum(F.when(F.col("_split"), 1).otherwise(0)).cast("bigint").alias("split_traits"),
                 F.min("pval").alias("min_lead_pval")))


def shared_lead_variants(lead: DataFrame) -> DataFrame:
    """Lead variant ids shared by two or more traits."""
    return (lead.groupBy("snp")
            .agg(F.first("chr").alias("chr"), F.first("pos").alias("pos"),
                 F.count(F.lit(1)).alias("traits"), F.min("pval").alias("min_pval"))
            .filter(F.col("traits") >= 2))


def genomic_batches(lead: DataFrame, batch_size: int = 25) -> DataFrame:
    """Cut traits into batches of ``batch_size`` by lead (chr as text, pos, cpg).

    Cuts ignore chromosome ends, as a fixed batch size shared by one LD read.
    """
    ranked = global_rank(lead.select("cpg", "chr", "pos"), [F.col("chr"), F.col("pos"), F.col("cpg")])
    return ranked.select("cpg", "chr", "pos",
                         F.floor((F.col("rank") - 1) / batch_size).cast("bigint").alias("batch"))


def locus_regions(lead: DataFrame, half_width: int = V.WINDOW_HALF_WIDTH,
                  partitions: int | None = None) -> DataFrame:
    """Merge overlapping or touching trait windows into regions per chromosome.

    Gaps and islands: along each chromosome, a window starts a new region when
    its start lies beyond every earlier window's end. All windows have the
    same width, so that is the case when the lead lies more than two
    half-widths after the previous lead of the chromosome. One row per trait
    with the region's bounds and trait count, the region number and ``pos``.

    Distributed like ``ranking.global_rank``: leads are range-partitioned on
    (chr, pos, cpg); windows run inside each range partition only, and one
    summary row per partition carries the previous partition's last lead and
    the count of region starts before it, so no step gathers a chromosome.
    """
    spark = lead.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("chr"), F.col("pos"), F.col("cpg")]
    # Saved once (reliable checkpoint): range boundaries are sampled per
    # shuffle, and the rows and the per-partition summaries below must see
    # the same partition of every lead.
    checkpoint_root(spark)
    part = (lead.select("cpg", "chr", "pos")
            .repartitionByRange(max(n, 1), *order)
            .withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True))
    inside = Window.partitionBy("_part").orderBy(*order)
    local = part.withColumns({"_pchr": F.lag("chr").over(inside), "_ppos": F.lag("pos").over(inside)})
    # Per partition: its last lead and its size; then, for each partition, the
    # last lead of all partitions before it (the range order makes that the
    # greatest) and the number of leads before it.
    summary = part.groupBy("_part").agg(F.max(F.struct(*order)).alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_part", F.max("_last").over(before).alias("_prev"))
    joined = local.join(F.broadcast(carry), "_part")
    prev_chr = F.coalesce(F.col("_pchr"), F.col("_prev.chr"))
    prev_pos = F.coalesce(F.col("_ppos"), F.col("_prev.pos"))
    starts = joined.withColumn(
        "_new", F.when(prev_chr.isNull() | (prev_chr != F.col("chr"))
                       | (F.col("pos") - prev_pos > 2 * half_width), 1).otherwise(0))
    # Region number: region starts up to and including the row, in global order.
    counts = starts.groupBy("_part").agg(F.sum("_new").alias("_starts"))
    offsets = counts.select("_part", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_off"))
    numbered = (starts.join(F.broadcast(offsets), "_part")
                .withColumn("region", F.col("_off") + F.sum("_new").over(
                    inside.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = numbered.groupBy("region").agg(
        (F.min("pos") - half_width).alias("region_start"),
        (F.max("pos") + half_width).alias("region_end"),
        F.count(F.lit(1)).alias("traits"))
    return numbered.join(bounds, "region").select("cpg", "chr", "region_start", "region_end", "traits",
                                                   "region", "pos")


def region_batches(lead: DataFrame, half_width: int = V.WINDOW_HALF_WIDTH,
                   max_traits: int = 25) -> DataFrame:
    """Cut every merged region into batches of at most ``max_traits`` neighbouring traits.

    Traits whose windows overlap share most of their correlation entries, so
    a batch that stays inside one region reads each entry once for all of
    its traits. A region holding many traits is split into consecutive runs
    by lead position instead of becoming one unbounded group. Numbering uses
    the distributed rank over (chr, pos, cpg) and each region's first rank,
    so no step puts a whole region or chromosome into one task.

    One row per trait: cpg, chr, pos, region_start, region_end and ``batch``,
    a text id ``<chr>:<region_start>:<k>``.
    """
    regions = locus_regions(lead, half_width).select("cpg", "chr", "pos", "region_start", "region_end")
    ranked = global_rank(regions, [F.col("chr"), F.col("pos"), F.col("cpg")])
    first = ranked.groupBy("chr", "region_start").agg(F.min("rank").alias("_first"))
    k = F.floor((F.col("rank") - F.col("_first")) / max_traits).cast("bigint")
    return (ranked.join(first, ["chr", "region_start"])
            .select("cpg", "chr", "pos", "region_start", "region_end",
                    F.concat_ws(":", F.col("chr"), F.col("region_start").cast("string"), k.cast("string"))
                     .alias("batch")))


# Lengths of the chromosomes of GRCh37.
CONTIG_LENGTHS = {
    "1": 249250621, "2": 243199373, "3": 198022430, "4": 191154276, "5": 180915260, "6": 171115067, "7": 159138663,
    "8": 146364022, "9": 141213431, "10": 135534747, "11": 135006516, "12": 133851895, "13": 115169878, "14": 107349540,
    "15": 102531392, "16": 90354753, "17": 81195210, "18": 78077248, "19": 59128983, "20": 63025520, "21": 48129895,
    "22": 51304566, "X": 155270560, "Y": 59373566, "MT": 16569,
}


def contig_length(chrom: str = "chr") -> Column:
    """The length of a chromosome, null if it is unknown."""
    return F.element_at(F.create_map(*[F.lit(v) for pair in CONTIG_LENGTHS.items() for v in pair]), F.col(chrom)).cast("bigint")


def is_invalid(chrom: str = "chr", pos: str = "pos") -> Column:
    """Whether a locus lies on no known chromosome or outside it."""
    return ~F.coalesce(F.col(pos).between(F.lit(1), contig_length(chrom)), F.lit(False))


def invalid_loci(clean: DataFrame) -> DataFrame:
    """Per chromosome of the cleaned rows: its length, distinct loci, how many are invalid, and traits that have one."""
    loci = clean.groupBy("chr", "pos").agg(F.count(F.lit(1)).alias("rows")).groupBy("chr").agg(
        F.count(F.lit(1)).alias("loci"), F.count_if(is_invalid()).alias("invalid"))
    traits = clean.filter(is_invalid()).groupBy("chr").agg(F.count_distinct("cpg").alias("traits"))
    return (loci.join(traits.withColumnRenamed("chr", "c"), F.col("chr").eqNullSafe(F.col("c")), "left")
            .select("chr", contig_length().alias("length"), "loci", "invalid", F.coalesce("traits", F.lit(0)).cast("bigint").alias("traits")))


def invalid_traits(window: DataFrame) -> DataFrame:
    """Traits with an invalid locus in their window: cpg, status INVALID_LOCUS and the first such variant."""
    return (window.filter(is_invalid()).groupBy("cpg").agg(F.min("snp").alias("snp"))
            .select("cpg", F.lit("INVALID_LOCUS").alias("status"), "snp"))
