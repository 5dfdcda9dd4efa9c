"""Fixed schemas of the tables the engine reads and writes.

Reading with an explicit schema (never inferring) keeps column types stable
from one file to the next: a chromosome column that is sometimes numeric and
sometimes text is a classic source of silent join misses.
"""

from pyspark.sql import types as T

# The nine heterogeneity and alternative-model statistics delivered with the
# associations; the analysis never uses them and drops them after reading.
UNUSED_ASSOC_COLUMNS = (
    "hetisq", "hetchisq", "hetpval", "tausq",
    "beta_are_a1", "se_are", "pval_are", "se_mre", "pval_mre",
)

ASSOC_CORE = T.StructType([
    T.StructField("cpg", T.StringType()),
    T.StructField("snp", T.StringType()),
    T.StructField("beta_a1", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("pval", T.DoubleType()),
    T.StructField("samplesize", T.LongType()),
    T.StructField("allele1", T.StringType()),
    T.StructField("allele2", T.StringType()),
    T.StructField("AF", T.DoubleType()),
])

ASSOC_RAW = T.StructType(
    ASSOC_CORE.fields + [T.StructField(c, T.DoubleType()) for c in UNUSED_ASSOC_COLUMNS]
)

CLEAN_COLUMNS = [f.name for f in ASSOC_CORE.fields] + ["significant", "pos", "chr", "Z"]
HARMONISED_COLUMNS = CLEAN_COLUMNS + ["idx", "flipped"]
RESULT_COLUMNS = HARMONISED_COLUMNS + ["pip", "post_mean_beta", "post_sd_beta", "cs_id"]

CLEAN = T.StructType(ASSOC_CORE.fields + [
    T.StructField("significant", T.BooleanType()),
    T.StructField("pos", T.LongType()),
    T.StructField("chr", T.StringType()),
    T.StructField("Z", T.DoubleType()),
])

HARMONISED = T.StructType(CLEAN.fields + [
    T.StructField("idx", T.LongType()),
    T.StructField("flipped", T.BooleanType()),
])

RESULT = T.StructType(HARMONISED.fields + [
    T.StructField("pip", T.DoubleType()),
    T.StructField("post_mean_beta", T.DoubleType()),
    T.StructField("post_sd_beta", T.DoubleType()),
    T.StructField("cs_id", T.StringType()),
])

RESULT_FILES = T.StructType([T.StructField("file_name", T.StringType())] + RESULT.fields)

PANEL = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("contig", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
])

LD_PAIRS = T.StructType([
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("r", T.DoubleType()),
])

LOCUS_SCORES = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("cpg", T.StringType()),
    T.StructField("Z", T.DoubleType()),
    T.StructField("samplesize", T.LongType()),
])

TRAIT_REQUESTS = T.StructType([T.StructField("cpg", T.StringType())])

RUN_LOG = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("cpg", T.StringType()),
    T.StructField("status", T.StringType()),
])

STAGE_TIMINGS = T.StructType([
    T.StructField("cpg", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])
