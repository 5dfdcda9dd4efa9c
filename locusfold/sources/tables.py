"""Readers for the input tables, always with a fixed schema.

Each reader takes a path (a Parquet file or folder, or CSV for associations)
and returns a DataFrame whose columns and types are those of
``locusfold.schemas``. Extra columns in the files are ignored; missing
optional columns come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .delimited import read_large_gzip, typed


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    reader = spark.read.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


ASSOC_REQUIRED = ("cpg", "snp", "beta_a1", "se", "pval")
# Columns that a CSV file may have beyond those of its table.
FURTHER_COLUMNS = 64


def read_csv_by_name(spark: SparkSession, path: str, schema, required: tuple[str, ...], pattern: str | None = None,
                     null_value: str = "\x00") -> DataFrame:
    """``file_name``, ``header``, ``unreadable`` and the columns of ``schema`` from CSV files, each read by its own header line.

    Files may order their columns differently, have further ones (ignored) and
    lack some (null). A file without a ``required`` column is an error that names
    both. Empty fields are null, quoted ones empty text; fields that read ``null_value`` (R writes NA)
    are null as well. Values that are not of the column's type are null and listed in ``unreadable``. A file is parsed by one
    task, as quoted line breaks and gzip need it; its rows are dealt out after that.
    """
    width = len(schema.fields) + FURTHER_COLUMNS
    reader = spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("multiLine", True).option("escape", '"')
    reader = reader.option("nullValue", null_value)  # none of them empty, so that quoted empty text is not null
    reader = reader.option("pathGlobFilter", pattern) if pattern else reader
    lines = reader.csv(path).select(F.array(*[f"c{i}" for i in range(width)]).alias("line"), F.col("_metadata.file_path").alias("path"),
                                    F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("at"))
    headers = lines.groupBy("path").agg(F.min_by("line", "at").alias("header"))
    lines = lines.drop("at").repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).join(headers, "path")
    is_row = F.col("line") != F.col("header")
    for name in required:
        missing = F.raise_error(F.concat(F.lit(f"no column {name} in "), F.col("path"))).cast("boolean")
        is_row = F.when(F.array_position("header", F.lit(name)) == 0, missing).otherwise(is_row)
    wide = F.when(F.col("line")[width - 1].isNotNull(), F.raise_error(F.concat(F.lit("too many columns in "), F.col("path"))).cast("boolean"))
    texts = [F.get("line", F.array_position("header", F.lit(f.name)).cast("int") - 1).alias(f.name) for f in schema.fields]
    return typed(lines.filter(wide.otherwise(is_row)).select("file_name", "header", *texts), schema, "file_name", "header")


def read_associations(spark: SparkSession, path: str, fmt: str = "parquet",
                      keep_unused: bool = False) -> DataFrame:
    """Raw association rows. CSV files (gzip as well) are read by the names in their header lines.

    Gzip files are decompressed once and parsed in blocks by many tasks. A header line that
    comes again further down, as in files put one after the other, is no row.

    The nine heterogeneity / alternative-model columns are dropped unless
    ``keep_unused``; with Parquet the scan then never reads them.
    """
    if fmt == "csv" and all(name.endswith(".gz") for name in spark.read.text(path).inputFiles()):
        df = read_large_gzip(spark, path, schemas.ASSOC_RAW, ASSOC_REQUIRED, quoted_nulls=False).drop("file", "unreadable")
        df = df.filter("NOT (cpg <=> 'cpg' AND snp <=> 'snp' AND pval IS NULL)")
    elif fmt == "csv":
        df = read_csv_by_name(spark, path, schemas.ASSOC_RAW, ASSOC_REQUIRED).drop("file_name", "header", "unreadable")
    else:
        df = _read(spark, path, schemas.ASSOC_RAW, fmt)
    if not keep_unused:
        df = df.drop(*schemas.UNUSED_ASSOC_COLUMNS)
    return df


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Reference-panel variant index: idx, contig, pos, ref, alt."""
    return _read(spark, path, schemas.PANEL)


def read_ld(spark: SparkSession, path: str) -> DataFrame:
    """Panel correlation matrix in sparse (i, j, r) form."""
    return _read(spark, path, schemas.LD_PAIRS)


def read_locus_scores(spark: SparkSession, path: str) -> DataFrame:
    """Harmonised z-scores of self-contained loci: idx, cpg, Z, samplesize."""
    return _read(spark, path, schemas.LOCUS_SCORES)


def read_trait_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Requested trait ids, one per line: a Parquet ``cpg`` column or a text file."""
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("cpg"))
    return _read(spark, path, schemas.TRAIT_REQUESTS)


def trait_requests_from_list(spark: SparkSession, ids: str) -> DataFrame:
    """Requested trait ids given as one comma-separated string."""
    return (spark.range(1)
            .select(F.explode(F.split(F.lit(ids), ",")).alias("cpg")))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Worker status log: ts, cpg, status."""
    return _read(spark, path, schemas.RUN_LOG)


def read_stage_timings(spark: SparkSession, path: str) -> DataFrame:
    """Per-trait stage timings: cpg, stage, seconds."""
    return _read(spark, path, schemas.STAGE_TIMINGS)


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Per-trait result rows already stacked into one table with ``file_name``."""
    return _read(spark, path, schemas.RESULT_FILES)


def read_result_csv_folder(spark: SparkSession, folder: str, pattern: str = "*_susie.csv", null_value: str = "\x00") -> DataFrame:
    """Per-trait result CSV files of a folder, stacked, with each row's ``file_name`` and its file's ``header``.

    Files are matched by ``pattern`` (a glob on the file name). A pattern that matches
    nothing gives no rows; ``results.csv_file_check`` tells files without a ``cpg`` column.
    """
    return read_csv_by_name(spark, folder, schemas.RESULT, (), pattern, null_value)
