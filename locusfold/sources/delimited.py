"""CSV files as pandas and R write them: large gzip files read by many tasks, and one file per trait.

Columns are found by the names in the header line. All values are first read as text and
then turned into their column's type, so a value of another form is reported instead of lost.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.modules import ship_by_value

# File endings of a trait's file, in the order in which they are tried, and how each is opened.
COMPRESSIONS = {".csv": lambda file: file, ".csv.gz": gzip.open, ".csv.bz2": bz2.open,
                ".csv.zip": lambda file: (lambda archive: archive.open(archive.namelist()[0]))(zipfile.ZipFile(file)), ".csv.xz": lzma.open}
BLOCK_BYTES = 8 << 20
NUMBER = "number of "


def read_as(text: Column, data_type: T.DataType) -> Column:
    """Text as a value of a type, null if it isn't one. Whole numbers may read 10000.0 or 1e+05."""
    if isinstance(data_type, T.LongType):
        # Not first as bigint: Spark throws and catches an error for each text that isn't one, which takes longer than all else.
        number = text.try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return text.try_cast(data_type)


def typed(texts: DataFrame, schema: T.StructType, *others: str) -> DataFrame:
    """The columns ``others``, ``unreadable`` and those of ``schema``, read from text columns of the same names.

    ``unreadable`` lists, as ``column: text``, the values that are not of their column's type and so are null.
    Numbers read before (see ``read_numbers``) are in a column ``number of <name>``, with null as text.
    """
    def value(field: T.StructField) -> Column:
        text, number = read_as(F.col(field.name), field.dataType), NUMBER + field.name
        return F.coalesce(F.col(f"`{number}`"), text) if number in texts.columns else text
    def problem(field: T.StructField) -> Column:
        text = F.col(field.name)
        return F.when(text.isNotNull() & read_as(text, field.dataType).isNull(), F.concat(F.lit(f"{field.name}: "), text))
    problems = F.array_compact(F.array(*[problem(f) for f in schema if not isinstance(f.dataType, T.StringType)]))
    return texts.select(*others, problems.alias("unreadable"), *[value(f).alias(f.name) for f in schema])


def read_numbers(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Texts as doubles, and the texts that are left to read: none, or all if one of them is no plain number."""
    try:
        numbers = texts.cast(pa.float64())
        if pc.all(pc.or_(pc.is_finite(numbers), pc.equal(texts, "NaN")), min_count=0).as_py():
            return numbers, pa.nulls(len(texts), pa.string())
    except pa.ArrowInvalid:
        pass
    return pa.nulls(len(texts), pa.float64()), texts


def _options(names: list[str], header: list[str] | None, nulls: list[str], size: int, quoted_nulls: bool = True, uneven=None) -> dict:
    """Options of the Arrow reader: the columns ``names`` as text, null where absent or written as one of ``nulls``."""
    return dict(
        read_options=arrow_csv.ReadOptions(column_names=header, block_size=size, use_threads=False),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=header is None or len(header) > 1,
                                              invalid_row_handler=uneven),
        convert_options=arrow_csv.ConvertOptions(column_types={n: pa.string() for n in names}, include_columns=names, include_missing_columns=True,
                                                 null_values=nulls, strings_can_be_null=True, quoted_strings_can_be_null=quoted_nulls))


def record_blocks(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Gzip CSV files in blocks of whole records: file, number (from 0), header (column names) and text.

    Decompressing a gzip file is work for one task, but all that it does here is count quotes: a line
    break ends a record if the quotes before it come in pairs. Blocks hold some thousand lines, or one record.
    A file without a ``required`` column is an error that names it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_length").alias("part"), F.col("_metadata.file_size").alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, header, number, open_quote, rest = None, None, 0, 0, []

        def block(text: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": [file], "number": [number], "header": [header], "text": [text]}, schema=blocks)
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            if pc.any(pc.not_equal(batch.column("part"), batch.column("size"))).as_py():
                raise ValueError(f"not a gzip file: {files[0]}")
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if files[start] != file:
                    if rest:
                        yield block("\n".join(rest))
                    file, header, number, open_quote, rest = files[start], None, 0, 0, []
                values = batch.column("value").slice(start, end - start)
                quotes = (open_quote + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
                ends, open_quote = np.flatnonzero(quotes == 0) + 1, int(quotes[-1])
                if not len(ends):
                    rest += values.to_pylist()
                    continue
                first = 0
                if header is None:
                    first = int(ends[0])
                    header = next(csv.reader(io.StringIO("\n".join(rest + values.slice(0, first).to_pylist()), newline="")))
                    rest = []
                    for name in required:
                        if name not in header:
                            raise ValueError(f"no column {name} in {file}")
                whole = values.slice(first, int(ends[-1]) - first).to_pylist()
                if rest or whole:
                    yield block("\n".join(rest + whole))
                    number += 1
                rest = values.slice(int(ends[-1])).to_pylist()
        if rest:
            yield block("\n".join(rest))
    ship_by_value(__name__)
    blocks = pa.schema([("file", pa.string()), ("number", pa.int64()), ("header", pa.list_(pa.string())), ("text", pa.string())])
    return lines.mapInArrow(cut, "file string, number bigint, header array<string>, text string")


def read_large_gzip(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = (), nulls: tuple[str, ...] = ("",),
                    partitions: int | None = None, quoted_nulls: bool = True) -> DataFrame:
    """``file``, ``unreadable`` (see ``typed``) and the columns of ``schema`` from gzip CSV files of any size.

    One task decompresses a file and hands blocks of whole records to many tasks, which parse them.
    Fields equal to one of ``nulls`` are null, quoted ones only with ``quoted_nulls``. Records may end early, which leaves
    their last columns null, or have further fields. A file without a ``required`` column is an error that names it.
    """
    names, given = schema.fieldNames(), list(nulls)
    doubles = [f.name for f in schema if isinstance(f.dataType, T.DoubleType)]
    texts = T.StructType([*[T.StructField(n, T.StringType()) for n in ("file", *names)], *[T.StructField(NUMBER + n, T.DoubleType()) for n in doubles]])

    def records(text: str, header: list[str]) -> Iterator[pa.RecordBatch]:
        uneven, data = [], text.encode()

        def put_aside(record: arrow_csv.InvalidRow) -> str:
            uneven.append((record.text, record.actual_columns))
            return "skip"
        yield from arrow_csv.read_csv(pa.py_buffer(data), **_options(names, header, given, len(data) + 1, quoted_nulls, put_aside)).to_batches()
        for record, width in uneven:
            data, columns = record.encode(), [*header, *[f"further {k}" for k in range(width)]][:width]
            yield from arrow_csv.read_csv(pa.py_buffer(data), **_options(names, columns, given, len(data) + 1, quoted_nulls)).to_batches()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for part in records(row["text"], row["header"]):
                    columns = dict(zip(names, part.columns))
                    numbers = []
                    for name in doubles:
                        read, columns[name] = read_numbers(columns[name])
                        numbers.append(read)
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(row["file"], pa.string()), part.num_rows), *columns.values(), *numbers], texts.names)
    # Up to this many tasks Spark writes each block straight to disk; for more it first gathers the whole file in memory.
    most = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = partitions or min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), most)
    blocks = record_blocks(spark, path, required).repartition(tasks, "file", "number")
    return typed(blocks.mapInArrow(parse, texts), schema, "file")


def read_trait_files(traits: DataFrame, folder: str, schema: T.StructType, nulls: tuple[str, ...] = ("",), partitions: int | None = None) -> DataFrame:
    """``trait``, ``file``, ``unreadable`` and the columns of ``schema`` from one CSV file for each trait of a ``cpg`` column.

    A trait's file has its id as name and ends in .csv, .csv.gz, .csv.bz2, .csv.zip or .csv.xz; the first of
    these that exists counts. It is read as a stream. A trait without a file, or without rows in it, gives
    one row in which all else is null but for the file that was found.
    """
    names, given = schema.fieldNames(), list(nulls)
    texts = T.StructType([T.StructField(n, T.StringType()) for n in ("trait", "file", "found", *names)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = urlparse(folder)
        store, root = (fs.LocalFileSystem(), unquote(parts.path)) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)

        def rows(trait: str, file: str | None, columns: list[pa.Array], count: int) -> pa.RecordBatch:
            found = "yes" if columns else None
            marks = [pa.array([value] * count, pa.string()) for value in (trait, file, found)]
            return pa.RecordBatch.from_arrays([*marks, *(columns or [pa.nulls(count, pa.string())] * len(names))], texts.names)
        for batch in batches:
            for trait in batch.column(0).to_pylist():
                tried = [] if "/" in trait else [f"{root}/{trait}{ending}" for ending in COMPRESSIONS]
                file = next((info.path for info in store.get_file_info(tried) if info.type == fs.FileType.File), None)
                some = False
                if file:
                    ending = next(e for e in reversed(COMPRESSIONS) if file.endswith(e))
                    with store.open_input_file(file) as raw, COMPRESSIONS[ending](raw) as stream:
                        buffered = io.BufferedReader(stream, BLOCK_BYTES) if ending != ".csv" else stream
                        # An empty file has no header to read.
                        if buffered.read(1):
                            buffered.seek(0)
                            for part in arrow_csv.open_csv(buffered, **_options(names, None, given, BLOCK_BYTES)):
                                if part.num_rows:
                                    some = True
                                    yield rows(trait, file, part.columns, part.num_rows)
                if not some:
                    yield rows(trait, file, [], 1)
    ship_by_value(__name__)
    tasks = partitions or 4 * int(traits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = traits.select("cpg").filter("cpg is not null").distinct().repartition(tasks, "cpg").mapInArrow(read, texts)
    return typed(found, schema, "trait", "file", "found")
