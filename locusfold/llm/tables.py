"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared work folder and read them back from there.

    Later steps then start from the written rows, whichever executors are lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str):
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def from_texts(docs: DataFrame, text_col: str, keep: list[str], added: str,
               start: Callable[[], Callable[[list[str | None]], list]]) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``) and the columns ``added``, computed from the texts in Arrow batches.

    ``start`` runs once in every task and returns the function that turns a
    batch's texts into the added columns' values.
    """
    sent = [column(c) for c in keep]
    if text_col not in keep:
        sent.append(column(text_col))
    place = keep.index(text_col) if text_col in keep else len(keep)
    texts = docs.select(F.struct(*sent).alias("doc"))
    kept = T.StructType(texts.schema["doc"].dataType.fields[:len(keep)])
    schema = T.StructType([T.StructField("doc", kept), *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            rows = batch.column(0)
            doc = pa.StructArray.from_arrays([rows.field(i) for i in range(len(keep))], fields=list(rows.type)[:len(keep)])
            values = work(rows.field(place).to_pylist())
            yield pa.RecordBatch.from_arrays([doc, *map(pa.array, values)], schema.names)

    return texts.mapInArrow(run, schema)
