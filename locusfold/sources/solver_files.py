"""Input files for an external solver: each trait's harmonised rows and its correlation matrix."""

from __future__ import annotations

from urllib.parse import quote, unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import consistency as C
from ..operators.modules import ship_by_value


def export_solver_inputs(matched: DataFrame, ld: DataFrame, folder: str) -> DataFrame:
    """Write ``<cpg>.csv`` (harmonised rows in order of idx) and ``<cpg>_LD.txt`` (the matrix, no header) for every trait.

    Traits whose rows repeat a variant are left out. Returns what was written, one row per harmonised row: cpg,
    row (from 1), idx, Z, samplesize and ld, its correlations with all of the trait's variants. Correlations are as
    stored, absent ones 0. A slash in a trait's id is written as %2F. Files of a task that runs again are replaced.
    """
    ship_by_value(C.__name__, __name__)
    repeated = matched.groupBy("cpg", "idx").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("cpg").distinct()
    rows = matched.join(repeated, "cpg", "left_anti")
    entries = C.matrix_rows(rows.select("cpg", "idx"), ld)

    def write(key: tuple[pa.Scalar, ...], rows: pa.Table, entries: pa.Table) -> pa.Table:
        rows = rows.sort_by("idx")
        idx = rows["idx"].to_numpy()
        i, j, r = C.unpacked(entries.to_pandas())
        inside, a, b = C.places(idx, i, j)
        matrix = np.zeros((len(idx), len(idx)))
        matrix[a, b] = matrix[b, a] = r[inside]
        parts = urlparse(folder)
        store, root = (fs.LocalFileSystem(), unquote(parts.path)) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{quote(key[0].as_py(), safe=' ')}"
        with store.open_output_stream(f"{name}.csv", compression=None) as file:
            csv.write_csv(rows, file)
        with store.open_output_stream(f"{name}_LD.txt", compression=None) as file:
            for line in matrix.tolist():
                file.write((",".join(map(repr, line)) + "\n").encode())
        return pa.table({"cpg": rows["cpg"], "row": pa.array(range(1, len(idx) + 1), pa.int64()), "idx": rows["idx"], "Z": rows["Z"],
                         "samplesize": rows["samplesize"], "ld": pa.array(list(matrix), pa.list_(pa.float64()))})
    return rows.groupBy("cpg").cogroup(entries.groupBy("_key")).applyInArrow(
        write, "cpg string, row bigint, idx bigint, Z double, samplesize bigint, ld array<double>")
