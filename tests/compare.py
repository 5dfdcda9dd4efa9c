"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb

TABLES = ("assoc_raw", "panel_variants", "ld_pairs", "trait_requests", "run_log",
          "stage_timings", "finemap_files")


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 10):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _unmatched(left: list[tuple], right: list[tuple], digits: int) -> tuple[list[tuple], list[tuple]]:
    """Rows without a counterpart that is equal but for the last of ``digits`` digits of its doubles."""
    def exact(row):
        return tuple(None if isinstance(v, float) else v for v in row)

    def close(a, b):
        return all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=10.0 ** (1 - digits))
                   for x, y in zip(a, b))
    waiting, alone = defaultdict(list), []
    for row in right:
        waiting[exact(row)].append(row)
    for row in left:
        others = waiting[exact(row)]
        found = next((k for k, other in enumerate(others) if close(row, other)), None)
        if found is None:
            alone.append(row)
        else:
            others.pop(found)
    return alone, [row for rows in waiting.values() for row in rows]


def compare(spark_df, root: str, sql: str, digits: int = 10):
    """Compare as multisets; return (spark row count, duckdb row count, differences).

    Doubles count as equal up to ``digits`` digits, whichever side of a rounding boundary they fall on.
    """
    cols, rows = spark_df.columns, spark_df.collect()
    dcols, drows = duckdb_rows(root, sql)
    assert dcols == cols, (dcols, cols)
    a, b = (Counter(tuple(norm(x, digits) for x in r) for r in values) for values in (rows, drows))
    here, there = _unmatched(list((a - b).elements()), list((b - a).elements()), digits)
    diffs = [("spark_only", here[:4]), ("duckdb_only", there[:4])] if here or there else []
    return len(rows), len(drows), diffs
