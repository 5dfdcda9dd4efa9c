"""Small input tables built inside the tests, written as Parquet folders."""

from __future__ import annotations

import tempfile

from locusfold import schemas

ASSOC_COLS = [f.name for f in schemas.ASSOC_RAW.fields]


def assoc_row(cpg, snp, pval, beta=0.1, se=0.01, n=1000, a1="A", a2="G", af=0.3):
    row = dict.fromkeys(ASSOC_COLS)
    row.update(cpg=cpg, snp=snp, beta_a1=beta, se=se, pval=pval, samplesize=n, allele1=a1, allele2=a2, AF=af)
    return tuple(row[c] for c in ASSOC_COLS)


def write_tables(spark, **tables) -> str:
    """Write each named list of tuples with its schema; return the folder."""
    root = tempfile.mkdtemp(prefix="run-")
    schema_of = {"assoc_raw": schemas.ASSOC_RAW, "panel_variants": schemas.PANEL, "ld_pairs": schemas.LD_PAIRS,
                 "trait_requests": schemas.TRAIT_REQUESTS, "run_log": schemas.RUN_LOG,
                 "stage_timings": schemas.STAGE_TIMINGS, "finemap_files": schemas.RESULT_FILES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
