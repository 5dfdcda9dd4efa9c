"""Region batches and fine-mapping by region, against brute force and the per-trait fit."""

import os
from locusfold.operators import locus as L
from locusfold.plans.inputs import Inputs

HALF = 1_500_000


def _brute_region_batches(leads, max_traits):
    """Sort by (chr, pos, cpg); a gap over two half-widths starts a region; cut runs of max_traits."""
    out = {}
    rows = sorted(leads, key=lambda r: (r[1], r[2], r[0]))
    region_start, k_in_region, prev = None, 0, None
    for cpg, chr_, pos in rows:
        if prev is None or prev[0] != chr_ or pos - HALF > prev[1] + HALF:
            region_start, k_in_region = pos - HALF, 0
        out[cpg] = f"{chr_}:{region_start}:{k_in_region // max_traits}"
        k_in_region += 1
        prev = (chr_, pos)
    return out


def _leads(spark):
    rows = []
    # A dense region: 60 traits within 1 Mb, with tied lead positions.
    rows += [(f"d{i:03d}", "1", 10_000_000 + (i // 2) * 30_000) for i in range(60)]
    # Windows that exactly touch (gap of two half-widths) merge into one region.
    rows += [("t1", "1", 50_000_000), ("t2", "1", 53_000_000)]
    # Just apart: separate regions.
    rows += [("s1", "1", 80_000_000), ("s2", "1", 83_000_001)]
    # Another chromosome, compared as text.
    rows += [("x1", "X", 1_000_000), ("c10", "10", 2_000_000), ("c2", "2", 2_000_000)]
    df = spark.createDataFrame(rows, "cpg string, chr string, pos bigint")
    return rows, df


def test_region_batches_match_brute_force(spark):
    rows, df = _leads(spark)
    got = {r.cpg: r.batch for r in L.region_batches(df, HALF, max_traits=25).collect()}
    assert got == _brute_region_batches(rows, 25)
    sizes = {}
    for b in got.values():
        sizes[b] = sizes.get(b, 0) + 1
    assert max(sizes.values()) == 25
    assert got["t1"] == got["t2"] and got["s1"] != got["s2"]


def test_region_batches_keep_every_trait_once(spark, data_dir):
    t = Inputs(spark, os.path.join(data_dir, "sf0.01"))
    b = L.region_batches(t.lead, max_traits=25)
    assert b.count() == t.lead.count() == b.select("cpg").distinct().count()
    assert b.groupBy("batch").count().filter("count > 25").count() == 0


def _pips(fit):
    return {(r.cpg, r.idx): r.pip for r in fit.filter("row_kind = 'variant'").select("cpg", "idx", "pip").collect()}
