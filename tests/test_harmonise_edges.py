"""Allele matching edge cases: flips, both panel orders, complements, repeats."""

from locusfold.plans import harmonisation, ld_queries
from tables import assoc_row, write_tables

PANEL_COLS = ("idx", "contig", "pos", "ref", "alt")


def _run(spark, assoc, panel, ld=None):
    tables = dict(assoc_raw=assoc, panel_variants=panel)
    if ld is not None:
        tables["ld_pairs"] = ld
    return write_tables(spark, **tables)


def test_flip_swaps_alleles_negates_z_and_complements_af(spark):
    # study allele1=A (effect), allele2=G; panel ref=A alt=G -> matches only with alleles swapped
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, beta=0.2, se=0.1, a1="A", a2="G", af=0.3)],
                [(7, "1", 100, "A", "G")])
    (row,) = harmonisation.prepare_loci(spark, root).collect()
    assert row.flipped and row.idx == 7
    assert (row.allele1, row.allele2) == ("G", "A")
    assert row.Z == -2.0 and abs(row.AF - 0.7) < 1e-12


def test_forward_match_suppresses_flipped_when_panel_has_both_orders(spark):
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="G", a2="A")],
                [(1, "1", 100, "A", "G"), (2, "1", 100, "G", "A")])
    rows = harmonisation.prepare_loci(spark, root).collect()
    assert [(r.idx, r.flipped) for r in rows] == [(1, False)]
    pairs = harmonisation.panel_both_orders(spark, root).collect()
    assert [(p.idx_a, p.idx_b) for p in pairs] == [(1, 2)]


def test_complement_strand_never_matches_but_is_reported(spark):
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="G", a2="A")], [(1, "1", 100, "T", "C")])
    assert harmonisation.prepare_loci(spark, root).count() == 0
    (site,) = harmonisation.allele_mismatch_sites(spark, root).collect()
    assert site.complement and site.panel_alleles == 1
    (status,) = harmonisation.match_report(spark, root).collect()
    assert (status.forward, status.flipped, status.unmatched) == (0, 0, 1)


def test_both_study_orders_reach_one_idx_as_duplicate(spark):
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="G", a2="A"),
                        assoc_row("cg1", "chr1:100:SNP", 1e-3, a1="A", a2="G")],
                [(1, "1", 100, "A", "G")])
    (dup,) = harmonisation.duplicate_idx(spark, root).collect()
    assert (dup.idx, dup.rows, dup.flipped_rows) == (1, 2, 1)


def test_median_sample_size_rounds_half_to_even(spark):
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, n=2, a1="G", a2="A"),
                        assoc_row("cg1", "chr1:200:SNP", 1e-3, n=3, a1="G", a2="A")],
                [(1, "1", 100, "A", "G"), (2, "1", 200, "A", "G")])
    (row,) = harmonisation.trait_n(spark, root).collect()
    assert row.n == 2 and row.rows == 2


def test_ld_symmetrised_rejects_a_pair_stored_twice(spark):
    import pytest
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9)], [(1, "1", 100, "A", "G")],
                ld=[(1, 1, 1.0), (1, 2, 0.5), (1, 2, 0.5)])
    with pytest.raises(Exception, match="stored twice"):
        ld_queries.ld_symmetrised(spark, root).collect()


def test_panel_af_source_keeps_af_on_flipped_rows(spark):
    from locusfold.operators import harmonise as H
    from locusfold.plans.inputs import Inputs
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="A", a2="G", af=0.3)], [(7, "1", 100, "A", "G")])
    t = Inputs(spark, root)
    (row,) = H.harmonise(t.window, t.panel, af_source="panel").collect()
    assert row.flipped and row.AF == 0.3 and row.Z < 0


def test_keep_first_resolves_repeated_index(spark):
    from locusfold.operators import harmonise as H
    from locusfold.plans.inputs import Inputs
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="G", a2="A"),
                        assoc_row("cg1", "chr1:100:SNP", 1e-12, a1="A", a2="G")],
                [(1, "1", 100, "A", "G")])
    rows = H.resolve_duplicates(Inputs(spark, root).matched, "keep_first").collect()
    assert [(r.idx, r.flipped) for r in rows] == [(1, False)]


def test_full_storage_symmetrise_averages_both_triangles(spark):
    from locusfold.operators import ld as M
    ld = spark.createDataFrame([(1, 1, 1.0), (1, 2, 0.4), (2, 1, 0.6), (2, 2, 1.0)], "i long, j long, r double")
    got = {(r.i, r.j): r.r for r in M.symmetrise(ld, storage="full").collect()}
    assert got == {(1, 1): 1.0, (2, 2): 1.0, (1, 2): 0.5, (2, 1): 0.5}
    upper = {(r.i, r.j): r.r for r in M.symmetrise(ld.filter("i <= j"), storage="upper").collect()}
    assert upper == {(1, 1): 1.0, (2, 2): 1.0, (1, 2): 0.4, (2, 1): 0.4}


def test_ld_status_marks_traits_without_stored_entries(spark):
    root = _run(spark, [assoc_row("cg1", "chr1:100:SNP", 1e-9, a1="G", a2="A"),
                        assoc_row("cg2", "chr1:200:SNP", 1e-9, a1="G", a2="A")],
                [(1, "1", 100, "A", "G"), (2, "1", 200, "A", "G")], ld=[(1, 1, 1.0)])
    got = {r.cpg: r.status for r in ld_queries.ld_status(spark, root).collect()}
    assert got == {"cg1": "OK", "cg2": "NO_LD"}
