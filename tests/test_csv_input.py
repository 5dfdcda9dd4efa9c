"""CSV files are read by their header lines, whatever order and columns they have."""

import gzip
import math
import tempfile

import pytest

from locusfold.operators import clean as C
from locusfold.operators import single_effect
from locusfold.sources import tables as S


def _write(text, name="a.csv.gz", folder=None):
    # association rows made up for the test
    folder = folder or tempfile.mkdtemp(prefix="run-")
    with gzip.open(f"{folder}/{name}", "wt") as out:
        out.write(text)
    return folder


def test_columns_are_taken_by_name(spark):
    folder = _write('cpg,note,snp,pval,se,beta_a1,allele1\ncg1,x,chr1:5:SNP,0.5,2.0,1.5,"a,""b\n c"\ncg1,,chr1:6:SNP,NaN,,1e-300,""\n')
    _write("snp,beta_a1,cpg,se,pval,samplesize\nchr2:7:SNP,3,cg2,4,5e-324,12\n", "b.csv.gz", folder)
    rows = {r.snp: r for r in S.read_associations(spark, folder, "csv", keep_unused=True).collect()}
    assert len(rows) == 3
    first, second, third = rows["chr1:5:SNP"], rows["chr1:6:SNP"], rows["chr2:7:SNP"]
    assert (first.cpg, first.beta_a1, first.se, first.pval, first.allele1, first.samplesize) == ("cg1", 1.5, 2.0, 0.5, 'a,"b\n c', None)
    assert math.isnan(second.pval) and second.se is None and second.beta_a1 == 1e-300 and second.allele1 == ""
    assert (third.cpg, third.beta_a1, third.se, third.pval, third.samplesize, third.allele1) == ("cg2", 3.0, 4.0, 5e-324, 12, None)


def test_a_missing_column_is_named(spark):
    with pytest.raises(Exception, match="no column se in"):
        S.read_associations(spark, _write("cpg,snp,beta_a1,pval\ncg1,chr1:5:SNP,1,0.5\n"), "csv").collect()
    lacking = S.read_result_csv_folder(spark, _write("snp,pip\nchr1:5:SNP,0.5\n", "cg1_susie.csv.gz"), "*_susie.csv.gz")
    assert [(r.cpg, r.pip, r.header[:2]) for r in lacking.collect()] == [(None, 0.5, ["snp", "pip"])]


def test_gzip_files_are_decompressed_once_and_parsed_in_blocks(spark):
    text = ('cpg,snp,beta_a1,se,pval,allele1,allele2\ncg1,chr1:5:SNP,1e400, 2 ,-nan,"x\r\ny",\ncg2,chr1:6:SNP,Infinity,1\n'
            'cg3,chr1:7:SNP,5e-324,0.1,NaN,"",\u00e4,"one\nmore"\ncpg,snp,beta_a1,se,pval,allele1,allele2\n')
    found = S.read_associations(spark, _write(text), "csv")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    rows = {r.cpg: r for r in found.collect()}
    assert len(rows) == 3
    assert [rows["cg1"][c] for c in ("beta_a1", "se", "pval", "allele1", "allele2")] == [math.inf, 2.0, None, "x\r\ny", None]
    assert [rows["cg2"][c] for c in ("beta_a1", "se", "pval", "allele1", "allele2")] == [math.inf, 1.0, None, None, None]
    assert (rows["cg3"].beta_a1, rows["cg3"].se, rows["cg3"].allele1, rows["cg3"].allele2) == (5e-324, 0.1, "", "\u00e4")
    assert math.isnan(rows["cg3"].pval)


def test_a_file_of_only_a_header_must_have_the_columns(spark):
    with pytest.raises(Exception, match="no column pval in"):
        S.read_associations(spark, _write("cpg,snp,beta_a1,se\n"), "csv").collect()


def test_mhc_rows_are_found_by_the_second_part(spark):
    rows = [("cg1", s, 1e-9) for s in ("chr6:26000000", "chr6:26000000:SNP:x", "chr6:25000000:SNP", "chr6:2e7:SNP", "chr6:24999999:SNP", "chr5:26000000:SNP")]
    found = C.mhc_excluded(spark.createDataFrame(rows, "cpg string, snp string, pval double")).collect()
    assert {r.snp for r in found} == {"chr6:26000000", "chr6:26000000:SNP:x", "chr6:25000000:SNP"}


def test_single_effect_keeps_factors_of_finite_rows(spark):
    rows = [("a", 1, 3.0, 100), ("a", 2, float("inf"), 100), ("b", 3, 1.0, 1), ("c", 4, 5.0, 50)]
    found = {r.idx: r for r in single_effect.finemap_single_effect(
        spark.createDataFrame(rows, "cpg string, idx bigint, Z double, samplesize bigint")).collect()}
    assert found[1].lbf is not None and found[1].alpha is None and found[2].lbf is None and found[2].alpha is None
    assert found[4].alpha == 1.0 and 3 in found
