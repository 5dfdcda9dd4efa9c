"""Column expressions for variant ids, chromosomes, alleles and z-scores.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A study variant id is ``chr<N>:<pos>:<kind>``: exactly three ':'-separated
# parts with a decimal position made of digits only.
VALID_SNP_PATTERN = r"^[^:]*:[0-9]+:[^:]*$"

# Numeric chromosome codes of the sex and mitochondrial chromosomes.
SEX_CHROMOSOMES = {"23": "X", "24": "Y", "25": "MT"}

# Genome-wide significance threshold (strict <).
GENOME_WIDE_P = 5e-8

# The MHC region on chromosome 6, both ends included.
MHC_START, MHC_END = 25_000_000, 36_000_000

# Half-width of the locus window around the lead variant, both ends included.
WINDOW_HALF_WIDTH = 1_500_000

# Complement-strand base pairs.
COMPLEMENT = {"A": "T", "T": "A", "C": "G", "G": "C"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snp_is_valid(snp="snp") -> Column:
    """True when the id has three parts and an integer position that fits BIGINT."""
    s = _c(snp)
    return F.coalesce(
        s.rlike(VALID_SNP_PATTERN) & F.split(s, ":").getItem(1).try_cast("bigint").isNotNull(),
        F.lit(False))


def snp_pos(snp="snp") -> Column:
    """Position (second part) of a valid id; null for malformed ids."""
    s = _c(snp)
    return F.when(snp_is_valid(s), F.split(s, ":").getItem(1).try_cast("bigint"))


def remap_sex_chromosome(chrom: Column) -> Column:
    """Whole-value remap of numeric codes 23, 24, 25 to X, Y, MT."""
    out = chrom
    for code, name in SEX_CHROMOSOMES.items():
        out = F.when(chrom == F.lit(code), F.lit(name)).otherwise(out)
    return out


def snp_chr(snp="snp") -> Column:
    """Chromosome of a valid id: first part with every literal 'chr' removed, then remapped."""
    s = _c(snp)
    first = F.replace(F.split(s, ":").getItem(0), F.lit("chr"), F.lit(""))
    return F.when(snp_is_valid(s), remap_sex_chromosome(first))


def snp_kind(snp="snp") -> Column:
    """Third part of a valid id (``SNP`` or ``INDEL``)."""
    s = _c(snp)
    return F.when(snp_is_valid(s), F.split(s, ":").getItem(2))


def ieee_divide(num, den) -> Column:
    """num / den with IEEE results for a zero denominator (+-inf, NaN).

    Spark's ANSI division raises on zero; the fine-mapping code expects the
    floating-point values instead, so the zero case is spelled out.
    """
    n, d = _c(num), _c(den)
    inf = F.lit(float("inf"))
    nan = F.lit(float("nan"))
    return (F.when(d == 0,
                   F.when(F.isnan(n), nan).when(n > 0, inf).when(n < 0, -inf).otherwise(nan))
             .otherwise(n / d))


def z_score(beta="beta_a1", se="se") -> Column:
    """Z = beta / se, IEEE semantics."""
    return ieee_divide(beta, se)


def valid_pval(p="pval") -> Column:
    """True for a p-value usable for ranking: not null, not NaN."""
    c = _c(p)
    return c.isNotNull() & ~F.isnan(c)


def is_significant_row(p="pval", threshold: float = GENOME_WIDE_P) -> Column:
    """pval < threshold; null and NaN give false."""
    c = _c(p)
    return F.coalesce(c < F.lit(threshold), F.lit(False))


def in_mhc(snp="snp", pos="pos") -> Column:
    """Id text starts with 'chr6' and the position is inside the MHC region."""
    return F.coalesce(_c(snp).startswith("chr6") & _c(pos).between(MHC_START, MHC_END), F.lit(False))


def is_snp_kind(snp="snp") -> Column:
    """Id text ends with ':SNP' exactly."""
    return F.coalesce(_c(snp).endswith(":SNP"), F.lit(False))


def strip_ws(col="cpg") -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_c(col), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def complement_alleles(col) -> Column:
    """Complement-strand allele string (upper-cased first)."""
    return F.translate(F.upper(_c(col)), "ACGT", "TGCA")
