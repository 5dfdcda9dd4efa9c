"""locusfold: statistical fine-mapping of molecular-trait associations on Spark.

The package turns a table of trait x variant associations (for example
DNA-methylation probes against genome-wide variants), a reference panel of
variants and the panel's sparse correlation (LD) matrix into per-variant
posterior inclusion probabilities and credible sets.  Every step is a Spark
DataFrame job: cleaning, lead-variant and locus-window selection, allele
harmonisation with the panel, LD sub-matrix extraction, a grouped-map
sum-of-single-effects fit and the validation and merging of results.

Sub-packages:

* ``sources``   readers and writers with fixed schemas
* ``functions`` column expressions (variant-id parsing, z-scores, text clean-up)
* ``operators`` DataFrame-to-DataFrame steps of the analysis
* ``plans``     ready-made jobs that read a folder of tables and run the steps
* ``streaming`` Structured Streaming versions of the cleaning and run-log jobs
"""

__version__ = "0.1.0"
