"""immunolytics: immunization and disease-surveillance analytics on Spark.

The package turns raw country-by-year immunization extracts into a validated
star schema and answers coverage, drop-off, adoption and disease-burden
questions as lazy Spark DataFrames.

Layout:
    functions/   column expressions (text trimming, year parsing, rounding)
    operators/   reusable DataFrame operators (cleaning steps, dense ids, statistics)
    sources/     reading raw extracts, CSV export, warehouse writes
    plans/       the jobs: cleaning, star schema, analyses, dashboard measures, profiling
    streaming/   incremental ingest of landing extract files
    jobs         one function per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
