"""simtally: SIM activation reporting on Spark.

The library turns month-to-date activation feeds, SIM masters and activation
histories into the monthly activation report: enriched detail lists, a
segment split, month-to-date year-over-year comparisons by country and by
day, daily summaries and date-by-country matrices with totals.  Every step is
a lazy Spark DataFrame plan, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  column expressions (id cleaning, date parsing, percentages)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, counts, totals)
* ``sources``    readers and writers (Parquet tables, workbooks, JDBC, bundles)
* ``plans``      the reports and data-quality jobs composed from the operators
* ``streaming``  incremental versions of the counting jobs
* ``jobs``       one ``(spark, source_dir)`` entry point per published job
"""

__version__ = "0.1.0"
