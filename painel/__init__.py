"""painel: Spark jobs for periodic crosstab reports of outpatient production.

The package turns landed crosstab reports (municipality x procedure subgroup,
one file per month, measure and batch) into a consolidated, geography-enriched
fact table, and answers the dashboard's filters, indicators, rankings,
series and descriptive statistics as DataFrames.

Layout:

* ``sources``   -- readers for the stored tables and the landed report files
* ``functions`` -- column expressions (number parsing, HTML text, file names,
  display labels)
* ``operators`` -- DataFrame -> DataFrame jobs (parsing steps, consolidation,
  filters, aggregates, rankings, statistics, sampling)
* ``plans``     -- load jobs that write tables (full, staged, incremental and
  resumed loads, serving copy, exports)
* ``streaming`` -- continuous ingestion of landed reports
* ``jobs``      -- one ``(spark, folder)`` entry per query over a table folder
"""

__version__ = "0.1.0"
