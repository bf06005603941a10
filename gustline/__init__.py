"""gustline: wind-turbine sensor analytics on stock Apache Spark.

The package turns landing JSON and Parquet drops into raw (bronze), cleaned
(silver) and labelled (gold) tables, enforces data-quality expectations,
keeps versioned tables that support delete, history, restore and compaction,
trains and serves a healthy/damaged classifier with Spark MLlib, and answers
the fleet, power and wind dashboards.

Layout:
    sources/    reading and writing tables, files and landing folders
    functions/  column-level functions (id casts, compass sectors, JSON rescue)
    operators/  DataFrame -> DataFrame building blocks
    streaming/  incremental (Structured Streaming) ingestion pipelines
    plans/      complete jobs that take (spark, tables_folder) and return a DataFrame
"""

__version__ = "0.1.0"
