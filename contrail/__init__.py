"""contrail: flight on-time analytics and bronze/silver/gold ETL on Apache Spark.

The package turns delivered flight on-time files into a star schema and
answers the operational questions asked of it, with every step written as
Spark DataFrame work so that it scales with the cluster:

* ``contrail.functions``  column expressions (clock times, weekday names)
* ``contrail.operators``  reusable table operators (dedup, surrogate keys,
  merge, slowly changing dimensions, graph algorithms, data quality)
* ``contrail.sources``    CSV parsing and ingestion, Parquet tables and the
  versioned snapshot tables used for clone, delete, replace and time travel
* ``contrail.plans``      the flight ETL and the flight reports
* ``contrail.streaming``  continuous ingestion and streaming aggregates
* ``contrail.jobs``       one ready-to-run job per report or ETL step
"""
