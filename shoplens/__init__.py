"""shoplens: retail clickstream analytics on Apache Spark.

The library loads shop events from flat monthly CSV files or from nested daily
web-analytics shards, cleans them into one typed event table (bronze -> silver)
and derives the analytic tables a shop team reads: daily product funnels and
revenue, session engagement, cohort retention, numbered purchase histories,
co-purchase counts, data-quality reports, buyer features, a repeat-purchase
model and its monitoring.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans it and the work is distributed.

Sub-packages:

* ``sources``   - readers for CSV files, raw CSV lines, nested export shards and tables
* ``functions`` - column expressions shared by the operators
* ``operators`` - the analytic transformations
* ``plans``     - multi-step jobs that write tables (layer refresh, incremental merge)
* ``streaming`` - Structured Streaming versions of ingest and aggregates
* ``jobs``      - ready-to-run queries that read a folder of Parquet tables
"""

__version__ = "0.1.0"
