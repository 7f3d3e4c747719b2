"""tidepool: lakehouse ETL on stock Apache Spark.

Batch and incremental ingestion of JSON, CSV and Parquet files, nested-data
transforms, row changes and merges, versioned Parquet tables, change-data
capture, data-quality rules and bronze/silver/gold pipelines, all written with
the public DataFrame, SQL and Structured Streaming APIs.

Subpackages:

- ``sources``: file scans, file inventories and catalog tables over files.
- ``functions``: column functions for JSON profiles, emails, order lines and UTC time parts.
- ``operators``: row changes, merges, dedupe, change-feed folding and quality rules.
- ``tables``: versioned Parquet tables with history, restore, compaction, clustering and expiry.
- ``streaming``: file streams with remembered schemas, table sinks and the incremental pipelines.
- ``plans``: the named jobs and reports, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
