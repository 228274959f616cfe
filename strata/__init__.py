"""strata: bibliography, ratings, preference and link-graph analytics on Spark.

Every job is a plain function from DataFrames to DataFrames. Spark plans and
runs the work; nothing is collected to the driver beyond a scalar.

Subpackages:

- ``sources``: readers that turn raw inputs (bibliography records, raw dump
  lines, adjacency lines, text files, XML catalogues) into tables.
- ``sinks``: writers (tables, text reports, JDBC).
- ``functions``: column expressions (text decoding, year parsing, labels).
- ``operators``: reusable relational steps (first-per-key, insert-if-absent,
  file-order numbering, forward fill, triangle listing, regression slope).
- ``plans``: the analytical questions, each a function over tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: entry points of the form ``job(spark, data_dir)`` that read the
  stored tables from a folder and run one plan end to end.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming", "jobs"]
