"""martkit: build, check and migrate a retail analytics warehouse with Spark.

The library is a set of plain functions over DataFrames:

* ``martkit.sources``   read raw tables and typed lookups, write tables, views, CSV and JDBC copies
* ``martkit.functions`` column expressions (segments, tiers, date parts, type mapping, text conversion)
* ``martkit.operators`` reusable relational steps (lookup joins, data checks, reconciliation,
  dictionary queries, type 2 history, order validation)
* ``martkit.plans``     the warehouse models and jobs built from those steps
* ``martkit.streaming`` the same jobs fed by Structured Streaming

Every function returns a lazy DataFrame or writes one; Spark plans and runs the work.
"""

__version__ = "0.1.0"
