"""quarry: Spark-native table and metric-stream analytics.

Operators are plain ``DataFrame -> DataFrame`` functions built on Spark's
own optimizer.  Sub-packages:

* ``sources``   - readers and writers (CSV, JSON, Parquet, fixed width, JDBC, catalog)
* ``functions`` - column expressions (strict dates, service renaming, typed items)
* ``operators`` - filters, aggregates, ranking, joins, table changes, integrity checks,
                  per-series event operators
* ``plans``     - named jobs that bind operators to a folder of tables
* ``streaming`` - Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
