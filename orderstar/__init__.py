"""orderstar: a retail order warehouse built on Spark.

The library reads raw regional order tables, cleans them into staged order
lines, builds a star schema (eight dimensions and an order-line fact), keeps it
current with idempotent batch or streaming loads, and answers sales, profit and
returns questions with Spark DataFrames, Spark SQL and MLlib.

Subpackages:

* ``sources``   -- readers of the raw tables, CSV order files and the warehouse store
* ``functions`` -- column expressions (trimming, padding, rounding, dates)
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, keys,
  dimensions, star joins, reports, statistics, machine learning)
* ``plans``     -- jobs composed from operators, plus one callable per named query
* ``streaming`` -- the incremental load as a Structured Streaming job
"""

__version__ = "0.1.0"
