"""adsight: advertising engagement and product-review analytics on Spark.

The package is organised by concern:

* ``sources``   -- declared schemas, table readers and writers (Parquet, CSV,
  JSON lines, JDBC).
* ``functions`` -- ``Column`` expressions: numeric coercion, price repair,
  tokenising, rates.
* ``operators`` -- DataFrame -> DataFrame building blocks for ads, users,
  segments, reviews, prices, cluster profiles, exploration and clustering.
* ``plans``     -- table-level jobs that read inputs from a folder, chain the
  operators and write their outputs.
* ``streaming`` -- Structured Streaming versions of the per-ad and per-user
  aggregates.
"""

__version__ = "0.1.0"
