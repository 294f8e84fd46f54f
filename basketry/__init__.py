"""basketry: grocery reorder features on Spark.

Turns raw order history of an online grocer into the tables a "will this
customer buy this product again?" model trains on:

* ``sources``   - CSV ingest, Parquet and catalog I/O, landing-bucket routing
* ``operators`` - purchase history, feature aggregates, reports, data
  quality, basket analytics, similarity, sketches and models
* ``functions`` - column expressions (derived ratios, rounding, hash split)
* ``plans``     - end-to-end jobs that store and chain the stages
* ``streaming`` - the same loads and features kept current as files land

Every operator is a function from DataFrames to DataFrames; I/O happens at
the edges and every path is a parameter.
"""

__version__ = "0.1.0"
