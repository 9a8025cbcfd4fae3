"""tabml: table exploration, feature preparation and binary classification on Spark.

The package is a set of plain functions from DataFrame to DataFrame, plus stock
``pyspark.ml`` stages where state is fitted. Sub-packages:

- ``sources``    reading tables, CSV feeds and the shared work folder
- ``functions``  column expressions (labels, hash buckets, text length)
- ``operators``  reusable operators (profiling, sampling, features, evaluation, training)
- ``plans``      the named jobs over the listing marketplace tables
- ``streaming``  Structured Streaming versions of the ingest, scoring and counting jobs
"""

__version__ = "0.1.0"
