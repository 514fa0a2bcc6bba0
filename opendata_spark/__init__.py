"""Analytics over open tabular data on Spark.

Operators take and return DataFrames and keep their work on Spark, so the same
call runs on a few rows or on a cluster-sized table:

* ``functions``  - Column expressions (text cleaning, canton codes, URLs, names)
* ``operators``  - DataFrame operators (filters, aggregates, profiles, joins,
  statistics, catalogue normalisation, chart frames)
* ``sources``    - readers, strict loaders, file manifests, registry, exports
* ``plans``      - ready-made jobs over a folder of Parquet tables
* ``streaming``  - incremental versions of the jobs with restartable state
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
