"""orderlens: sales and delivery analytics over a retail order-item star schema, on Spark.

The package is organised as:

* ``orderlens.sources``   - declared schemas and the :class:`~orderlens.sources.star.Star` loader.
* ``orderlens.functions`` - column expressions (exact cent division, money text, late-status tests).
* ``orderlens.operators`` - reusable DataFrame operators (top-k, ranking, running/rolling windows,
  period change, top member per group, latest-version selection, views and snapshots).
* ``orderlens.plans``     - the ready-made analyses, one module per family, each with DuckDB SQL
  that states the same result for testing.
* ``orderlens.streaming`` - the incremental jobs: order-item upsert and streaming marts.
* ``orderlens.jobs``      - one ``(spark, folder) -> DataFrame`` function per analysis.
"""

__version__ = "0.1.0"
