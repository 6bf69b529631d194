"""starmart: a Spark-native sales warehouse.

Turns a raw order-line export into a tested star schema: staging and
cleaned sales lines, five dimensions and a fact table, data-quality checks,
upserts of later re-exports (batch and streaming) and the analytical
reports built on top of them.  Everything is composed from built-in Spark
DataFrame operations, so the work is planned by Catalyst and scales with the
cluster.

Layout:

* ``functions``  -- ``Column`` builders (cleansing, dates, hash keys, rules)
* ``operators``  -- generic ``DataFrame`` operators (projection, dedup,
  joins, checks, sketches, versioning)
* ``sources``    -- table readers, explicit schemas, the table store
* ``plans``      -- the sales warehouse built from the operators
* ``streaming``  -- Structured Streaming jobs over the re-export feed
* ``jobs``       -- one ``(spark, data_dir)`` entry point per job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
