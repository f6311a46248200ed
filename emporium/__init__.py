"""emporium: a Spark warehouse for e-commerce marketplace feeds.

Raw marketplace files land in a bronze layer unchanged, are checked and cleaned
into typed silver tables whose keys and value rules are validated, and are
published as a gold star schema (customer and product dimensions, order and
order-line facts).  Every step is a DataFrame or Spark SQL job, so the same
code runs on a laptop session and on a cluster.

Layout:

* ``functions`` - column expressions (strict time parsing, title case, money).
* ``sources``   - raw table readers, the CSV scan, catalog layers and sinks.
* ``operators`` - general DataFrame operators: profiling, checks, constraints,
  surrogate keys, sketches, top-k and keyed merges.
* ``plans``     - the warehouse itself: cleaning, gold marts, analytics,
  validation and the bronze/silver/gold refresh.
* ``streaming`` - Structured Streaming ingestion of the raw feeds.
* ``jobs``      - runnable entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
