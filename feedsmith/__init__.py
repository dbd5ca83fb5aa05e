"""feedsmith: Spark-native standardization of nested accommodation feeds.

The package turns a nested listing feed and a nested review feed into a fixed
ten-column table, audits each run, publishes the result to several sinks, and
fetches, lands and profiles JSON answers of catalogue REST endpoints.

Every step is a lazy DataFrame transformation; only sinks start jobs.

Layout:

* ``feedsmith.schemas``    declared feed schemas and the output contract
* ``feedsmith.functions``  Column expressions (naming, slugs, defaults, JSON)
* ``feedsmith.operators``  DataFrame transforms (keys, reviews, joins, payloads)
* ``feedsmith.sources``    table, JSON file, raw-line and REST readers
* ``feedsmith.sinks``      JSON Lines, partitioned table, JDBC and landing writers
* ``feedsmith.plans``      end-to-end jobs and the named query catalog
* ``feedsmith.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
