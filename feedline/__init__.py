"""feedline: Spark jobs for landed text feeds.

Landing tables hold one row per delivered line (path, offset, line,
arrived_at). The package turns those lines into delimited records or
tokens with Spark SQL built-ins and runs reports, data-quality checks,
snapshots and streaming updates over them.

Layout:

* ``functions`` - column expressions (field splitting, tokenizing,
  strict integer parsing, tag sets).
* ``operators`` - DataFrame -> DataFrame building blocks (filters,
  aggregates, delivery de-duplication, sketches, graph labelling).
* ``sources`` - readers and writers (landing tables, text folders,
  key/value text reports, tables that grow by batches).
* ``plans`` - the reports and jobs, one module per feed.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
