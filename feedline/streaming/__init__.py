"""Structured Streaming versions of the feed jobs.

Sources are folders where landing files (Parquet, landing schema) appear;
the file source hands them out oldest first. Every job keeps its progress in
a checkpoint folder, so a stopped job restarts where it left off:

* aggregates keep running totals in Spark's state store, and each micro-batch writes
  the keys it changed as one batch of a table, read back as the latest value of a key;
* append-only outputs use Spark's file sink, whose own log gives
  exactly-once files.
"""
