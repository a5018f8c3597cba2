"""Reports and jobs over the landing tables, one module per feed.

Each module has DataFrame-level functions (lines in, report out) and job
functions taking ``(spark, root)`` that read the landing tables under
``root`` and return the report as a lazy DataFrame.
"""
