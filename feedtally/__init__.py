"""Spark jobs for dirty tab-separated event feeds, count tables, free text and donation exports.

The package is organised the way the work flows:

- ``functions``: column expressions shared by every job (field splitting, trimming,
  integer parsing, day dashing, tokenizing, rendering).
- ``sources``: readers for line tables, landed text deliveries and key/value archives.
- ``operators``: ``DataFrame -> DataFrame`` transformations (parsing, reject
  reasons, counts, summaries).
- ``sinks``: writers for text, Parquet layouts, archives and versioned count tables.
- ``plans``: path-to-path batch jobs and table-level reports.
- ``streaming``: Structured Streaming jobs over landing folders.
"""
