"""riverbed: batch and stream analytics jobs on Spark SQL and Structured Streaming.

The package is organised by role:

* ``sources`` - readers for tables, topic dumps, text files, catalog and JDBC tables.
* ``sinks`` - writers for text, delimited files, catalog/JDBC tables and topics.
* ``functions`` - column-level helpers (tokenizing, JSON fields, strict number and time parsing).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, top-N, cells, key-value lookups,
  range sums, ordered running aggregates, event-time audits).
* ``streaming`` - Structured Streaming jobs (running counts, resumable archives, timers).
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)`` over the input tables.
"""

__version__ = "0.1.0"
