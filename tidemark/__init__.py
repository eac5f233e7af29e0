"""tidemark: windowed analytics over logs of small JSON messages, on PySpark.

The library reads a topic log (a Kafka topic or a Parquet folder with the same
envelope columns), validates and parses each payload, and summarises the
records in time windows: how many messages arrived, which came first and how
late it was. Every step is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code serves batch jobs and Structured
Streaming queries and is planned by Catalyst.

Sub-packages:

* ``functions`` - column expressions: payload checks, parsing, canonical JSON,
  the lead-byte score, report text, uid shapes, time buckets.
* ``operators`` - DataFrame transforms: deduplication, window reports, audits,
  commit positions, report statistics.
* ``sources`` / ``sinks`` - reading and writing logs, commit logs and tables.
* ``plans`` - whole batch jobs over a folder of tables.
* ``streaming`` - the streaming jobs.
"""

__version__ = "0.1.0"
