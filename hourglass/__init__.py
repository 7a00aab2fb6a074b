"""hourglass: ingestion and audit jobs for partitioned event logs on Spark.

The library reads a partitioned message log (Kafka, or a file-backed copy with
Kafka's columns), decodes bare Avro payloads, routes records by their payload's
event type, writes Snappy Avro output per route and hour, and keeps a ledger of
fetched and processed offsets so a job can resume after a failure.  Around that
job sit audit queries over the log, the offset store's write history, the
output tree and the partition leader history.

Layout:

- ``sources``: table readers, consumer settings, log scans and listings.
- ``functions``: column-level helpers (Avro payload decoding, offset-store
  paths and documents, output-tree paths).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``sinks``: Avro output and the offset ledger.
- ``streaming``: the ingestion stream and the other streaming jobs.
- ``plans``: ready-made queries wiring tables to operators.
"""

__version__ = "0.1.0"
