"""changeflow: change data capture and keyed-table analytics on Spark.

The library turns database change envelopes into flat messages, topic
records and key-value cache entries, keeps primary-key tables current on
Parquet (upserts, deletes, changelogs, added columns, compaction), and
computes running counts and order summaries, in batch and with Structured
Streaming.  Every operator is a DataFrame transformation built from column
expressions, so Catalyst plans and distributes the work.

Subpackages:

- ``functions``: column expressions (log positions, row images, wire text,
  JSON messages, time conversions).
- ``operators``: DataFrame operators (latest row per key, keyed tables,
  changelogs, load rules, summaries, sketches).
- ``sources``: readers and writers (tables, topic folders, generators,
  the key-value hash).
- ``streaming``: Structured Streaming jobs with replay-safe sinks.
- ``plans``: ready-made jobs over the shop tables, each ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
