"""tillroll: a Spark-native retail sales warehouse.

Turns flat daily sale-line extracts into a normalised warehouse (seven
lookup tables and four entity tables with stable keys), merges daily
batches idempotently under the warehouse's constraints, serves a star view
with exact-decimal measures, and profiles the raw extract.

Everything is expressed as DataFrame operations so that Catalyst plans it
and the work spreads over a cluster:

- ``tillroll.sources``: reading and conforming extracts, the stored
  warehouse, JSON staging and JDBC export.
- ``tillroll.functions``: column expressions (missing-value tokens, sale
  day parsing, measures).
- ``tillroll.operators``: keep-first deduplication, validation rules,
  the set-based merge, profiling and audit reports.
- ``tillroll.plans``: end-to-end jobs (daily load, full build, request
  replay, star view and its reports).
- ``tillroll.streaming``: Structured Streaming loads of delivered files.
"""

__version__ = "0.1.0"
