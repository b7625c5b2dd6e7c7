"""starhouse: a Spark-native sales warehouse.

Raw CRM and ERP extracts are cleaned into a silver layer, assembled into a star
schema (two dimensions and one fact) in a gold layer, checked by data-quality
queries and summarised by reports.  Every step is a DataFrame function, so the
same code runs on a laptop and on a cluster; nothing is collected to the driver
except bounded metadata such as split points and counts.

Packages:

* ``functions`` -- column expressions (match keys, code mappings, date decoding,
  measure repair).
* ``operators`` -- table operators over any DataFrame (latest record per key,
  validity intervals, dense keys, skew-aware joins, duplicate detection,
  connected components, exact medians, basket pairs).
* ``sources`` -- raw table readers, landed CSV line parsing, CSV files, and the
  versioned warehouse store.
* ``plans`` -- the warehouse itself: silver, gold, checks, reports, analytics,
  incremental merges and the load jobs.
* ``streaming`` -- Structured Streaming versions of ingest and running totals.
"""

DEFAULT_AS_OF = "2026-01-01 00:00:00"
"""Snapshot instant of the delivered extracts, used as "now" by the cleaning
rules (future birthdates, load stamps).  Pass your own extract cut-off as
``as_of`` to any job."""
