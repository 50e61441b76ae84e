"""kiln: a layered sales warehouse built as Spark DataFrame jobs.

Raw CRM and ERP extracts are loaded into typed raw tables (bronze), cleansed
and aligned across the two source systems (silver), published as a star
schema with surrogate keys (gold), checked with data-quality operators and
summarised in reporting tables. A Structured Streaming job appends the
order lines of daily landed files to the cleansed sales table.

Subpackages:

* ``functions`` - column expressions: code decoding, key alignment, date
  parsing and measure repair.
* ``operators`` - DataFrame operators that know no table names: latest-row
  selection, validity ranges, dense surrogate keys, skew-safe lookup joins,
  null-aware anti joins, quality checks and column profiles.
* ``sources`` - declared schemas, raw-table and CSV readers, the landed-line
  parser and staged table replacement.
* ``plans`` - the warehouse itself: silver and gold pipelines, reports,
  quality suites and the batch loads.
* ``streaming`` - the incremental order-line load and its event-time totals.
"""

AS_OF_DEFAULT = "2026-01-01 00:00:00"
