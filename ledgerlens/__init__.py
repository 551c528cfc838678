"""ledgerlens: a Spark-native engine for multi-user personal-finance ledgers.

The library turns raw captures of a personal-finance application -- ledger
CSV lines, decoded bank-statement cells, typed-in form entries, budget files
and a shared keyword-to-category dictionary -- into typed tables and reports
for every user and period in one Spark job.

Layout:

* ``functions``  -- Column expressions (parsing, normalising, formatting).
* ``sources``    -- readers for the raw tables, CSV/workbook decoders, sinks.
* ``operators``  -- DataFrame-to-DataFrame building blocks (tagging,
  statements, entries, budgets, reports, users, classification).
* ``plans``      -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
