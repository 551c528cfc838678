"""Named end-to-end jobs.

Every job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame.  Jobs that also write
(ledger appends, snapshots, exports) write into a warehouse dedicated to
``data_dir`` (see ``ledgerlens.sources.warehouse``) unless one is passed.
"""
