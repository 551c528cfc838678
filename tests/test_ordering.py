"""Numbering a table in order."""

from __future__ import annotations

from ledgerlens.operators.ordering import index_in_order


def test_rows_are_numbered_in_order_and_moved_once(spark):
    rows = spark.createDataFrame([(7 * k % 1000,) for k in range(1000)], "n long").repartition(5)
    numbered = index_in_order(rows, ["n"])
    # The rows lie in order already; only the counts of the ranges are brought together.
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = numbered.collect()
    assert len(found) == 1000 and all(r.n == r["index"] for r in found)
