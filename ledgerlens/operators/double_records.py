"""Payments that were typed in and also came with a bank statement."""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that executors need pyarrow only

PAYMENT = ("username", "amount", "direction")
BATCH_PAIRS = 10_000
PAIR_TYPES = {
    "entry_id": pa.int64(), "upload_id": pa.int64(), "row_no": pa.int64(), "username": pa.string(),
    "amount": pa.decimal128(18, 2), "direction": pa.string(), "typed_day": pa.int32(), "bank_day": pa.int32(),
}


def pair_payments(entries: DataFrame, bank_rows: DataFrame, max_days: int = 3) -> DataFrame:
    """Pair typed-in ``entries`` with the ``bank_rows`` of the same payment.

    Both have ``username``, ``amount``, ``direction`` and ``date``; dates may lie
    ``max_days`` apart.  Pairs are taken by days apart, then ``entry_id``,
    ``upload_id`` and ``row_no``; each entry and each bank row is in one pair at
    most.

    On the same day any entry can pair with any bank row, so the first goes with
    the first, the second with the second and so on, which a window does at any
    size.  Only what is left over and has something to pair with nearby is
    matched in order, per run of days that possible pairs hold together.  Most
    runs are of a few rows, so a task goes through its runs one after another.
    """
    typed = entries.select(*PAYMENT, "date", "entry_id", F.lit(None).cast("struct<upload_id:bigint,row_no:bigint>").alias("bank"))
    booked = bank_rows.select(*PAYMENT, "date", F.lit(None).cast("long").alias("entry_id"), F.struct("upload_id", "row_no").alias("bank"))
    day = Window.partitionBy(*PAYMENT, "date", F.col("bank").isNull()).orderBy("entry_id", "bank")
    met = typed.union(booked).repartition(*PAYMENT, "date").withColumn("place", F.row_number().over(day)).groupBy(
        *PAYMENT, "date", "place").agg(F.max("entry_id").alias("entry_id"), F.max("bank").alias("bank"))
    whole = F.col("entry_id").isNotNull() & F.col("bank").isNotNull()
    by_day = Window.partitionBy(*PAYMENT).orderBy("day")
    before, after = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(0, Window.unboundedFollowing)
    typed_day, bank_day = (F.when(F.col(name).isNotNull(), F.col("day")) for name in ("entry_id", "bank"))
    # A run goes on where an entry and a bank row on either side of a day's beginning could be a pair.
    held = F.least(F.min(bank_day).over(after) - F.max(typed_day).over(before),
                   F.min(typed_day).over(after) - F.max(bank_day).over(before)) <= max_days
    run = Window.partitionBy(*PAYMENT, "run")
    left = (
        met.where(~whole).withColumn("day", F.unix_date("date")).withColumn("held", F.coalesce(held, F.lit(False)))
        .withColumn("run", F.max(F.when(~F.col("held"), F.col("day"))).over(by_day))
        .withColumn("both", (F.count("entry_id").over(run) > 0) & (F.count("bank").over(run) > 0)).where("both")
        .select(*PAYMENT, "run", "day", "entry_id", "bank.upload_id", "bank.row_no")
        .repartition(*PAYMENT, "run").sortWithinPartitions(*PAYMENT, "run")
    )
    found = left.mapInArrow(_match_runs(max_days), left.select(
        "entry_id", "upload_id", "row_no", *PAYMENT, F.col("day").alias("typed_day"), F.col("day").alias("bank_day")).schema)
    typed_on, booked_on = (F.date_from_unix_date(name) for name in ("typed_day", "bank_day"))
    nearby = found.select(
        "entry_id", "upload_id", "row_no", *PAYMENT, typed_on.alias("date"), booked_on.alias("bank_date"),
        F.abs(F.col("typed_day") - F.col("bank_day")).alias("days_apart"))
    same_day = met.where(whole).select(
        "entry_id", "bank.upload_id", "bank.row_no", *PAYMENT, "date", F.col("date").alias("bank_date"), F.lit(0).alias("days_apart"))
    return same_day.union(nearby)


def _match_runs(max_days: int):
    """Match the rows of a task, which come run by run."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        pairs = []
        for run, members in groupby(rows, key=lambda row: row[:4]):
            pairs += [(*pair[:3], *run[:3], *pair[3:]) for pair in match_nearby([row[4:] for row in members], max_days)]
            if len(pairs) >= BATCH_PAIRS:
                yield _pack(pairs)
                pairs = []
        if pairs:
            yield _pack(pairs)

    return match


def _pack(pairs: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*pairs), PAIR_TYPES.values())], list(PAIR_TYPES))


def match_nearby(rows: list[tuple], max_days: int) -> list[tuple]:
    """Pairs one day apart, then two and so on, as (entry_id, upload_id, row_no, day of the entry, day of the bank row).

    ``rows`` are (day, entry_id, upload_id, row_no), with an ``entry_id`` or an
    ``upload_id``.  Of the bank rows of a day always the first is taken, so each
    day is a queue.
    """
    waiting = sorted((entry, day) for day, entry, _, _ in rows if entry is not None)
    queues = defaultdict(deque)
    for upload, row, day in sorted((upload, row, day) for day, entry, upload, row in rows if entry is None):
        queues[day].append((upload, row, day))
    pairs = []
    for apart in range(1, max_days + 1):
        unpaired = []
        for entry, day in waiting:
            near = [queues[d] for d in (day - apart, day + apart) if queues.get(d)]
            if near:
                upload, row, booked = min(near, key=lambda queue: queue[0]).popleft()
                pairs.append((entry, upload, row, day, booked))
            else:
                unpaired.append((entry, day))
        waiting = unpaired
    return pairs
