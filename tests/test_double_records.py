"""Typed-in payments against bank rows, compared with going through all pairs (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa

from ledgerlens.operators.double_records import _match_runs, pair_payments

def in_order(entries: list[tuple], booked: list[tuple]) -> set[tuple]:
    """Take every pair whose entry and bank row are both still free."""
    pairs = sorted(
        (abs((e[4] - b[5]).days), e[0], b[0], b[1]) for e in entries for b in booked
        if e[1:4] == b[2:5] and abs((e[4] - b[5]).days) <= 3)
    taken, used = set(), set()
    for apart, entry, upload, row in pairs:
        if entry not in used and (upload, row) not in used:
            used |= {entry, (upload, row)}
            taken.add((entry, upload, row, apart))
    return taken


def test_pairs_are_those_of_going_through_all_in_order(spark):
    pick = random.Random(3)
    payment = lambda: (pick.choice(["asha", "ravi"]), pick.choice([5, 7]), pick.choice(["Income", "Expense"]),
                       dt.date(2024, 12, 20) + dt.timedelta(days=pick.randrange(60)))
    entries = [(k, *payment()) for k in pick.sample(range(1000), 250)]
    booked = [(k % 7, k, *payment()) for k in range(250)]
    typed = spark.createDataFrame(entries, "entry_id long, username string, amount int, direction string, date date")
    bank = spark.createDataFrame(booked, "upload_id long, row_no long, username string, amount int, direction string, date date")
    as_decimal = lambda rows: rows.withColumn("amount", rows["amount"].cast("decimal(18,2)"))
    found = pair_payments(as_decimal(typed), as_decimal(bank)).collect()
    want = in_order(entries, booked)
    assert len(found) == len(want) > 150 and {r[3] for r in want} == {0, 1, 2, 3}
    assert {(r.entry_id, r.upload_id, r.row_no, r.days_apart) for r in found} == want
    dates = {e[0]: e[4] for e in entries}, {b[:2]: b[5] for b in booked}
    assert all((r.date, r.bank_date) == (dates[0][r.entry_id], dates[1][r.upload_id, r.row_no]) for r in found)
    assert pair_payments(as_decimal(typed).limit(0), as_decimal(bank)).count() == 0


def test_one_task_matches_many_runs_also_across_its_batches():
    columns = ["username", "amount", "direction", "run", "day", "entry_id", "upload_id", "row_no"]
    rows = [row for run in range(100) for row in (
        ("asha", Decimal(run), "Expense", 10 * run, 10 * run, run, None, None),
        ("asha", Decimal(run), "Expense", 10 * run, 10 * run + 2, None, 7, run))]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in part]) for part in (rows[:33], rows[33:])]
    found = [pair for batch in _match_runs(3)(iter(batches)) for pair in batch.to_pylist()]
    assert [(p["entry_id"], p["upload_id"], p["row_no"], p["amount"], p["typed_day"], p["bank_day"]) for p in found] == [
        (run, 7, run, run, 10 * run, 10 * run + 2) for run in range(100)]
