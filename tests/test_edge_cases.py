"""Edge cases on small rows built here; values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgerlens.operators import budgets as B
from ledgerlens.operators import reports as R
from ledgerlens.operators.entries import validate_entries
from ledgerlens.operators.tagging import categorize, keyword_tags, new_rules_from_assignments, resolve_tag_rules
from ledgerlens.operators.users import register_users
from ledgerlens.sources.ledger import type_ledger_lines

RULES = [
    (1, "salary", "Income"), (2, "gift", "Income"), (3, "refund", "Income"), (4, "fuel", "Bills"),
    (5, "food", "Food"), (6, "Bakery", "Food"), (7, "rent", "Housing"), (8, "car", "Transport"),
    (9, "car loan", "Loans"), (10, "mall", "Shopping"), (11, "kiosk", "shopping"), (12, "gift", "Gift"),
    (13, "FUEL", "Transport"), (14, "", "Other"), (15, "misc", None),
]
LINE_COLS = ("line_id", "username", "date", "account_name", "description", "amount", "direction",
             "entry_category", "payment_method", "tags")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "rule_seq long, tag string, category string")


def ledger(spark, rows):
    full = [tuple(r) + (None,) * (len(LINE_COLS) - len(r)) for r in rows]
    raw = spark.createDataFrame(full, ", ".join(f"{c} {'long' if c == 'line_id' else 'string'}" for c in LINE_COLS))
    return type_ledger_lines(raw)


def test_dictionary_last_rule_wins_and_keys_keep_spaces(spark, rules):
    got = {r.tag_key: (r.category, r.first_seq) for r in resolve_tag_rules(rules).collect()}
    assert got["gift"] == ("Gift", 2) and got["fuel"] == ("Transport", 4)
    assert got["bakery"] == ("Food", 6) and got["misc"] == ("Uncategorized", 15) and "" not in got


def test_pieces_count_full_amount_and_trailing_comma(spark, rules):
    rows = [(1, "u", "2025-01-05", "a", "d", "100", "Expense", "x", "UPI", "food, bakery"),
            (2, "u", "2025-01-05", "a", "d", "100", "Expense", "x", "UPI", "food,"),
            (3, "u", "2025-01-05", "a", "d", "100", "Income", "x", "UPI", None),
            (4, "u", "2025-01-05", "a", "d", "abc", "Expense", "x", "UPI", "\tFOOD ")]
    tagged = categorize(ledger(spark, rows), resolve_tag_rules(rules), "username", "amount", "date")
    got = sorted((r.line_id, r.piece_no, r.tag, r.category) for r in tagged.collect())
    assert got == [(1, 0, "food", "Food"), (1, 1, "bakery", "Food"), (2, 0, "food", "Food"),
                   (2, 1, "", "Uncategorized"), (3, 0, None, "Uncategorized"), (4, 0, "food", "Food")]
    portfolio = R.portfolio_overview(tagged).collect()[0]
    assert portfolio.spend == Decimal("500.00") and portfolio.income == 0


def test_typed_ledger_parsing(spark):
    rows = [(1, "u", "2025-01-05 00:00:00", "", "d", " 1450.57 "),
            (2, "u", "05/01/2025", "a", "d", "1,200"),
            (3, "u", "2025-02-31", "a", "d", "-250"),
            (4, "u", "", "a", "d", "NA")]
    got = {r.line_id: (r.date, r.amount, r.account_name) for r in ledger(spark, rows).collect()}
    assert got[1] == (dt.date(2025, 1, 5), Decimal("1450.57"), None)
    assert got[2] == (None, None, "a") and got[3] == (None, Decimal("-250.00"), "a")
    assert got[4][:2] == (None, None)


def test_budget_truncation_and_status(spark, rules):
    rows = [(1, "u", "2025-03-02", "a", "d", "100.90", "Expense", "x", "UPI", "food"),
            (2, "u", "2025-03-02", "a", "d", "5", "Expense", "x", "UPI", "rent")]
    tagged = categorize(ledger(spark, rows), resolve_tag_rules(rules), "username", "year", "month", "date", "amount")
    budgets = spark.createDataFrame([("u", 2025, 3, "Food", Decimal("100.10"))],
                                    "username string, year int, month int, category string, budget decimal(18,2)")
    got = {r.category: r for r in B.budget_overview(tagged, budgets).collect()}
    assert (got["Food"].remaining, got["Food"].status) == (0, "Within Budget")
    assert (got["Housing"].budget_label, got["Housing"].remaining, got["Housing"].status) == (
        "Budget is not set", -5, "Exceeding Budget")


def test_manual_entry_validation(spark, rules):
    # Made-up form submissions; entry 1 is sent twice as a retry.
    rows = [(1, "u", "2025-01-01", "acct", "d", "0", "Expense", "Cash", "FOOD"),
            (1, "u", "2025-01-01", "acct", "d", "0", "Expense", "Cash", "FOOD"),
            (2, "u", "2025-01-01", "acct", "d", "12.5", "Expense", "Cash", None),
            (3, "u", "2025-01-01", " ", "d", "-12", "Expense", "Cash", "food, rent"),
            (4, "u", "2025-01-01", "", "d", "5", "Expense", "Cash", None),
            (5, "u", "", "acct", "d", "5", "Expense", "cash", None),
            (6, "u", "2025-01-01", "acct", "d", "5", "Expense", "Cheque", "food")]
    entries = spark.createDataFrame(
        [(r[0], r[1], dt.datetime(2025, 1, 2)) + r[2:] for r in rows],
        "entry_id long, username string, submitted_at timestamp, date string, account_name string, "
        "description string, amount string, direction string, payment_method string, tags string")
    got = {r.entry_id: r for r in validate_entries(entries, resolve_tag_rules(rules)).collect()}
    assert len(got) == 6
    assert got[1].reject_reason == "amount" and got[1].entry_category == "Food"
    assert got[2].reject_reason == "amount" and got[2].amount is None
    assert got[3].status == "accepted" and got[3].entry_category == "Uncategorized"
    assert got[4].reject_reason == "account" and got[5].reject_reason == "date"
    assert got[6].reject_reason == "payment_method"


def test_register_users_and_new_rules(spark, rules):
    users = spark.createDataFrame([("abc",), ("abc",), ("x",)], "username string")
    signups = spark.createDataFrame([("ABC",), (" x ",), ("",), ("  ",), ("x",), ("new",), ("new",)], "username string")
    got = sorted((r.username, r.is_new) for r in register_users(users, signups).collect())
    assert got == [(" x ", True), ("ABC", True), ("abc", False), ("new", True), ("x", False)]
    assignments = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "Food, pets,"), (2, dt.datetime(2025, 1, 2), "PETS, toys")],
        "assignment_id long, submitted_at timestamp, new_tags string")
    new = sorted((r.rule_seq, r.tag, r.category) for r in new_rules_from_assignments(assignments, rules).collect())
    assert new == [(16, "pets", "Uncategorized"), (17, "toys", "Uncategorized")]


def test_backfill_only_untagged_lines(spark):
    rows = [(1, "u", "2025-01-05", "Landlord", "d", "10", "Expense", "x", "UPI", None),
            (2, "u", "2025-01-06", "Landlord", "d", "10", "Expense", "x", "UPI", "food"),
            (3, "u", "2025-02-06", "Landlord", "d", "10", "Expense", "x", "UPI", None)]
    assignments = spark.createDataFrame(
        [(1, "u", "Landlord", "rent", 2025, 1, dt.datetime(2025, 1, 1)),
         (2, "u", "Landlord", "home", 2025, None, dt.datetime(2025, 1, 2)),
         (3, "u", "Landlord", "   ", 2025, 2, dt.datetime(2025, 1, 3))],
        "assignment_id long, username string, account_name string, new_tags string, year int, month int, "
        "submitted_at timestamp")
    got = {r.line_id: (r.tags, r.backfilled) for r in R.backfill_account_tags(ledger(spark, rows), assignments).collect()}
    assert got == {1: ("home", True), 2: ("food", False), 3: ("home", True)}


def test_keyword_tags_skip_empty_keys(spark, rules):
    df = spark.createDataFrame([("Car loan EMI",), ("nothing here",)], "d string")
    got = [r.tags for r in keyword_tags(df, "d", resolve_tag_rules(rules)).collect()]
    assert got == ["car, car loan", None]


def test_keyword_tags_match_a_search_for_every_key(spark):
    pick = random.Random(3)
    keys = sorted({"".join(pick.choices("ab é中-", k=pick.randrange(1, 7))) for _ in range(400)} | {"x" * 40}, key=lambda _: pick.random())
    texts = [None, "", "a", "AB", "é", "x" * 41, *("".join(pick.choices("abAB é中-z", k=pick.randrange(60))) for _ in range(200))]
    resolved = spark.createDataFrame([(k, "c", n) for n, k in enumerate(keys)], "tag_key string, category string, first_seq long")
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, d string")
    for r in keyword_tags(rows, "d", resolved).collect():
        assert r.tags == (", ".join(k for k in keys if k in (r.d or "").lower()) or None)
    assert keyword_tags(rows, "d", resolved.limit(0)).where("tags is not null").count() == 0


def test_salted_top_accounts_match_brute_force(spark):
    # One made-up user-year with many accounts and tied spends.
    rows = [("hot", 2025, f"acct{i:03d}", Decimal(i % 17)) for i in range(300)]
    rows += [("cold", 2025, "only", Decimal("1.00"))]
    pieces = spark.createDataFrame(rows, "username string, year int, account_name string, amount decimal(18,2)")
    got = [(r.username, r.spend_rank, r.account_name) for r in
           R.top_accounts_by_spend(pieces).orderBy("username", "spend_rank").collect()]
    totals = {}
    for u, _, a, x in rows:
        totals[(u, a)] = totals.get((u, a), 0) + x
    want = []
    for u in ("cold", "hot"):
        ranked = sorted(((a, t) for (uu, a), t in totals.items() if uu == u), key=lambda p: (-p[1], p[0]))[:5]
        want += [(u, i + 1, a) for i, (a, _) in enumerate(ranked)]
    assert got == want


def test_user_and_account_scopes(spark):
    rows = [(1, "u", "2025-01-05", "Landlord ", "d", "10"), (2, "u", "2025-01-05", "Landlord", "d", "10"),
            (3, "v", "2025-01-05", "Landlord", "d", "10")]
    typed = ledger(spark, rows)
    assert [r.line_id for r in R.for_account(R.for_user(typed, "u"), "Landlord").collect()] == [2]
