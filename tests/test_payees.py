"""Payees in narrations and their spellings against brute force, on made-up names."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import payees


def beside(text: str, at: int) -> bool:
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LM" or 0 <= at < len(text) and text[at].isdecimal()


def longest(text: str | None, names: list[str]) -> str | None:
    places = [
        (len(name), -at, name) for name in names for at in range(len(text or ""))
        if text.lower().startswith(name, at) and not beside(text, at - 1) and not beside(text, at + len(name))
    ]
    return max(places, default=(0, 0, None))[2]


def test_longest_known_payee_standing_alone(spark):
    pick = random.Random(5)
    parts = ["city", "motors", "é", "42", "-", "(a)", "a", r"\E", "$", "中文", " ", "/"]
    names = sorted({"".join(pick.choices(parts, k=pick.randrange(1, 4))).strip().lower() for _ in range(80)} - {""})
    texts = [None, "", "POS CITY MOTORS 2690", *("".join(pick.choices(parts, k=9)).upper() for _ in range(150))] * 2
    rows = spark.createDataFrame(
        [(1, k, "asha", ("Unknown", "Debit Card", "Shop")[k % 3], text, "extra") for k, text in enumerate(texts)],
        "upload_id int, row_no int, username string, account_name string, description string, payee string").drop("payee")
    ledger = spark.createDataFrame([(f" {n.upper()} ",) for n in names] + [("unknown",), (None,), (" ",)], "account_name string")
    found = {r.row_no: r.payee for r in payees.card_payees(rows, payees.known_payees(ledger)).collect()}
    assert found == {k: longest(text, names) for k, text in enumerate(texts) if k % 3 < 2}
    assert payees.card_payees(rows, payees.known_payees(ledger.limit(0))).where("payee is not null").count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(pick: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = pick.randrange(len(name))
        name = pick.choice([name[:at] + name[at + 1:], name[:at] + pick.choice("abé") + name[at:], name[:at] + "z" + name[at + 1:]])
    return name


@pytest.mark.parametrize("sizes", [range(6, 15), range(37, 46)])
def test_misspellings_lead_to_the_common_name(spark, sizes):
    pick = random.Random(9)
    lines = {}
    for size in sizes:
        for _ in range(3):
            name = "".join(pick.choices("abcdeé中", k=size))
            lines[name] = 1000
            for times in (1, 2, 2, 3):
                slip = edited(pick, name, times)
                lines.setdefault(slip, 40)
                lines.setdefault(edited(pick, slip, pick.randrange(1, 3)), pick.randrange(1, 6))
    want = {}
    for name, n in sorted(lines.items(), key=lambda item: -item[1]):
        near = []
        for other, m in lines.items():
            apart, shorter = distance(name, other), min(len(name), len(other))
            if m >= 10 * n and shorter >= 8 and apart <= (2 if shorter >= 12 else 1):
                near.append((-m, apart, other.encode(), other))
        want[name] = want[min(near)[3]] if near else name
    names = spark.createDataFrame(list(lines.items()), "name string, lines long")
    assert {r.name: r.payee for r in payees.payee_spellings(names).collect()} == want
    assert any(k != v for k, v in want.items())


def test_names_are_normalised_and_counted(spark):
    rows = spark.createDataFrame([(" City\t  Motors ",), ("city motors",), ("",), (None,), ("  ",)], "account_name string")
    assert [tuple(r) for r in payees.payee_names(rows, rows.where(F.col("account_name") == "city motors")).collect()] == [("city motors", 3)]
