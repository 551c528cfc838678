"""Jobs that find out who was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import counterparty
from ledgerlens.operators import payees
from ledgerlens.operators import statements as S
from ledgerlens.plans import common


def _imported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of uploaded statements with account name and description."""
    accepted = S.classify_rows(common.cells(spark, data_dir)).where(F.col("status") == "accepted")
    return accepted.select("upload_id", "row_no", "username", counterparty("c2").alias("account_name"), F.col("c2").alias("description"))


def card_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payee behind bank rows booked only as card payments or unknown, from all payees of the ledger."""
    return payees.card_payees(_imported_rows(spark, data_dir), payees.known_payees(common.ledger(spark, data_dir)))


def payee_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account name of ledger and bank rows with the payee whose misspelling it is."""
    return payees.payee_spellings(payees.payee_names(common.ledger(spark, data_dir), _imported_rows(spark, data_dir)))
