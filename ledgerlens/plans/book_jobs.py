"""The account book: pages of transactions that can be looked up alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import reports as R
from ledgerlens.operators.account_book import number_pages
from ledgerlens.sources.ledger import typed_ledger
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.warehouse import Warehouse

BY_USER = "account_book_by_user"
BY_ACCOUNT = "account_book_by_account"
BOOK_COLUMNS = (
    "line_id", "username", "position", "page", "account_page", "date", "account_name", "description", "amount_inr",
    "direction", "entry_category", "payment_method", "tags",
)


def _keep_in_order(wh: Warehouse, book: DataFrame, table: str, *order: str) -> DataFrame:
    """Write ``book`` sorted over all files, so that Parquet's value ranges lead to the few that hold a page."""
    return wh.keep(book.repartitionByRange(*order).sortWithinPartitions(*order), table)


def account_book(
    spark: SparkSession, data_dir: str, page_size: int = 50, warehouse: Warehouse | None = None
) -> DataFrame:
    """Number every user's dated transactions in pages and write the book.

    It is written twice, in the order of users' pages and of accounts' pages;
    ``read_page`` finds a page in either.
    """
    wh = warehouse or Warehouse.for_inputs(spark, data_dir)
    ledger = R.backfill_account_tags(
        typed_ledger(spark, data_dir, "line_no"), read_table(spark, data_dir, "tag_assignments"))
    book = number_pages(ledger, page_size).select(
        *BOOK_COLUMNS[:8], F.col("amount").alias("amount_inr"), *BOOK_COLUMNS[9:12],
        F.coalesce("tags", F.lit("")).alias("tags"), "account_position")
    by_user = _keep_in_order(wh, book, BY_USER, "username", "position")
    _keep_in_order(wh, by_user.where(F.col("account_name").isNotNull()), BY_ACCOUNT, "username", "account_name", "account_position")
    return by_user.select(*BOOK_COLUMNS)


def read_page(wh: Warehouse, username: str, page: int, account_name: str | None = None) -> DataFrame:
    """One page of a user's book, or of one account of theirs, in order."""
    if account_name is None:
        table, number, place = BY_USER, "page", "position"
    else:
        table, number, place = BY_ACCOUNT, "account_page", "account_position"
    path = wh.latest_snapshot(table)
    if path is None:
        raise ValueError("the account book has not been written yet")
    rows = R.for_user(wh.spark.read.parquet(path), username).where(F.col(number) == page)
    if account_name is not None:
        rows = R.for_account(rows, account_name)
    return rows.orderBy(place).select(*BOOK_COLUMNS)
