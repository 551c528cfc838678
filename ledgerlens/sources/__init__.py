"""Readers for the raw capture tables, file decoders and table sinks."""

from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.ledger import LEDGER_COLUMNS, typed_ledger
from ledgerlens.sources.warehouse import Warehouse

__all__ = [
    "read_table",
    "table_path",
    "LEDGER_COLUMNS",
    "typed_ledger",
    "Warehouse",
]
