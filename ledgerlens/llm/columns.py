"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, like: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {name.lower() for name in df.columns}
    while like.lower() in taken:
        like += "_"
    return like


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    Inside a lambda an ordinary expression is computed anew for each element.
    """
    return F.transform(F.array(value), body)[0]
