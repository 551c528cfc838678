"""The registered user list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_blank


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Existing users plus accepted sign-ups, one row per name.

    A request is accepted when its name (as typed) is not blank and not
    already taken, case-sensitively; of several requests for one new name
    only the earliest is accepted, so the accepted names are exactly the
    distinct new, non-blank names.
    """
    existing = users.select("username").distinct()
    requested = signups.where(~is_blank("username")).select("username").distinct()
    accepted = requested.join(existing, "username", "left_anti")
    return existing.select("username", F.lit(False).alias("is_new")).unionByName(
        accepted.select("username", F.lit(True).alias("is_new"))
    )
