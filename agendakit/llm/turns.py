"""Conversations stored one row per turn, brought together for work that needs them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gathered(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``: structs of turn, role and text, sorted by turn.

    Rows without a turn number come first; rows of the same turn stand in the order of role
    and text.  A conversation is one training example, so its size bounds the row.
    """
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(rows.alias("turns"))
