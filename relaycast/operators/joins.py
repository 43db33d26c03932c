"""Joins with tables that are small as a rule, such as one row per group of a large table.

A shuffle join would bring all rows of a group to one task. The small side is therefore
sent to every task, after its rows were counted; beyond the limit, Spark joins as usual
and splits what is skewed at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.session import checkpoint_root

MOST_ROWS = 20_000


def join_small(rows: DataFrame, table: DataFrame, on, how: str = "inner", most: int = MOST_ROWS) -> DataFrame:
    """``rows`` joined with ``table``, which is broadcast if it has ``most`` rows at most.

    ``table`` is computed once and checkpointed, so that counting it costs no second run.
    """
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return rows.join(F.broadcast(table) if table.count() <= most else table, on, how)
