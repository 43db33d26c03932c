"""Connected components of a graph given as a table of links.

Links are rewired in rounds until every node points at the smallest node of its
component. A round has two steps: each node hands its larger neighbours to its smallest
one, then its smaller neighbours. Both need the smallest neighbour of a node only, which
is a grouped minimum, so a node with very many links is never gathered in one place.
Rounds grow with the logarithm of the longest path. Each round's links are checkpointed,
which keeps the plan short and lets the work go on when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.session import checkpoint_root


def _rewire(links: DataFrame) -> DataFrame:
    """One round over links ``high`` > ``low``."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("peer")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("peer")))
    least = both.groupBy("node").agg(F.min("peer").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    lifted = both.join(least, "node").filter("peer > node").select(
        F.col("peer").alias("high"), F.col("least").alias("low")).distinct()
    lowest = lifted.groupBy("high").agg(F.min("low").alias("least"))
    rest = lifted.join(lowest, "high").filter("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct()


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for all nodes but the roots.

    ``links`` holds pairs of long node numbers in either order; repeats and links of a node
    to itself do no harm, links with a null are ignored. No links give an empty result.
    """
    checkpoint_root(links.sparkSession)
    current = (
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct().checkpoint()
    )

    def state(df):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()

    before, after = None, state(current)
    while after != before and after[0]:
        current = _rewire(current).checkpoint()
        before, after = after, state(current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
