"""Distinct customers over any range of a campaign's runs, from a stored summary of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 15   # an error of about 0.6 %; up to some 3,000 customers are counted almost exactly


def reach_summaries(messages: DataFrame) -> DataFrame:
    """One sketch of the customers reached by each run, which can be merged with others."""
    return messages.groupBy("campaign_run_id").agg(F.hll_sketch_agg("customer_msisdn", SKETCH_BITS).alias("reached"))


def reach_over_ranges(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Estimated customers from each run of a campaign through each later one.

    For every first run, the sketches of the runs after it are merged one by one.
    """
    dated = runs.select("campaign_id", "campaign_run_id", F.struct("run_date", "campaign_run_id").alias("at"))
    later = dated.join(summaries, "campaign_run_id", "left").select(
        "campaign_id", F.col("campaign_run_id").alias("last_run_id"), F.col("at").alias("last_at"), "reached")
    first = dated.select("campaign_id", F.col("campaign_run_id").alias("first_run_id"), "at")
    up_to = Window.partitionBy("first_run_id").orderBy("last_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = first.join(later, "campaign_id").filter("at <= last_at").withColumn("merged", F.hll_union_agg("reached").over(up_to))
    return ranges.select("campaign_id", "first_run_id", "last_run_id",
                         F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("long").alias("customers"))
