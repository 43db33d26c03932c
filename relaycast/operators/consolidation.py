"""One contact base from many files: the newest known value of every attribute for each number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaycast.operators import ingest as ig

ATTRIBUTES = ("territory", "commercial_region", "gender", "age", "arpu_segment")


def _typed(field: str) -> Column:
    value = F.col("raw")[field]
    return F.expr("try_cast(raw['age'] as int)") if field == "age" else F.when(value != "", value)


def contact_sources(contact_lines: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Staged rows of customer and partner files, without files that repeat an earlier one.

    ``partner`` is 1 for partner files; with the import id it tells which file is newer.
    """
    base = contact_lines.filter(F.col("import_kind") == ig.BASE)
    repeated = ig.duplicate_files(contact_lines).filter("duplicate_of is not null").select("import_id")
    own = ig.stage(base).join(repeated, "import_id", "left_anti").withColumn("partner", F.lit(0))
    return own.unionByName(ig.stage_profiled(partner_lines).withColumn("partner", F.lit(1)))


def consolidated_base(staged: DataFrame) -> DataFrame:
    """One row per number: each attribute from the newest file that knows it.

    A number is valid once per file at most, so the newest value is a maximum over files and
    does not depend on the order in which they are read.
    """
    valid = staged.filter(F.col("validation_status") == ig.VALID).select(
        F.col("normalized_msisdn").alias("customer_msisdn"), "import_id", "partner", *[_typed(f).alias(f) for f in ATTRIBUTES])

    def newest(field):
        return F.max(F.when(F.col(field).isNotNull(), F.struct("import_id", "partner", field)))[field].alias(field)

    return valid.groupBy("customer_msisdn").agg(
        *[newest(f) for f in ATTRIBUTES], F.max("import_id").alias("newest_import_id"), F.count(F.lit(1)).alias("imports"))


def import_report(staged: DataFrame) -> DataFrame:
    """Rows read, used and rejected for each file."""
    status = F.col("validation_status")
    return staged.groupBy("import_id", "partner").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(status == ig.VALID).alias("rows_used"),
        F.count_if(status == ig.INVALID).alias("rows_rejected"))


def files_digest(*lines: DataFrame) -> str:
    """The same text for the same files, whatever the order of their lines in the table."""
    digests = [df.agg(F.coalesce(F.sum(F.xxhash64("import_id", "line_no", "line").cast("decimal(38,0)")), F.lit(0))).first()[0]
               for df in lines]
    return "-".join(str(d) for d in digests)
