"""Tables that jobs change row by row.

A job stores only the rows it adds or changes, in one commit for all tables it touches.
Readers put the newest version of each changed row in place of the old one, so a job that
touches few rows writes little, however large the table is. ``fold`` makes what was changed
so far part of the table, which keeps later reads short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.sources.commits import CommitLog
from relaycast.sources.tables import Tables

# What identifies a row of each table that jobs change.
KEYS = {
    "messages": ["message_id"],
    "campaign_runs": ["campaign_run_id"],
    "subscription_state": ["customer_msisdn", "product_code"],
    "cooldowns": ["customer_msisdn", "campaign_category"],
}
_COMMIT = "_commit"


class ChangedTables:
    """The tables of ``folder`` with the changes stored at ``path``, as they were when this was made."""

    def __init__(self, spark: SparkSession, folder: str, path: str):
        self.given, self.log = Tables(spark, folder), CommitLog(spark, path)
        self.number = self.log.number()

    def read(self, name: str) -> DataFrame:
        """The table with its newest rows."""
        folded = max((e.number for e in self.log.entries() if e.number <= self.number and f"all_{name}" in (e.parts or [])), default=0)
        table = self.log.read_parts(f"all_{name}", folded, folded) if folded else getattr(self.given, name)
        changes = self.log.read_parts(name, folded + 1, self.number)
        if changes is None:
            return table
        keys = KEYS[name]
        newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*table.columns), _COMMIT).alias("row")).select("row.*")
        return table.join(newest.select(*keys), keys, "left_anti").select(*table.columns).unionByName(newest)

    def commit(self, job: str, changes: dict[str, DataFrame], **published: DataFrame) -> None:
        """Store changed and new rows by table, and what the job publishes with them, wholly or not at all.

        Raises ``CommitConflict`` if another job has stored changes since these tables were read.
        """
        number = self.number + 1
        stamped = {name: rows.withColumn(_COMMIT, F.lit(number)) for name, rows in changes.items()}
        self.number = self.log.commit(f"{job}-{number}", {**stamped, **published}, expected=self.number)

    def fold(self, name: str) -> None:
        """Store the whole table as it is now; later reads start from there."""
        self.number = self.log.commit(f"fold-{self.number + 1}", {f"all_{name}": self.read(name)}, expected=self.number)
