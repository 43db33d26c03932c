"""Reading the platform's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` path (a file or a directory of part files)
below the folder. Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "contact_lines",
    "base_members",
    "dnd_records",
    "subscriber_feed",
    "subscription_state",
    "cooldowns",
    "campaign_runs",
    "audience_members",
    "messages",
    "message_attempts",
    "chat_history",
    "provider_activity",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy Parquet read of one table below ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).messages``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._folder, name)
        return self._cache[name]
