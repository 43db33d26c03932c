"""Sinks: idempotent table writes for staged rows, committed versions, dispatch commands
and rollups.

Partitioned outputs use dynamic partition overwrite, so re-running a job for an
import, a version or a run replaces exactly that slice. Version commits write the
member rows first and the manifest row last; readers resolve the current version
through the manifest, so a half-written version is never current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_staging(staged: DataFrame, path: str) -> None:
    """Staging rows per import; re-staging an import replaces its earlier rows."""
    overwrite_partitions(staged, path, "import_id")


def commit_versions(members: DataFrame, path: str, manifest_path: str, version_col: str = "base_version_id",
                    committed_at=None) -> DataFrame:
    """Write member rows per version, then append one manifest row per version.

    The manifest row carries ``member_count`` and, for base versions, the number of
    rows whose age could not be read as an integer. Returns the manifest rows written.
    """
    overwrite_partitions(members, path, version_col)
    stamp = F.current_timestamp() if committed_at is None else F.lit(committed_at).cast("timestamp")
    aggs = [F.count(F.lit(1)).alias("member_count")]
    if "source_snapshot" in members.columns and "age" in members.columns:
        bad_age = F.col("age").isNull() & F.coalesce(F.col("source_snapshot")["age"] != "", F.lit(False))
        aggs.append(F.count_if(bad_age).alias("unparseable_ages"))
    manifest = members.groupBy(version_col).agg(*aggs).withColumn("committed_at", stamp)
    manifest = manifest.persist()
    manifest.write.mode("append").parquet(manifest_path)
    return manifest


def current_versions(manifest: DataFrame, version_col: str = "base_version_id", base_of=None) -> DataFrame:
    """Latest committed version per base (``base_of`` maps a version id to its base id)."""
    base = base_of if base_of is not None else F.floor(F.col(version_col) / 100).cast("long")
    m = manifest.withColumn("base_id", base)
    return m.groupBy("base_id").agg(F.max(version_col).alias(version_col))


def write_topic_records(records: DataFrame, path: str, bootstrap_servers: str | None = None) -> None:
    """Publish ``topic, key, value`` records.

    With ``bootstrap_servers`` the records go to Kafka (requires the Kafka connector on
    the classpath); otherwise they are written as JSON-lines files per topic, which a
    relay can publish. Re-publishing the same records is harmless for the consumers,
    which key their work by message.
    """
    out = records.select("topic", "key", "value")
    if bootstrap_servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        out.write.mode("append").partitionBy("topic").json(path)


def store_rollups(rollups: DataFrame, path: str) -> None:
    """Store per-run rollups, replacing earlier rows of the same runs."""
    overwrite_partitions(rollups, path, "campaign_run_id")


def read_rollups(spark, path: str, runs: DataFrame, refresh_running: bool = True) -> DataFrame:
    """Stored rollups of runs whose stored result may be served (not RUNNING unless told)."""
    stored = spark.read.parquet(path)
    servable = runs.filter(F.col("status") != "RUNNING") if refresh_running else runs
    return stored.join(servable.select("campaign_run_id"), "campaign_run_id", "left_semi")
