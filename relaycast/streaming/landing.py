"""Continuous contact-file landing: stage files as their lines arrive.

A file's lines may arrive in several micro-batches, and may be delivered again. Each
batch first stores its lines, then stages every import it touches from all lines that
have landed so far, with the same operator as the batch job. Rows are written with
dynamic partition overwrite on ``import_id``, so a re-run micro-batch rewrites the same
partitions. A per-import summary is written
the same way whenever a file is staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.operators import ingest as ig
from relaycast.session import ship_library
from relaycast.streaming.sinks import batch_folder_writer, read_batches


def _stage_batch(out_dir: str):
    store = batch_folder_writer(f"{out_dir}/lines")

    def handle(lines: DataFrame, batch_id: int) -> None:
        store(lines, batch_id)
        touched = lines.select("import_id").distinct()
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
        landed = read_batches(lines.sparkSession, f"{out_dir}/lines", schema).drop("batch")
        lines = landed.join(touched, "import_id", "left_semi").dropDuplicates(["import_id", "line_no"])
        staged = ig.stage(lines).persist()
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("import_id").parquet(f"{out_dir}/staging"))
        (ig.staging_summary(staged).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("import_id").parquet(f"{out_dir}/summaries"))
        staged.unpersist()

    return handle


def start_landing_stream(spark: SparkSession, landing_glob: str, lines_schema, out_dir: str, checkpoint: str,
                         files_per_trigger: int | None = 1, available_now: bool = True):
    """Stage lines as they land; without ``files_per_trigger``, a batch takes all new files."""
    ship_library(spark)
    src = spark.readStream.schema(lines_schema)
    if files_per_trigger:
        src = src.option("maxFilesPerTrigger", files_per_trigger)
    writer = src.parquet(landing_glob).writeStream.foreachBatch(_stage_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_staging(spark: SparkSession, out_dir: str) -> DataFrame:
    s = spark.read.parquet(f"{out_dir}/staging")
    return s.select(F.col("import_id").cast("long").alias("import_id"), "row_number", "raw", "normalized_msisdn",
                    "validation_status", "rejection_reason")


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    s = spark.read.parquet(f"{out_dir}/summaries")
    return s.select(F.col("import_id").cast("long").alias("import_id"), "total_rows", "valid_rows", "invalid_rows",
                    "duplicate_rows", "batch")
