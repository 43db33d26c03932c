"""Landed contact files as lines, numbered from 1 in each file, without reading any
file in one task.

Each input split (file, byte offset) is read by one task. Lines of a split keep their
order, so a row's position inside its split is its id minus the split's first id;
per-split line counts (one row per split) summed over the earlier splits of the same
file give each split's first line number. Only ``\\n`` ends a line, so a stray carriage
return stays part of its line, and bytes that are not valid UTF-8 become U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


CONTACT_FILE_GLOB = "*.{csv,txt,tsv,CSV,TXT,TSV}"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_path, file_name, line_no, line`` for every physical line of the files."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    x = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.expr("make_valid_utf8(value)").alias("line"))
    splits = x.groupBy("file_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    earlier = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = x.join(splits.select("file_path", "_start", "_first_id", "_before"), ["file_path", "_start"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1
    return numbered.select("file_path", "file_name", line_no.cast("long").alias("line_no"), "line")


def landed_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines in the landed-lines table shape, with ``import_id`` and ``import_kind`` from a
    manifest of ``file_path, import_id, import_kind``."""
    return lines.join(F.broadcast(manifest.select("file_path", "import_id", "import_kind")), "file_path").select(
        "import_id", "import_kind", "file_name", "line_no", "line")


def landing_folder_inventory(spark: SparkSession, folder: str, pattern: str = CONTACT_FILE_GLOB) -> DataFrame:
    """Files waiting in a landing folder, in name order: path, name, format, size and
    modification time. Only file metadata is read, never the contents."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
             .load(folder).select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    fmt = F.when(name.contains("."), F.upper(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return files.select(F.col("path").alias("file_path"), name.alias("file_name"), fmt.alias("format"),
                        F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at"))
