"""Contact-file ingest: per-file format detection, classified staging rows, duplicate
marking, preview summaries and the commits into base versions and DND lists.

Input is the landed-lines table: one row per physical line with ``import_id``,
``import_kind`` (BASE or DND), ``file_name``, ``line_no`` and ``line``. Lines are
parsed independently (a damaged line never affects another), so staging is a
row-parallel projection; the per-file format (delimiter, header, column positions)
is a one-row-per-file table computed from the first five lines of each file and
broadcast back, one row per file. Duplicate marking is keyed by (import, number),
which spreads even the largest file over all tasks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.functions import msisdn as ms
from relaycast.functions.cells import first_cell, split_cells, split_cells_at
from relaycast.functions.text import strip_ws

BASE, DND = "BASE", "DND"
VALID, INVALID, DUPLICATE = "VALID", "INVALID", "DUPLICATE"
UNSPECIFIED_ZONE = "(unspecified)"
DND_LIST_NAME = "national_register"

# Canonical fields and the header names accepted for each, in order of preference.
FIELD_ALIASES = {
    "msisdn": ("msisdn", "customer_msisdn", "mpa_msisdn", "phone", "phone_number"),
    "territory": ("territory", "zone"),
    "commercial_region": ("commercial_region", "region"),
    "gender": ("gender", "sex"),
    "age": ("age",),
    "arpu_segment": ("arpu_segment",),
}
FIELDS = tuple(FIELD_ALIASES)
SNIFF_LINES = 5

STAGING_COLUMNS = ["import_id", "row_number", "raw", "normalized_msisdn", "validation_status", "rejection_reason"]


def _count_char(col, ch):
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def file_formats(lines: DataFrame) -> DataFrame:
    """One row per import: delimiter, header flag and 0-based column of each field.

    Delimiter: tab when the first five lines hold more tabs than commas, else comma.
    A BASE file has a header when under half the characters of its first
    comma-separated cell are digits; DND files never do. Without a header the
    number is column 0 and no other field is mapped.
    """
    head = lines.filter(F.col("line_no") <= SNIFF_LINES)
    per = head.groupBy("import_id").agg(
        F.max("import_kind").alias("import_kind"),
        F.sum(_count_char(F.col("line"), "\t")).alias("_tabs"),
        F.sum(_count_char(F.col("line"), ",")).alias("_commas"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first"))
    delim = F.when(F.col("_tabs") > F.col("_commas"), F.lit("\t")).otherwise(F.lit(","))
    per = per.withColumn("_cell", first_cell(F.substring_index(F.coalesce(F.col("_first"), F.lit("")), "\r", 1)))
    digits = F.length(F.regexp_replace(F.col("_cell"), r"\P{Nd}", ""))
    header = (F.col("import_kind") == BASE) & F.coalesce(digits < F.length(F.col("_cell")) * 0.5, F.lit(False))
    per = per.select("import_id", "import_kind", delim.alias("delimiter"), header.alias("has_header"), "_first")
    per = per.withColumn("_names", F.transform(
        split_cells(F.coalesce(F.col("_first"), F.lit("")), F.col("delimiter")), lambda c: F.lower(strip_ws(c))))
    # 1-based position of every alias in the header (0 when absent), each computed once.
    aliases = sorted({a for names in FIELD_ALIASES.values() for a in names})
    per = per.select("import_id", "import_kind", "delimiter", "has_header",
                     *[F.array_position(F.col("_names"), a).alias(f"_pos_{a}") for a in aliases])
    cols = {}
    for field, names in FIELD_ALIASES.items():
        pos = F.coalesce(*[F.when(F.col(f"_pos_{a}") > 0, F.col(f"_pos_{a}") - 1) for a in names]).cast("int")
        default = F.lit(0) if field == "msisdn" else F.lit(None)
        cols[f"{field}_column"] = F.when(F.col("has_header"), pos).otherwise(default.cast("int"))
    out = per.select("import_id", "import_kind", "delimiter", "has_header",
                     *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("missing_msisdn", F.col("has_header") & F.col("msisdn_column").isNull())


def profile_formats(lines: DataFrame) -> DataFrame:
    """One row per import: the columns that its declared profile names, as :func:`file_formats` gives them.

    The profile stands on line 1, which is a header. ``by_header`` finds a field by its
    header cell, whatever its case and outer white space; ``by_position`` gives its 0-based
    column and goes first. Fields that neither finds have no column.
    """
    names = F.transform(split_cells_at(F.col("line"), F.col("delimiter")), lambda c: F.lower(strip_ws(c)))
    head = lines.filter(F.col("line_no") == 1).withColumn("_names", names)

    def column(field):
        declared = F.get(F.filter("by_position", lambda x: x["field"] == field), F.lit(0))["position"]
        header = F.get(F.filter("by_header", lambda x: x["field"] == field), F.lit(0))["source_header"]
        place = F.array_position("_names", F.lower(strip_ws(header)))
        return F.coalesce(declared, F.when(place > 0, place - 1)).cast("int")

    return head.select("import_id", "delimiter", F.lit(True).alias("has_header"),
                       *[column(f).alias(f"{f}_column") for f in FIELDS], F.lit(False).alias("missing_msisdn"))


def _cell(cells, idx):
    return F.when(idx.isNotNull(), F.coalesce(F.get(cells, idx), F.lit("")))


def _unglue(value):
    return F.when(value.contains(","), strip_ws(F.substring_index(value, ",", 1))).otherwise(value)


def parse_lines(lines: DataFrame, formats: DataFrame, split=split_cells) -> DataFrame:
    """Data lines of every stageable file with mapped cells and the classification,
    before duplicate marking. Blank lines and header lines emit nothing. A number
    without a column counts as empty."""
    fmt = F.broadcast(formats.filter(~F.col("missing_msisdn")))
    x = lines.select("import_id", "line_no", "line").join(fmt, "import_id")
    x = x.filter(~(F.col("has_header") & (F.col("line_no") == 1)))
    x = x.withColumn("_raw_cells", split(F.col("line"), F.col("delimiter")))
    x = x.withColumn("_cells", F.transform("_raw_cells", strip_ws))
    x = x.filter(~F.forall("_cells", lambda c: c == F.lit("")))
    values = {f: _cell(F.col("_cells"), F.col(f"{f}_column")) for f in FIELDS}
    x = x.withColumn("_msisdn_cell", F.coalesce(_unglue(values["msisdn"]), F.lit("")))
    values["msisdn"] = F.when(F.col("msisdn_column").isNotNull(), F.col("_msisdn_cell"))
    entries = F.array(*[F.struct(F.lit(f).alias("key"), v.alias("value")) for f, v in values.items()])
    raw = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    found = sum(F.col(f"{f}_column").isNotNull().cast("int") for f in FIELDS)
    x = x.select("import_id", F.col("line_no").alias("row_number"), raw.alias("raw"), "_msisdn_cell",
                 F.size("_raw_cells").alias("_n"), found.alias("_m"))
    x = ms.with_normalized(x, "_msisdn_cell", "_msisdn", "_reason")
    short = F.format_string("row has %d columns, expected at least %d", F.col("_n"), F.col("_m"))
    valid = F.col("_msisdn").isNotNull()
    return x.select(
        "import_id", "row_number", "raw", F.col("_msisdn").alias("normalized_msisdn"),
        F.when(valid, F.lit(VALID)).otherwise(F.lit(INVALID)).alias("validation_status"),
        F.when(valid, F.lit(None).cast("string")).when(F.col("_n") < F.col("_m"), short)
        .otherwise(F.col("_reason")).alias("rejection_reason"))


def mark_duplicates(parsed: DataFrame) -> DataFrame:
    """VALID rows after the first row_number of their (import, number) become DUPLICATE.

    One window pass keyed by (import, number); rows without a number get a key of
    their own, so rejected rows never gather in one partition.
    """
    key = F.coalesce(F.col("normalized_msisdn"), F.concat(F.lit("#"), F.col("row_number").cast("string")))
    w = Window.partitionBy("import_id", key).orderBy("row_number")
    later = (F.col("validation_status") == VALID) & (F.row_number().over(w) > 1)
    return parsed.withColumn("validation_status",
                             F.when(later, F.lit(DUPLICATE)).otherwise(F.col("validation_status")))


def stage(lines: DataFrame) -> DataFrame:
    """Classified staging rows of every landed file."""
    return mark_duplicates(parse_lines(lines, file_formats(lines))).select(*STAGING_COLUMNS)


def stage_profiled(lines: DataFrame) -> DataFrame:
    """Classified staging rows of files whose columns a declared profile names."""
    return mark_duplicates(parse_lines(lines, profile_formats(lines), split_cells_at)).select(*STAGING_COLUMNS)


def staging_summary(staged: DataFrame) -> DataFrame:
    s = F.col("validation_status")
    return staged.groupBy("import_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(s == VALID).alias("valid_rows"),
        F.count_if(s == INVALID).alias("invalid_rows"), F.count_if(s == DUPLICATE).alias("duplicate_rows"))


def zone_distribution(staged: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` most frequent raw territories of VALID rows per import."""
    zone = F.coalesce(F.when(F.col("raw")["territory"] != "", F.col("raw")["territory"]), F.lit(UNSPECIFIED_ZONE))
    counts = (staged.filter(F.col("validation_status") == VALID).groupBy("import_id", zone.alias("zone"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("import_id").orderBy(F.col("row_count").desc(), F.col("zone"))
    return (counts.withColumn("rank_in_import", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_in_import") <= top))


def preview_samples(staged: DataFrame, per_sample: int = 20) -> DataFrame:
    """First ``per_sample`` VALID and first ``per_sample`` INVALID rows of each import.
    The rank filter is applied per task before the shuffle (window group limit)."""
    sample = (F.when(F.col("validation_status") == VALID, F.lit("valid"))
              .when(F.col("validation_status") == INVALID, F.lit("rejected")))
    s = staged.withColumn("sample", sample).filter(F.col("sample").isNotNull())
    w = Window.partitionBy("import_id", "sample").orderBy("row_number")
    return (s.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= per_sample)
            .select("import_id", "sample", "row_number", "normalized_msisdn", "rejection_reason", "raw"))


def commit_base_versions(staged: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed base members of every BASE import, as version ``base_version_id = import_id``."""
    kinds = F.broadcast(lines.select("import_id", "import_kind").distinct().filter(F.col("import_kind") == BASE))
    v = staged.filter(F.col("validation_status") == VALID).join(kinds, "import_id", "left_semi")

    def text(field):
        val = F.col("raw")[field]
        return F.when(val != "", val)

    return v.select(F.col("import_id").alias("base_version_id"), F.col("normalized_msisdn").alias("customer_msisdn"),
                    text("territory").alias("territory"), text("commercial_region").alias("commercial_region"),
                    text("gender").alias("gender"), F.expr("try_cast(raw['age'] as int)").alias("age"),
                    text("arpu_segment").alias("arpu_segment"), F.col("raw").alias("source_snapshot"))


def commit_dnd_lists(staged: DataFrame, lines: DataFrame, dnd_records: DataFrame,
                     list_name: str = DND_LIST_NAME) -> DataFrame:
    """Each DND import, in import_id order, as the next version of ``list_name``."""
    imports = lines.filter(F.col("import_kind") == DND).select("import_id").distinct()
    current = (dnd_records.filter(F.col("list_name") == list_name)
               .agg(F.coalesce(F.max("list_version"), F.lit(0)).alias("_v")).withColumn("_k", F.lit(1)))
    versions = (imports.withColumn("_k", F.lit(1)).join(F.broadcast(current), "_k")
                .withColumn("list_version", (F.col("_v") + F.dense_rank().over(Window.orderBy("import_id"))).cast("int"))
                .select("import_id", "list_version"))
    rows = (staged.filter(F.col("validation_status") == VALID)
            .select("import_id", "normalized_msisdn").distinct()
            .join(F.broadcast(versions), "import_id"))
    return rows.select(F.col("import_id").alias("dnd_list_id"), F.lit(list_name).alias("list_name"),
                       "list_version", F.col("normalized_msisdn").alias("customer_msisdn"),
                       F.lit(True).alias("is_active"))


def dnd_impact(staged: DataFrame, dnd_records: DataFrame) -> DataFrame:
    """Per import: VALID rows and how many of them are on an active DND record."""
    active = dnd_records.filter(F.col("is_active")).select(
        F.col("customer_msisdn").alias("normalized_msisdn")).distinct().withColumn("_dnd", F.lit(1))
    has_rows = staged.select("import_id").distinct()
    v = staged.filter(F.col("validation_status") == VALID).join(active, "normalized_msisdn", "left")
    agg = v.groupBy("import_id").agg(F.count(F.lit(1)).alias("valid_rows"),
                                     F.count("_dnd").alias("dnd_impact_count"))
    return has_rows.join(agg, "import_id", "left").fillna(0, ["valid_rows", "dnd_impact_count"])


def landing_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: kind, format (upper-case extension), lines, bytes, blank lines."""
    ext = F.when(F.col("file_name").contains("."), F.upper(F.substring_index("file_name", ".", -1))) \
        .otherwise(F.lit(""))
    return lines.groupBy("import_id").agg(
        F.max("file_name").alias("file_name"), F.max("import_kind").alias("import_kind"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
        F.count_if(strip_ws(F.col("line")) == "").alias("blank_lines"),
    ).select("import_id", "file_name", "import_kind", ext.alias("format"), "lines", "bytes", "blank_lines")


def content_hashes(lines: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of each file's content (lines joined by line feeds).

    A digest is a sequential chain over the bytes, so each file is hashed by one
    task reading its lines in order from a sorted, spillable shuffle; no file is
    ever held in memory whole.
    """
    def hash_sorted_lines(batches):
        # Lines arrive sorted by (import_id, line_no); one running digest per import.
        current, digest = None, None
        for pdf in batches:
            for imp, line in zip(pdf["import_id"].tolist(), pdf["line"].tolist()):
                if imp != current:
                    if current is not None:
                        yield pd.DataFrame({"import_id": [current], "content_hash": [digest.hexdigest()]})
                    current, digest = imp, hashlib.sha256(line.encode("utf-8"))
                else:
                    digest.update(b"\n" + line.encode("utf-8"))
        if current is not None:
            yield pd.DataFrame({"import_id": [current], "content_hash": [digest.hexdigest()]})

    ordered = (lines.select("import_id", "line_no", "line").repartition("import_id")
               .sortWithinPartitions("import_id", "line_no"))
    return ordered.mapInPandas(hash_sorted_lines, "import_id long, content_hash string")


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Per import: content hash and the smallest earlier import with the same content."""
    first = F.min("import_id").over(Window.partitionBy("content_hash"))
    hashed = content_hashes(lines).withColumn("_first", first)
    dup = F.when(F.col("_first") < F.col("import_id"), F.col("_first"))
    return hashed.select("import_id", "content_hash", dup.cast("long").alias("duplicate_of"))
