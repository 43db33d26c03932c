"""Corpus jobs over a folder of tables: each reads ``documents`` and returns one row per document."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.llm import (
    byte_bpe, copies, language, licenses, manifest, mixing, neighbours, outliers, search, sharding, simhash,
    toxicity,
)
from relaycast.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    return mixing.mix_plan(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among the documents it is linked with."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the row of it that stays."""
    found = copies.copy_groups(read_table(spark, folder, "documents"), all_digests=True)
    return found.withColumnRenamed("digest", "text_sha256")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot in the shuffled corpus; shards differ by one row at most."""
    placed = sharding.shuffled_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def _remainder(divisor: int):
    """The rest that the CRC-32 of a document's id leaves, which splits documents into folds; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def token_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the text they decode to."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = Path(path).read_bytes()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.digests(docs, ranks).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language. One fold in four is held out of the fit, to measure accuracy on."""
    docs = read_table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document: counts, first and last place and labels."""
    found = licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base, near = F.transform("phrases", lambda x: x["label"]), F.transform("notices", lambda x: x["label"])
    places = F.transform("phrases", lambda x: x["word"])
    similarity = F.array_max(F.transform("notices", lambda x: x["similarity"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, near)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(similarity, F.lit(0.0))).alias("score"), "notices")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality as its nearest labelled texts vote. One fold in three is held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    space = neighbours.fit(docs, read_table(spark, folder, "labels").filter(~held_out), "quality")
    voted = neighbours.scored(docs.withColumn("held_out", held_out), space)
    return voted.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether it is kept, by fixed limits and by distance from its like."""
    return outliers.judge(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's hashes up to the dataset's root, and whether the root still holds after tampering.

    The tampering is a test of the manifest: half of the documents lose their line feeds.
    """
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    hashes = [manifest.row_hash(*map(F.col, fields), text) for text in (F.col("text"), tampered)]
    found = manifest.manifest(docs, *hashes)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and which sentences make it so. One fold in five is held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out), "toxic")
    found = toxicity.scored(docs.withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, which may give the item away in training."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
