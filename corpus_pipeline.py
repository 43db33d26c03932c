"""Prepares a corpus for training: from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on everything that the stage before kept,
and returns a DataFrame. :func:`run` writes each stage's result as a Parquet table below the
shared folder in ``spark.checkpoint.dir`` and reads it again for the next one, so a lost
executor costs no more than part of a stage.
"""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from relaycast.llm import byte_bpe, copies, language, mixing, simhash
from relaycast.session import checkpoint_root
from relaycast.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognised language, which is written to ``lang``."""
    return language.known_language(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the proportions of the target weights; some appear twice, some not at all."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id, language, source and token ids."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    return byte_bpe.encode(docs, ranks).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language identification", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    shared = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{shared}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
