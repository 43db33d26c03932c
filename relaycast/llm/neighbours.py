"""Quality scores by nearest-neighbour voting in a latent semantic space.

Labelled texts are turned into weighted term vectors and reduced to their main directions
by singular value decomposition. Every document is projected the same way and compared
with all labelled vectors by exact cosine products, a block of documents at a time. Its
nearest labelled texts then vote with their similarity as weight.

Terms are hashed byte trigrams, which keep case and punctuation, and how many words
repeat the one before. The labelled vectors travel with the tasks; their number is bounded
by ``SAMPLE``, so that share does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.samples import labelled_sample, trigram_counts
from relaycast.session import ship_library

SAMPLE = 1000      # labelled texts to compare with, for each label
TERMS = 1 << 12
DIRECTIONS = 48
NEIGHBOURS = 15
_BLOCK = 256


def term_counts(text: str | None) -> np.ndarray:
    """Counts of hashed trigrams; the last term counts words equal to the one before."""
    data = (text or "").encode("utf-8", "replace")
    counts = trigram_counts(data, TERMS)
    words = data.split()
    counts[-1] = 20 * sum(map(eq, words, words[1:]))
    return counts


@dataclass
class LabelledVectors:
    """Unit vectors of labelled texts and the projection that leads to their space."""

    weight: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors for rows of term counts; texts without terms get the zero vector."""
        terms = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.weight
        reduced = terms @ self.directions
        return reduced / np.maximum(np.linalg.norm(reduced, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the similarity-weighted vote; without similar texts one half."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(float)
        total = votes.sum(axis=1)
        return np.where(total > 1e-6, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-6), 0.5)


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        sample: int = SAMPLE) -> LabelledVectors:
    """Vectors of about ``sample`` labelled texts for each label (0 and 1).

    Labelled keys are sampled first, so only their texts are read into the sample; keys
    missing from ``docs``, null labels and repeated keys are left out.
    """
    ship_library(docs.sparkSession)
    chosen = labelled_sample(labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")), "label",
                             sample).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"],
                                "counts": [term_counts(t).tobytes() for t in batch["text"]]})

    # At most 4 * sample rows of 16 KB come to the driver.
    found = texts.dropDuplicates(["key"]).mapInPandas(count, "key long, label int, counts binary").toPandas()
    if not len(found):
        empty = np.zeros((0, 1), np.float32)
        return LabelledVectors(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), empty, np.zeros(0))
    found = found.sort_values("key")
    counts = np.stack([np.frombuffer(c, np.float32) for c in found["counts"]])
    weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    terms = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * weight
    # Products of texts lead to the same directions as products of terms, and there are fewer texts.
    strength, shares = np.linalg.eigh(terms @ terms.T)
    main = np.flatnonzero(strength > 1e-6 * strength[-1])[-DIRECTIONS:]
    directions = terms.T @ (shares[:, main] / np.sqrt(strength[main]))
    space = LabelledVectors(weight, np.ascontiguousarray(directions, np.float32),
                            np.zeros((0, 1), np.float32), found["label"].to_numpy())
    space.vectors = space.project(counts)
    return space


def scored(docs: DataFrame, space: LabelledVectors, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) to every row; null counts as the empty text."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        blocks = [space.score(np.stack([term_counts(t) for t in texts.iloc[i:i + _BLOCK]]))
                  for i in range(0, len(texts), _BLOCK)]
        return pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    return docs.withColumn(score, vote(F.col(text)))
