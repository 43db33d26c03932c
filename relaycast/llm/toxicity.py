"""Toxicity of texts, learned from labels of whole documents, which also finds the sentences at fault.

A document is toxic if any of its sentences is. Nobody labelled sentences, so each gets a
probability from a logistic model over its words, and a document is toxic unless all of
its sentences are harmless (noisy-or). The model is fitted so that documents come out as
labelled; sentence scores follow from that (multiple-instance learning).

Features are whole words and word beginnings, which covers inflected forms. Only those
that occur clearly more often in toxic documents take part. The fit runs on Spark: each
step sums the gradient over the sample's partitions, and only that sum reaches the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.samples import labelled_sample
from relaycast.llm.words import plain_table
from relaycast.session import checkpoint_root, ship_library

SAMPLE = 2000          # labelled documents to fit on, for each label
FEATURES = 8192        # most words and word beginnings in the model
BEGINNINGS = (4, 5, 6)  # bytes
SENTENCE_WORDS = 50    # longer sentences are judged in pieces
STEPS = 40
CERTAINTY = 2.5        # standard errors by which a feature must be more frequent in toxic documents
_REMEMBERED = 1 << 18

_PLAIN = plain_table(breaks=".!?\n")
_SENTENCE = re.compile(rb"(?:[^ \n]+ *){1,%d}" % SENTENCE_WORDS)


def sentences(text: str | None) -> list[tuple[int, int, list[bytes]]]:
    """First and last byte and lower-case words of each sentence that has a word."""
    plain = (text or "").encode("utf-8", "replace").translate(_PLAIN)
    return [(m.start(), m.start() + len(m[0].rstrip()), m[0].split()) for m in _SENTENCE.finditer(plain)]


def features(word: bytes) -> set[bytes]:
    """The word, marked by a space at its end, and its beginnings."""
    return {word + b" ", *(word[:n] for n in BEGINNINGS)}


@dataclass
class ToxicityModel:
    """Weight of each feature and the log-odds of a sentence without any."""

    weights: dict[bytes, float]
    base: float


class _WordScores(dict):
    """Log-odds that each word adds to its sentence, computed once for each word."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        score = self[word] = sum(self.weights.get(x, 0.0) for x in features(word))
        return score


def _noisy_or(odds: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Logarithm of the probability that all sentences of each of ``n`` documents are harmless."""
    return np.bincount(owner, -np.logaddexp(0, odds), minlength=n)


def _telling_features(sample: DataFrame) -> list[bytes]:
    """Features that are surely more frequent in the sample's toxic documents, the clearest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                seen = Counter(f for t in texts for f in {f for *_, ws in sentences(t) for w in set(ws) for f in features(w)})
                yield pd.DataFrame({"feature": list(seen), "label": label, "texts": list(seen.values())})

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = (F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0)) + 0.5 for label in (1, 0))
    counts = sample.mapInPandas(count, "feature binary, label int, texts long").groupBy("feature").agg(
        toxic.alias("toxic"), clean.alias("clean"))
    odds = F.log(F.col("toxic") / (totals.get(1, 0) + 1)) - F.log(F.col("clean") / (totals.get(0, 0) + 1))
    sure = counts.withColumn("sure", odds - CERTAINTY * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))).filter("sure > 0.5")
    return [bytes(r["feature"]) for r in sure.orderBy(F.desc("sure"), "feature").limit(FEATURES).collect()]


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` whole texts of each label (0 and 1).

    Keys missing from ``docs``, null keys, null labels and repeated keys are left out. With
    nothing to learn from, every text counts as harmless.
    """
    ship_library(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    chosen = labelled_sample(labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")), "label",
                             sample).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    texts = texts.select("label", "text").checkpoint()
    known = _telling_features(texts)
    number = {f: i for i, f in enumerate(known)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for y, t in zip(batch["label"], batch["text"]):
                found = [[number[f] for w in words for f in features(w) if f in number] for *_, words in sentences(t)]
                yield pd.DataFrame({"label": [y], "sizes": [np.array([len(x) for x in found], np.int32).tobytes()],
                                    "ids": [np.array([i for x in found for i in x], np.int32).tobytes()]})

    encoded = texts.mapInPandas(encode, "label int, sizes binary, ids binary").checkpoint()

    def gradient(weights: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(weights))
            for batch in batches:
                sizes = [np.frombuffer(x, np.int32) for x in batch["sizes"]]
                ids = np.frombuffer(b"".join(batch["ids"]), np.int32)
                document = np.repeat(np.arange(len(batch)), [len(x) for x in sizes])
                sentence = np.repeat(np.arange(len(document)), np.concatenate(sizes))
                odds = weights[-1] + np.bincount(sentence, weights[ids], minlength=len(document))
                harmless = _noisy_or(odds, document, len(batch))
                pull = np.where(batch["label"] == 1, np.exp(harmless) / np.maximum(-np.expm1(harmless), 1e-12), -1.0)
                pull = pull[document] / (1 + np.exp(-odds))
                total[:-1] += np.bincount(ids, pull[sentence], minlength=len(weights) - 1)
                total[-1] += pull.sum()
            yield pd.DataFrame({"total": [total.tobytes()]})

        return sum(np.frombuffer(r["total"]) for r in encoded.mapInPandas(partial, "total binary").collect())

    weights = np.append(np.zeros(len(known)), -6.0)
    slope, size = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, STEPS + 1 if known else 1):
        # Adam: steps of even size along the smoothed gradient, less a pull of all weights towards 0.
        toward = gradient(weights) - 0.1 * np.append(weights[:-1], 0)
        slope, size = 0.9 * slope + 0.1 * toward, 0.99 * size + 0.01 * toward ** 2
        weights += 0.2 * slope / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(known, weights[:-1].tolist())), float(weights[-1]) if known else -50.0)


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic is likelier) and ``offending`` to every row.

    ``offending`` lists the sentences that are toxic by themselves, with ``start`` and ``stop`` in
    characters and their own ``score``; where only all sentences together make a text toxic, it
    is the worst one. Sentences end at ``.``, ``!``, ``?`` and line feeds, or after
    ``SENTENCE_WORDS`` words. Texts without a word, null ones among them, score 0. Input
    columns of these names are replaced.
    """
    ship_library(docs.sparkSession)

    def row(text: str | None, scores: _WordScores) -> tuple[float, list[dict]]:
        spans = sentences(text)
        if not spans:
            return 0.0, []
        odds = np.array([model.base + sum(map(scores.__getitem__, words)) for *_, words in spans])
        total = float(-np.expm1(-np.logaddexp(0, odds).sum()))
        worst = np.flatnonzero(odds >= 0)
        if not len(worst) and total >= 0.5:
            worst = [int(odds.argmax())]
        found, data, at, characters = [], text.encode("utf-8", "replace") if len(worst) else b"", 0, 0
        for i in worst:
            start, stop, _ = spans[i]
            characters += len(data[at:start].decode())
            length = len(data[start:stop].decode())
            found.append({"start": characters, "stop": characters + length, "score": float(1 / (1 + np.exp(-odds[i])))})
            at, characters = stop, characters + length
        return total, found

    @F.pandas_udf("score double, offending array<struct<start long, stop long, score double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(model)
        for texts in batches:
            yield pd.DataFrame([row(t, scores) for t in texts], columns=["score", "offending"])

    rest = [c for c in docs.columns if c not in ("score", "offending")]
    return docs.withColumn("_toxicity", judge(F.col(text))).select(*rest, "_toxicity.*")
