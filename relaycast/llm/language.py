"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit of the codewords, a binary classifier over
byte trigrams predicts the bit: it compares how often trigrams occur in the languages
with a 1 and in those with a 0. A text gets the language whose codeword costs the least,
where the loss of each bit is weighted by how reliable its classifier was on the texts it
was fitted on. A wrong bit or two still leave the right codeword nearest. If the second
nearest is hardly worse, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.samples import labelled_sample, trigram_counts
from relaycast.session import ship_library

UNKNOWN = "und"
SAMPLE = 400          # texts to fit on, for each language
TRIGRAMS = 1 << 13
AMBIGUOUS = 0.55      # below this score, two languages are about as likely
_LETTER = regex.compile(r"\p{L}")


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 for each language; all splits of up to 6 languages, else well-spread random ones."""
    if languages <= 6:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[1 if i and s >> (i - 1) & 1 else -1 for s in splits] for i in range(languages)])
    random = np.random.default_rng(seed)
    halves = np.tile(np.where(np.arange(languages) % 2, 1, -1), (12 * int(np.ceil(np.log2(languages))), 1))
    draws = [random.permuted(halves, axis=1).T for _ in range(200)]
    return min(draws, key=lambda m: (m @ m.T - 10**6 * np.eye(languages)).max())


@dataclass
class LanguageModel:
    """Languages with their codewords, the classifiers' trigram weights and each bit's reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, counts: np.ndarray) -> np.ndarray:
        """Each classifier's margin for each text: above 0 for a 1."""
        return counts @ self.weights / np.sqrt(np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def decode(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and a score from 0 to 1 for each text."""
        margins = self.bits(counts)
        loss = (np.logaddexp(0, -margins[:, None, :] * self.codes[None]) * self.trust).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), likely.max(axis=1) / likely.sum(axis=1)


def _lowered(text: str) -> bytes:
    return f" {text.lower()} ".encode("utf-8", "replace")


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` whole texts of each language; rows without text or language are ignored."""
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null")

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                each = [trigram_counts(_lowered(t), TRIGRAMS) for t in texts]
                yield pd.DataFrame({"lang": name, "counts": [c.astype(np.int32).tobytes() for c in each]})

    # At most 2 * sample rows of 32 KB for each language come to the driver.
    found = labelled_sample(rows, "lang", sample).mapInPandas(count, "lang string, counts binary").toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((TRIGRAMS, 1), np.float32), np.ones(1))
    counts = np.stack([np.frombuffer(c, np.int32) for c in found["counts"]]).astype(np.float32)
    truth = found["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    shares = np.stack([counts[truth == i].sum(axis=0) + 0.5 for i in range(len(languages))])
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([
        np.log(shares[bit == 1].mean(axis=0) if (bit == 1).any() else shares.mean(axis=0))
        - np.log(shares[bit == -1].mean(axis=0)) for bit in codes.T], axis=1).astype(np.float32)
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]))
    right = (np.sign(model.bits(counts)) == codes[truth]).mean(axis=0)
    model.trust = np.maximum(right - 0.5, 0.01) * 2
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when the
    model has learned no language. Input columns of these names are replaced.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and model.languages and _LETTER.search(t)]
        for start in range(0, len(known), 256):
            rows = known[start:start + 256]
            best, score = model.decode(np.stack([trigram_counts(_lowered(texts.iloc[i]), TRIGRAMS) for i in rows]))
            names[rows] = np.array(model.languages, dtype=object)[best]
            scores[rows] = score
        return pd.DataFrame({"lang_pred": names, "score": scores,
                             "ambiguous": (names != UNKNOWN) & (scores < AMBIGUOUS)})

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.withColumn("_language", predict(F.col(text))).select(*rest, "_language.*")


def known_language(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows with a recognised language, which is written to ``lang``; unknown and ambiguous ones go."""
    found = identify(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(
        *[F.col("lang_pred").alias(c) if c == lang else F.col(f"row.`{c}`") for c in docs.columns])
