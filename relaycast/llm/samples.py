"""Bounded samples of labelled rows to fit classifiers on, and n-gram counts as their features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def labelled_sample(rows: DataFrame, label: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows of each label, without repeated rows.

    Rows are chosen by a hash of their content, at a rate that follows from the label's
    count, so for a few hundred and more, twice as many never come about in practice. Rows
    without a label are left out. Labels are expected to be few.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    share = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(share < F.element_at(rate, F.col(label))).dropDuplicates()


def trigram_counts(data: bytes, size: int) -> np.ndarray:
    """How often each of ``size`` hashed byte trigrams occurs in the text, a power of two of them."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(size, np.float32)
    codes = b[:-2] * _MIX[0] + b[1:-1] * _MIX[1] + b[2:] * _MIX[2]
    return np.bincount(codes >> np.uint32(32 - (size.bit_length() - 1)), minlength=size).astype(np.float32)
