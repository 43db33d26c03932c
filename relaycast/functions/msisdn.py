"""Phone-number canonicalisation to ``255`` + nine digits, as Spark expressions.

Accepted shapes: ``255XXXXXXXXX``, ``0XXXXXXXXX`` (local), ``XXXXXXXXX`` (bare nine
digits), each with any separators or surrounding quotes/white space. Rejections
carry one reason, checked in this order: EMPTY, NON_NUMERIC, INVALID_LENGTH,
INVALID_FORMAT. Non-ASCII decimal digits survive separator stripping (they are
digits) and then fail the ASCII format check, which is the only way to reach
INVALID_FORMAT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relaycast.functions.text import CANONICAL_MSISDN, strip_quotes, strip_ws

# Rejection reasons, in the order they are tested.
EMPTY = "EMPTY"
NON_NUMERIC = "NON_NUMERIC"
INVALID_LENGTH = "INVALID_LENGTH"
INVALID_FORMAT = "INVALID_FORMAT"
REASONS = (EMPTY, NON_NUMERIC, INVALID_LENGTH, INVALID_FORMAT)


def _candidate(digits: Column) -> Column:
    n = F.length(digits)
    return (
        F.when(digits.startswith("255") & (n == 12), digits)
        .when(digits.startswith("0") & (n == 10), F.concat(F.lit("255"), F.substring(digits, 2, 9)))
        .when(n == 9, F.concat(F.lit("255"), digits))
    )


def normalize(raw: Column) -> tuple[Column, Column]:
    """Return ``(msisdn, reason)`` columns; exactly one of them is null."""
    value = strip_ws(strip_quotes(strip_ws(raw)))
    # \P{Nd}: anything that is not a Unicode decimal digit (Java's \D is ASCII-only).
    digits = F.regexp_replace(value, r"\P{Nd}", "")
    candidate = _candidate(digits)
    reason = (
        F.when(raw.isNull() | (value == ""), F.lit(EMPTY))
        .when(digits == "", F.lit(NON_NUMERIC))
        .when(candidate.isNull(), F.lit(INVALID_LENGTH))
        .when(~candidate.rlike(CANONICAL_MSISDN), F.lit(INVALID_FORMAT))
    )
    msisdn = F.when(reason.isNull(), candidate)
    return msisdn, reason


def with_normalized(df, raw: str, msisdn: str = "msisdn", reason: str = "reason"):
    """Add ``msisdn`` and ``reason`` columns for text column ``raw``.

    Same rules as :func:`normalize`, computed in successive projections so that the
    cleaned value, its digits and the candidate are each evaluated once per row.
    """
    from pyspark.sql import functions as F

    out = df.withColumn("_nm_value", strip_ws(strip_quotes(strip_ws(F.col(raw)))))
    out = out.withColumn("_nm_digits", F.regexp_replace(F.col("_nm_value"), r"\P{Nd}", ""))
    out = out.withColumn("_nm_cand", _candidate(F.col("_nm_digits")))
    why = (
        F.when(F.col(raw).isNull() | (F.col("_nm_value") == ""), F.lit(EMPTY))
        .when(F.col("_nm_digits") == "", F.lit(NON_NUMERIC))
        .when(F.col("_nm_cand").isNull(), F.lit(INVALID_LENGTH))
        .when(~F.col("_nm_cand").rlike(CANONICAL_MSISDN), F.lit(INVALID_FORMAT))
    )
    out = out.withColumn(reason, why)
    out = out.withColumn(msisdn, F.when(F.col(reason).isNull(), F.col("_nm_cand")))
    return out.drop("_nm_value", "_nm_digits", "_nm_cand")
