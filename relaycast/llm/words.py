"""What counts as a word: a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def content(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.regexp_count(content(text), F.lit(WORD)).cast("long")


def plain_table(breaks: str = "") -> bytes:
    """Translation table for UTF-8 bytes that leaves lower-case words between spaces.

    ASCII capitals become small; all other ASCII characters but letters and digits become
    spaces, and those of ``breaks`` line feeds. Other characters stay as they are.
    """
    return bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 10 if chr(c) in breaks else 32
                 for c in range(256))
