"""Text clean-up expressions that follow Python's ``str.strip`` rules.

Spark's ``trim`` removes only spaces; contact files also carry tabs, no-break and
em spaces, stray carriage returns and the like. These helpers strip every Unicode
white-space character instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property under (?U)) plus the four
# information separators U+001C..U+001F, which Python also treats as white space.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_STRIP_WS = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"

# A canonical number: 255 followed by nine ASCII digits, matched on the whole text.
CANONICAL_MSISDN = r"\A255[0-9]{9}\z"


# Every character Python's str.isspace accepts: tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C..U+001F, space, next line, no-break
# space, ogham space mark, the spaces U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (as Python's ``str.strip``)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def strip_quotes(col: Column) -> Column:
    """Remove leading and trailing double quotes."""
    return F.btrim(col, F.lit('"'))


def is_canonical_msisdn(col: Column) -> Column:
    """True when the text is exactly 255 plus nine ASCII digits (null stays null)."""
    return col.rlike(CANONICAL_MSISDN)
