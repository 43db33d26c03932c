"""Splitting one delimited line into cells, as Spark expressions.

Quoting follows the common spreadsheet convention: a cell that starts with a double
quote runs to the matching closing quote (a doubled quote inside stands for one
quote); text after the closing quote up to the next delimiter is kept as is; a quote
that is never closed runs to the end of the line; a quote inside an unquoted cell
is an ordinary character. Each line is parsed on its own, so a damaged line never
spills into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_QUOTED_BODY = r'"(?:[^"]|"")*+'


def _cell_pattern(delim: str) -> str:
    d = "\\t" if delim == "\t" else delim
    # Each match is one delimiter followed by one cell; the line gets a leading
    # delimiter so that every cell, empty ones included, has one.
    return "(?s)" + d + "(" + _QUOTED_BODY + '(?:"[^' + d + "]*)?|[^" + d + "]*)"


def _raw_cells(line: Column, delim: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(_cell_pattern(delim)), 1)


def _unquote(cell: Column) -> Column:
    inner = F.replace(F.regexp_extract(cell, r'(?s)^"((?:[^"]|"")*+)', 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(cell, r'(?s)^"(?:[^"]|"")*+"(.*)$', 1)
    return F.when(cell.startswith('"'), F.concat(inner, tail)).otherwise(cell)


def _plain_split(line: Column, delim: str) -> Column:
    return F.split(line, "\\t" if delim == "\t" else delim, -1)


def _split_one(line: Column, delim: str) -> Column:
    # Lines without any quote character split on the delimiter directly.
    return F.when(line.contains('"'), F.transform(_raw_cells(line, delim), _unquote)).otherwise(
        _plain_split(line, delim))


def split_cells(line: Column, delimiter: Column | str) -> Column:
    """``array<string>`` of unquoted, untrimmed cells of ``line``.

    ``delimiter`` is a tab or a comma, given as a literal or as a per-row column.
    """
    if isinstance(delimiter, str):
        return _split_one(line, delimiter)
    return F.when(delimiter == "\t", _split_one(line, "\t")).otherwise(_split_one(line, ","))


def split_cells_at(line: Column, delimiter: Column) -> Column:
    """Like :func:`split_cells`, for a delimiter column that holds any one character."""
    code = F.concat(F.lit(r"\x{"), F.hex(F.ascii(delimiter)), F.lit("}"))
    pattern = F.concat(F.lit("(?s)"), code, F.lit("(" + _QUOTED_BODY + '(?:"[^'), code, F.lit("]*)?|[^"), code, F.lit("]*)"))
    quoted = F.transform(F.regexp_extract_all(F.concat(delimiter, line), pattern, F.lit(1)), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, code, -1))


def first_cell(line: Column) -> Column:
    """First comma-separated cell, unquoted and untrimmed (used to sniff headers)."""
    return F.get(split_cells(line, ","), 0)
