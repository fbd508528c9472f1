"""Cells of CSV lines, split on the JVM.

Uploaded reading files are stored one text line per row. A line is split on
commas that are outside double quotes; the quotes themselves are removed.
The split is written with Spark's higher-order functions: split on the quote
character, write commas in the odd (quoted) pieces as a mark, join, split on
commas, turn the marks back. The mark's own first character is escaped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of a reading file.
READING_HEADER = "timestamp_utc,timestamp_epoch,temp_f,temp_c,device_id"
_ESCAPE = "\u0001"
_QUOTED_COMMA, _ESCAPED = _ESCAPE + "c", _ESCAPE + "e"
BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def csv_cells(line: Column) -> Column:
    """array<string> of the line's cells, quote-aware, quotes removed."""
    pieces = F.split(F.replace(line, F.lit(_ESCAPE), F.lit(_ESCAPED)), '"', -1)
    guarded = F.transform(
        pieces,
        lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(_QUOTED_COMMA))).otherwise(piece),
    )
    cells = F.split(F.array_join(guarded, ""), ",", -1)
    return F.transform(
        cells,
        lambda c: F.replace(F.replace(c, F.lit(_QUOTED_COMMA), F.lit(",")), F.lit(_ESCAPED), F.lit(_ESCAPE)),
    )


def cell(cells: Column, position: int) -> Column:
    """Cell at a 0-based position, null when the line is shorter."""
    return F.get(cells, position)


def strip_byte_order_mark(text: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
