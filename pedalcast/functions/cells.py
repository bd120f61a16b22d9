"""Split a line of a semicolon-delimited file into cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.functions.text import trim_whitespace

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CELL = r'\s*+"(?:[^"]++|"")*+"\s*+'
_VALID_CELL = rf'(?:{_QUOTED_CELL}|[^;"]*+)'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to UTF-8 files."""
    without_bom = F.substr(line, F.lit(2))
    return F.when(line.startswith(BYTE_ORDER_MARK), without_bom).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return line.rlike(r"\A\s*+\z")


def has_bad_quotes(line: Column) -> Column:
    """Check for an unclosed quote, a quote in an unquoted cell, or text after a closing quote."""
    return line.contains('"') & ~line.rlike(rf"\A{_VALID_CELL}(?:;{_VALID_CELL})*+\z")


def split_cells(line: Column) -> Column:
    """Split the line into trimmed, unquoted cells. Malformed quotes are kept as literal text."""
    pattern = F.lit(rf"({_QUOTED_CELL}|[^;]*+);")
    cells = F.regexp_extract_all(F.concat(line, F.lit(";")), pattern, 1)
    # Fast path: most lines have no quotes or padded cells and need no per-cell processing.
    is_simple = ~line.rlike(r'"|\s;|;\s')
    return F.when(is_simple, F.split(trim_whitespace(line), ";")).otherwise(
        F.transform(cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    text = trim_whitespace(cell)
    unescaped = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.rlike(rf"\A{_QUOTED_CELL}\z"), trim_whitespace(unescaped)
    ).otherwise(text)
