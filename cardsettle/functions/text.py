"""Column expressions for fixed-width text: cutting, stripping, padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that Python's str.strip removes from Latin-1 text: tab to CR,
# hex 1C to 20, 85 and A0.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Line breaks of a statement: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# An unsigned number with at most one dot.
MONEY_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def cut(line: Column, pos: int, length: int) -> Column:
    """Characters ``pos`` to ``pos + length - 1`` (1-based); a cut past the
    end of the line keeps what is present, possibly ''."""
    return F.substring(line, pos, length)


def strip(c: Column) -> Column:
    """Remove surrounding whitespace as Python's ``str.strip`` does."""
    return F.btrim(c, F.lit(WHITESPACE))


def zfill(c: Column, width: int) -> Column:
    """Left-pad with '0' to ``width``; blank becomes all zeros."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def implied_decimal(c: Column) -> Column:
    """Money text of only digits, at least three, gets a '.' before its last
    two digits; any other text is kept as it is."""
    n = F.length(c)
    return F.when(
        c.rlike(r"^[0-9]{3,}$"),
        F.concat(F.substring(c, F.lit(1), n - 2), F.lit("."), F.substring(c, -2, 2)),
    ).otherwise(c)


def digits(c: Column, n: int | None = None) -> Column:
    """True when ``c`` is exactly ``n`` ASCII digits (any number if None)."""
    pattern = r"^[0-9]+$" if n is None else rf"^[0-9]{{{n}}}$"
    return F.coalesce(c.rlike(pattern), F.lit(False))


def split_lines(text: Column) -> Column:
    """Lines of a decoded file: CRLF, CR and LF each end a line, and a final
    line break does not start an empty last line (so '' gives no lines)."""
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def decode_latin1(content: Column) -> Column:
    """Decode Latin-1 bytes; each byte is one character, so character
    positions equal byte positions."""
    return F.decode(content, "ISO-8859-1")


def yyyymmdd(c: Column) -> Column:
    """A real calendar date written as 8 digits yyyyMMdd, else null."""
    return F.when(digits(c, 8), F.try_to_date(c, "yyyyMMdd"))
