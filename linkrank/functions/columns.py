"""Column expressions: line cleaning, strict number parsing and reproducible random draws.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only: no sign, no spaces. Leading zeros are allowed ("0012" is 12).
UNSIGNED_INT_PATTERN = r"^[0-9]+\z"
# An optional minus sign, then digits (headers such as "-1." use it).
SIGNED_INT_PATTERN = r"^-?[0-9]+\z"
# A decimal number, exponent notation allowed ("9.8e-07", "0.5", ".5", "3").
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def clean_line(line: Column | str) -> Column:
    """Strip leading spaces and, at the end, spaces around one final carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(col, r"^ +", ""), r" *\r? *\z", "")


def decimal_long(text: Column, signed: bool = False) -> Column:
    """Parse a decimal integer that fits in a signed 64-bit value, else NULL.

    ``signed=False`` rejects any sign; overflow gives NULL rather than an error under ANSI mode.
    """
    pattern = SIGNED_INT_PATTERN if signed else UNSIGNED_INT_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def decimal_double(text: Column) -> Column:
    """Parse a decimal number (exponent notation allowed) to DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def walk_draws(seed: Column, round_: Column, walk: Column, hop: Column) -> tuple[Column, Column]:
    """Two independent uniform 32-bit draws for one hop of one walk.

    The md5 hex digest of the text ``seed:round:walk:hop`` is read as hex digits 1-8 (``u1``, the
    stop draw) and 9-16 (``u2``, the edge draw). The draws depend only on the four numbers, so a
    walk replays identically whatever the partitioning or retry.
    """
    digest = F.md5(F.concat_ws(":", seed.cast("string"), round_.cast("string"),
                               walk.cast("string"), hop.cast("string")))
    u1 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    u2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    return u1, u2
