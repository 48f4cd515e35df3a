"""Column expressions shared by many operators.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string. Spaces and 'NA' are text, not blanks."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_empty(c: str | Column) -> Column:
    """Turn NULL text into ''."""
    return F.coalesce(col_(c), F.lit(""))


def usable(c: str | Column) -> Column:
    """A score that is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def threshold(c: str | Column, t: float = 0.5) -> Column:
    """1 where the score is strictly above ``t``; NULL and NaN give 0."""
    c = col_(c)
    return F.when(usable(c) & (c > F.lit(t)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_binary_flag(c: str | Column) -> Column:
    c = col_(c)
    return c.isNotNull() & c.isin(0, 1)


def seeded_hash_int(seed, *parts: str | Column) -> Column:
    """First eight hex digits of md5('seed:part1:part2...') as an integer in [0, 2^32).

    Every random draw in the library derives from this hash of the seed and the
    row's own key, so results do not depend on partitioning or on reruns.
    """
    pieces = [F.lit(str(seed))] + [col_(p).cast("string") for p in parts]
    text = F.concat_ws(":", *pieces)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_uniform(seed, *parts: str | Column) -> Column:
    """``u(seed, key)``: the seeded hash scaled to a double in [0, 1)."""
    return seeded_hash_int(seed, *parts) / F.lit(_TWO_32)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


# Characters Python's str.isspace() accepts: ASCII controls 9-13 and 28-31, U+0085 and
# the Unicode separators (category Z: U+0020, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000).
UNICODE_SPACE = r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0085}\p{Z}]"


def unicode_trim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (including U+3000 and U+00A0)."""
    ws = UNICODE_SPACE + "+"
    return F.regexp_replace(col_(c), rf"^{ws}|{ws}$", "")
