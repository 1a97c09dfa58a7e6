"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_map(c: Column | str, yes: str, no: str) -> Column:
    """``yes`` -> 1, ``no`` -> 0, anything else (other case, spaces, NULL) -> NULL."""
    x = col(c)
    return F.when(x == F.lit(yes), F.lit(1)).when(x == F.lit(no), F.lit(0)).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """A ratio of totals that reads a zero or missing denominator as 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def percent_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``; NULL when an input is NULL or ``den`` is 0."""
    return safe_ratio(num, den) * F.lit(100.0)


def comparison_flag(a: Column | str, b: Column | str) -> Column:
    """``a > b``, false (never NULL) when either side is missing."""
    return F.coalesce(col(a) > col(b), F.lit(False))


def days_to_years(c: Column | str) -> Column:
    """A negative day offset as positive years."""
    return col(c).cast("double") / F.lit(-365.0)


def replace_infinite(c: Column | str, value: float = 0.0) -> Column:
    """Replace +/- infinity by ``value``; NULL stays NULL."""
    x = col(c)
    return F.when(F.abs(x) == F.lit(float("inf")), F.lit(value)).otherwise(x)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def split_hash(key: Column | str, seed: int) -> Column:
    """First eight hex digits of ``md5('<seed>:<key>')`` as an unsigned integer.

    Depends only on the key and the seed, so splits are stable under any row
    order or partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_holdout(key: Column | str, seed: int, fraction: float = 0.2) -> Column:
    """True for the ``fraction`` of keys whose hash falls in the low range."""
    return split_hash(key, seed).cast("double") < F.lit(fraction * TWO_POW_32)


def value_as_text(c: Column | str) -> Column:
    """A value as Spark casts it to text (0.0 for doubles, 0 for integers)."""
    return col(c).cast("string")
