"""Indicator encoding, crosses, column alignment and feature assembly.

Indicator levels are declared (or learned once and stored), never taken from
the rows being transformed, so training and scoring tables get the same
columns. All encodings are projections: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of


def indicator(c: str | Column, level) -> Column:
    """1 when the value equals ``level`` exactly, else 0 (NULL gives 0)."""
    return F.coalesce((col_of(c) == F.lit(level)).cast("int"), F.lit(0))


def null_indicator(c: str | Column) -> Column:
    return col_of(c).isNull().cast("int")


def indicator_columns(c: str | Column, levels: Iterable, prefix: str,
                      null_level: bool = False, sep: str = "_") -> dict[str, Column]:
    """``<prefix>_<level>`` for each declared level, plus ``<prefix>_nan`` if asked."""
    out = {f"{prefix}{sep}{level}": indicator(c, level) for level in levels}
    if null_level:
        out[f"{prefix}{sep}nan"] = null_indicator(c)
    return out


def cross_indicator_columns(left: str | Column, right: str | Column,
                            pairs: Sequence[tuple]) -> dict[str, Column]:
    """Unprefixed cross indicators: column ``<l>_<r>`` is 1 when left is ``l``
    and right is ``r``. A NULL on either side gives 0 for the whole family."""
    out = {}
    for lval, rval, name in pairs:
        cond = (col_of(left) == F.lit(lval)) & (col_of(right) == F.lit(rval))
        out[name] = F.coalesce(cond.cast("int"), F.lit(0))
    return out


def assemble_array(columns: Sequence[str | Column], fill: float = 0.0) -> Column:
    """Dense ``ARRAY<DOUBLE>`` in the given order; booleans count as 0/1 and
    missing values (NULL or NaN) become ``fill``."""
    items = []
    for c in columns:
        v = col_of(c).cast("double")
        items.append(F.when(v.isNull() | F.isnan(v), F.lit(fill)).otherwise(v))
    return F.array(*items)
