"""First (or last) row per key in an explicit load order.

Implemented as ``row_number() = 1``.  Spark keeps one row per key and task
before the shuffle, so a key holding a large share of all rows never lands
whole in one task, and columns that nothing reads later are not scanned.

That cut sorts all rows that a task reads.  Where keys repeat too seldom for it to
pay, as trade ids do, ``few_copies`` moves the rows first and sorts them after, one
shuffle partition at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          columns: Sequence[str] | None, direction, few_copies: bool = False) -> DataFrame:
    ordering = [c for c in order if c not in keys]
    carried = [c for c in (columns if columns is not None else df.columns)
               if c not in keys and c not in order]
    if not ordering:
        return df.select(*keys, *carried).dropDuplicates(list(keys))
    if few_copies:
        df = df.repartition(*keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[direction(c) for c in ordering]))
    return df.withColumn("_place", place).filter(F.col("_place") == 1).select(*keys, *ordering, *carried)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None, few_copies: bool = False) -> DataFrame:
    """One row per ``keys``: the first in ``order``.  Carries ``order`` and
    ``columns`` (default: all).

    ``order`` should tell a key's rows apart, as file and line number do.  Of rows
    that tie, any one is returned.  Set ``few_copies`` when no key holds many rows.
    """
    return _pick(df, keys, order, columns, F.asc, few_copies)


def last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the last in ``order``."""
    return _pick(df, keys, order, columns, F.desc)
