"""Global row numbers and running totals over a sorted table of any size.

A window without partitions would gather every row in one task. Here the rows
are dealt to tasks by ranges of the sort key, numbered inside their range, and
written once to a checkpoint; the ranges' sizes and the output both come from
that one copy, so they cannot disagree even if the ranges are drawn anew when
the plan runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmarket.session import checkpoint_root

_PART, _PLACE, _BEFORE = "_range", "_place", "_before"


def number_rows(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the row's position, from 1, in the order of ``order_by``.

    Rows that tie on every key are numbered in an arbitrary but fixed order.
    """
    placed = _placed(df, order_by)
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("size"))
    return (_with_earlier(placed, sizes)
            .withColumn(name, F.col(_BEFORE) + F.col(_PLACE) + 1)
            .drop(_PART, _PLACE, _BEFORE))


def running_total(df: DataFrame, order_by: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all earlier rows, 0 for the first."""
    placed = _placed(df, order_by)
    sizes = placed.groupBy(_PART).agg(F.sum(value).alias("size"))
    earlier = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    return (_with_earlier(placed.withColumn(_PLACE, F.coalesce(F.sum(value).over(earlier), F.lit(0))), sizes)
            .withColumn(name, F.col(_BEFORE) + F.col(_PLACE))
            .drop(_PART, _PLACE, _BEFORE))


def running_max(df: DataFrame, order_by: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the greatest ``value`` among all earlier rows, NULL for the first."""
    placed = _placed(df, order_by)
    earlier = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(_PART).agg(F.max(value).alias("most")).select(_PART, F.max("most").over(ranges).alias(_BEFORE))
    return (placed.withColumn(_PLACE, F.max(value).over(earlier)).join(F.broadcast(before), _PART)
            .withColumn(name, F.greatest(_BEFORE, _PLACE)).drop(_PART, _PLACE, _BEFORE))


def _placed(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """The sorted rows with the number of their range and their place in it, written once."""
    checkpoint_root(df.sparkSession)
    row_id = F.monotonically_increasing_id()
    return (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
            .withColumn(_PLACE, row_id)
            .withColumn(_PART, F.shiftright(_PLACE, 33))
            .withColumn(_PLACE, F.col(_PLACE).bitwiseAND((1 << 33) - 1))
            .checkpoint())


def _with_earlier(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds the total of all earlier ranges; ``sizes`` has one row per shuffle partition."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(_PART, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(_BEFORE))
    return placed.join(F.broadcast(before), _PART)
