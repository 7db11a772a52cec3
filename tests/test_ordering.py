"""Positions and running figures over range-partitioned rows."""

import pytest
from pyspark.sql import functions as F

from regmarket.operators import ordering


def test_running_figures(spark):
    rows = [(n * 7 % 1000, n % 13) for n in range(1000)]
    frame = spark.createDataFrame(rows, "place int, value int").repartition(5)
    values = [value for _, value in sorted(rows)]
    totals = ordering.running_total(frame, [F.col("place")], "value", "total").orderBy("place").collect()
    assert [row.total for row in totals] == [sum(values[:n]) for n in range(1000)]
    most = ordering.running_max(frame, [F.col("place").desc()], "value", "most").orderBy(F.desc("place")).collect()
    assert [row.most for row in most] == [max(values[::-1][:n], default=None) for n in range(1000)]
