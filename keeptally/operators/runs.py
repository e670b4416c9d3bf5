"""Runs of equal values along an order (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_runs(df: DataFrame, keys: list[str], order: list[Column], value: Column,
               out: str = "run_id") -> DataFrame:
    """Number maximal runs of consecutive rows with an equal ``value`` within each key.

    A run starts where the value differs from the previous row's; the running
    count of run starts is the run's number.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value).over(w)
    start = F.when(prev.isNull() | (prev != value), 1).otherwise(0)
    return (df.withColumn("_run_start", start)
            .withColumn(out, F.sum("_run_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_run_start"))
