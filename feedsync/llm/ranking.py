"""Positions and running totals in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``bucket``, then by ``order``. Only one row per bucket
    is summed up in sequence; rows are sorted within their bucket, so buckets
    should be small. ``group`` and ``bucket`` must not hold NULL. ``rows`` is
    read twice and must be the same both times.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, bucket)
        .agg(F.sum(value).alias("__sum"))
        .select(group, bucket, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, [group, bucket])
        .withColumn("before", F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__offset")
    )
