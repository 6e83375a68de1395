"""Primary-key work: one row per key, repeated keys, NULL keys.

Keys compare after the casts, and NULL equals NULL for grouping. All three
operators aggregate per key before they move whole rows, so a key that holds
a large share of the rows is combined map-side instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_col: str | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order`` (ascending).

    Implemented as ``min(struct(order..., rest...))`` per key, which Spark
    aggregates partially before the shuffle. ``order`` should make rows of a
    key distinct; ties fall to the other columns, so the survivor is always
    the same row. ``rows_col`` names a column for the number of rows of the key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(_q(c)) for c in list(order) + rest]).alias("__row")
    counted = [F.count(F.lit(1)).alias(rows_col)] if rows_col else []
    best = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(F.min(packed).alias("__row"), *counted)
    columns = [F.col(_q(c)) if c in keys else F.col(f"__row.{_q(c)}") for c in df.columns]
    return best.select(*columns, *([rows_col] if rows_col else []))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (NULLs grouped together)."""
    return df.groupBy(*[F.col(_q(k)) for k in keys]).agg(F.count(F.lit(1)).alias("count"))


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once, with ``count`` of its key.

    Counts are aggregated first; only repeated keys are joined back to the
    rows, and adaptive execution splits a skewed key on the row side.
    """
    repeated = key_counts(df, keys).where(F.col("count") > 1)
    left = df.alias("__l")
    right = repeated.alias("__r")
    cond = None
    for k in keys:
        test = F.col(f"__l.{_q(k)}").eqNullSafe(F.col(f"__r.{_q(k)}"))
        cond = test if cond is None else cond & test
    joined = left.join(right, cond, "inner")
    return joined.select(*[F.col(f"__l.{_q(c)}") for c in df.columns], F.col("__r.count"))


def any_null(keys: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(_q(k)).isNull()
    return out


def null_key_columns(keys: Sequence[str]) -> Column:
    """Comma-separated names of the NULL key columns, in key order."""
    return F.concat_ws(",", *[F.when(F.col(_q(k)).isNull(), F.lit(k)) for k in keys])


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that can be merged, and rows with a NULL key column."""
    flag = any_null(keys)
    return df.where(~flag), df.where(flag)


def key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys, repeated keys, rows sharing a repeated key."""
    counts = key_counts(df, keys)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("translated_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count(F.when(F.col("count") > 1, 1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias("rows_in_repeats"),
    )
