"""Data-quality profiles of raw exports and targets.

Every profile aggregates in one pass with partial (map-side) aggregation,
then reshapes the small aggregated result; no raw row is moved whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.functions.casts import is_floating
from feedsync.functions.folders import folder_year


def _q(name: str) -> str:
    return f"`{name}`"


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: rows, NULLs, empty strings ('' only) and NaN (floating
    columns only). One aggregation over the table, unpivoted afterwards."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(_q(f.name))
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        empty = F.count(F.when(c == "", 1)) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        aggs.append(empty.alias(f"e{i}"))
        nan = F.count(F.when(F.isnan(c), 1)) if is_floating(f.dataType) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"x{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("nulls"),
            F.col(f"e{i}").cast("long").alias("empty"),
            F.col(f"x{i}").cast("long").alias("nan"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    long = wide.select(F.col("__rows").cast("long").alias("rows"), F.explode(F.array(*entries)).alias("p"))
    return long.select(
        F.lit(dataset).alias("dataset"), "p.column_name", "rows", "p.nulls", "p.empty", "p.nan"
    )


def long_texts(
    df: DataFrame,
    dataset: str,
    limit: int,
    id_columns: Sequence[str] = ("SnapshotFolder", "FileName", "FileRow"),
) -> DataFrame:
    """One row per (row id, text column) whose value exceeds ``limit``
    characters; exact copies give one row."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    hits = [
        F.when(F.length(F.col(_q(c))) > limit, F.struct(F.lit(c).alias("column_name"), F.length(F.col(_q(c))).alias("length")))
        for c in text_cols
    ]
    exploded = df.select(
        *[F.col(_q(c)) for c in id_columns],
        F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("h"),
    )
    grouped = exploded.groupBy(*[F.col(_q(c)) for c in id_columns], F.col("h.column_name")).agg(
        F.max("h.length").cast("int").alias("length")
    )
    return grouped.select(
        F.lit(dataset).alias("dataset"),
        *[F.col(_q(c)).alias(c.lower()) for c in id_columns],
        "column_name",
        "length",
    )


def late_rows(df: DataFrame, dataset: str, folder: str = "SnapshotFolder", date: str = "SampleDate") -> DataFrame:
    """Per folder: rows, rows whose sample year is before the folder year,
    and the largest such lag in years (0 if none)."""
    per_year = df.groupBy(F.col(folder).alias("snapshotfolder"), F.year(date).alias("sample_year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    lag = folder_year(F.col("snapshotfolder")) - F.col("sample_year")
    return per_year.groupBy("snapshotfolder").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(lag > 0, F.col("n"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_years"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def lookup_misses(df: DataFrame, column: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Values of ``column`` with no exact match in the lookup, with row
    counts; NULL is its own value. Values are counted before the anti join,
    so the join sees one row per distinct value."""
    counts = df.groupBy(F.col(_q(column)).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    keys = lookup.select(F.col(_q(lookup_key)).alias("value")).distinct()
    return counts.join(keys, "value", "left_anti")


def key_checks(df: DataFrame, target: str, keys: Sequence[str], id_col: str = "objectid") -> DataFrame:
    """Rows with a NULL key column, rows beyond the first per key, NULL ids
    and rows beyond the first per (non-NULL) id; all four always present."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(_q(k)).isNull()
    per_key = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    per_id = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        df.agg(F.lit("null_key").alias("check"), F.count(F.when(any_null, 1)).alias("rows")),
        per_key.agg(F.lit("repeated_key").alias("check"), F.sum(F.col("n") - 1).alias("rows")),
        df.agg(F.lit("null_objectid").alias("check"), F.count(F.when(F.col(id_col).isNull(), 1)).alias("rows")),
        per_id.agg(F.lit("repeated_objectid").alias("check"), F.sum(F.col("n") - 1).alias("rows")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        F.lit(target).alias("target"), "check", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "target") -> DataFrame:
    """Stack frames with the same columns, each tagged with its name."""
    out = None
    for name, frame in frames.items():
        tagged = frame.select(F.lit(name).alias(tag), *[F.col(_q(c)) for c in frame.columns])
        out = tagged if out is None else out.unionByName(tagged)
    return out
