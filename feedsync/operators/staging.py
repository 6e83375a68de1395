"""Staging: turn a raw yearly export into a typed, numbered staging table.

Staging keeps the export's rows as they are (copies and repeated keys
included) but drops folders before a cutoff year, lower-cases the column
names, coerces every column to one of four types, numbers the rows in read
order and sets aside rows whose text does not fit a staging column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.functions.casts import (
    STAGING_TEXT_LIMIT,
    over_limit,
    staging_value,
)
from feedsync.functions.folders import folder_year, year_in
from feedsync.operators.ids import write_numbered

# Columns that give an export's read order: folder, member file, row in file.
READ_ORDER = ("SnapshotFolder", "FileName", "FileRow")
DEFAULT_CUTOFF_YEAR = 2000


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values, types and rows are unchanged."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return df.toDF(*names)


def prune_years(df: DataFrame, cutoff: int = DEFAULT_CUTOFF_YEAR, folder: str = "SnapshotFolder") -> DataFrame:
    """Keep rows whose folder year is at least ``cutoff`` (the cutoff year kept)."""
    return keep_years(df, lambda year: year >= cutoff, folder)


def keep_years(df: DataFrame, wanted: Callable[[int], bool], folder: str = "SnapshotFolder") -> DataFrame:
    """Keep rows whose folder's year is ``wanted``.

    The folders' names are looked up first, which reads that column alone, so
    that the filter names them and a scan can skip all other folders' rows.
    Years are read from these few names, not from each row.
    """
    names = [name for (name,) in df.select(folder).distinct().collect() if name is not None]
    return df.where(F.col(folder).isin([name for name in names if wanted(year_in(name))]))


def folder_counts(df: DataFrame, cutoff: int | None = DEFAULT_CUTOFF_YEAR, folder: str = "SnapshotFolder") -> DataFrame:
    """Per folder: name, year and row count, for folders at or after ``cutoff``.

    Rows are counted per folder first, so the year is parsed once per folder.
    """
    counts = df.groupBy(F.col(folder).alias("snapshotfolder")).agg(F.count(F.lit(1)).alias("rows"))
    out = counts.select("snapshotfolder", folder_year(F.col("snapshotfolder")).alias("folder_year"), "rows")
    if cutoff is not None:
        out = out.where(F.col("folder_year") >= cutoff)
    return out


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def stage_types(df: DataFrame) -> DataFrame:
    """Coerce each column to its staging type and lower-case the names.

    Timestamps stay timestamps without zone, integers become ``int``, floating
    values become ``decimal(38,8)`` (NaN to NULL, infinity fails), and all
    else becomes text with empty strings as NULL.
    """
    return df.select(
        *[staging_value(f.name, f.dataType).alias(f.name.lower()) for f in df.schema.fields]
    )


@dataclass
class Staged:
    """Rows that fit staging, and rows set aside with their objectid."""

    rows: DataFrame
    quarantine: DataFrame


def numbered_rows(raw: DataFrame, cutoff: int | None = DEFAULT_CUTOFF_YEAR, number: bool = True, id_start: int = 0) -> DataFrame:
    """An export's rows from ``cutoff`` on with their staging types and, with
    ``number``, their objectid; rows with text too long to stage included.

    Numbered rows are written once. They are moved between tasks only if the
    export comes in so few parts that most tasks would have nothing to do."""
    typed = stage_types(prune_years(raw, cutoff) if cutoff is not None else raw)
    if not number:
        return typed
    # Read order first; rows tied on it (a row filed twice, possibly with
    # changed values) are ordered by their values, so ids are repeatable.
    first = [c.lower() for c in READ_ORDER]
    order = first + [c for c in typed.columns if c not in first]
    few = 2 * raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism
    return write_numbered(
        typed, order, "numbered", start=id_start, id_type="int", block_columns=len(first), in_place=not few
    )


def too_long(typed: DataFrame, text_limit: int = STAGING_TEXT_LIMIT) -> Column:
    """True for rows with a text that does not fit a staging column."""
    return over_limit(text_columns(typed), text_limit)


def set_aside(rows: DataFrame, text_limit: int = STAGING_TEXT_LIMIT) -> DataFrame:
    """Over-long rows as the quarantine keeps them."""
    return rows.withColumn("reason", F.lit(f"text over {text_limit} characters"))


def stage_snapshot(
    raw: DataFrame,
    cutoff: int | None = DEFAULT_CUTOFF_YEAR,
    text_limit: int = STAGING_TEXT_LIMIT,
    number: bool = True,
    id_start: int = 0,
) -> Staged:
    """Stage an export: prune years, type, number, and quarantine long text.

    ``objectid`` (int) is the 0-based position among the kept rows in read
    order. A row with any text longer than ``text_limit`` characters is not
    staged; it goes to the quarantine with its objectid. With ``number``
    false no id is added, for reports that only need typed rows;
    ``id_start`` offsets the ids, for exports staged in parts. Numbered rows
    are written once.
    """
    typed = numbered_rows(raw, cutoff, number, id_start)
    long = too_long(typed, text_limit)
    return Staged(typed.where(~long), set_aside(typed.where(long), text_limit))
