"""Surrogate ids: gap-free numbering and the id high-water mark.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps. ``number_rows`` instead cuts the order into blocks of neighbouring
rows, counts the rows of each block, and adds the count of all earlier blocks
to each row's position within its own. Nothing is sampled, so ids are the same
however the input is split and however often a task runs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.session import fresh_run_folder

BLOCK_BITS = 17  # a block spans 2**17 values of its last number, such as rows of one file

_BLOCK = "__block"
_POS = "__pos"
_OFF = "__off"
_FILE = "__file"
_MIXED = "__mixed"


def _block(df: DataFrame, order: Sequence[str | Column], block_columns: int | None) -> Column:
    """The block of neighbouring rows that a row belongs to."""
    leading = [F.col(o) if isinstance(o, str) else o for o in order][:block_columns]
    if isinstance(df.select(leading[-1]).schema[0].dataType, T.IntegralType):
        leading[-1] = F.shiftright(leading[-1].cast("long"), BLOCK_BITS)
    return F.struct(*[c.alias(f"c{k}") for k, c in enumerate(leading)])


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "objectid",
    start: int | Column = 0,
    id_type: str = "bigint",
    block_columns: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 0-based position of the row in ``order``.

    Ids are gap-free and unique, and do not depend on how the input is split.
    Rows tied on the whole order get consecutive ids in either order, so the
    order should be total up to exact copies. An existing ``id_col`` is
    replaced; the new column comes first.

    The first ``block_columns`` columns of the order (all by default) tell the
    blocks apart; the last of them, if it is an integer, is cut into ranges.
    They should narrow rows down to a few, since each block is sorted in one
    task. The table of blocks is sent to every task, so that rows travel with
    one number for their block. The result is computed twice over: once for the
    blocks' counts, which read these columns only. Write it before reading it
    several times.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    same_in_block = (len(order) if block_columns is None else block_columns) - 1
    body = df.drop(id_col) if id_col in df.columns else df
    placed = body.withColumn(_BLOCK, _block(body, order, block_columns))
    earlier = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(_BLOCK)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(_BLOCK, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_OFF))
    )
    position = F.row_number().over(Window.partitionBy(_OFF).orderBy(*order_cols[same_in_block:])) - 1
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = placed.join(F.broadcast(offsets), _BLOCK).drop(_BLOCK).withColumn(_POS, position)
    new_id = (base.cast("long") + F.col(_OFF) + F.col(_POS)).cast(id_type).alias(id_col)
    return numbered.select(new_id, *[f"`{c}`" for c in body.columns])


def write_numbered(
    df: DataFrame,
    order: Sequence[str],
    purpose: str,
    id_col: str = "objectid",
    start: int = 0,
    id_type: str = "bigint",
    block_columns: int | None = None,
    in_place: bool = True,
) -> DataFrame:
    """Write ``df`` in a fresh folder and read it back with the ids that
    ``number_rows`` gives, which see for the arguments.

    Exports and staging tables lie in order already, so each task sorts and
    writes the rows it has: a block then lies in one file, or in pieces that
    follow each other, and a row's id is its place in the file plus a shift that
    is the same for the whole piece. Only blocks whose pieces overlap are
    gathered and written again. With ``in_place`` false every block is gathered
    first, which spreads rows that lie in few files over all tasks.
    """
    body = df.drop(id_col) if id_col in df.columns else df
    columns = [f"`{c}`" for c in body.columns]
    block = _block(body, order, block_columns)
    last = order[:block_columns][-1]
    folder = fresh_run_folder(df.sparkSession, purpose)

    def written(rows: DataFrame, part: str) -> DataFrame:
        rows.sortWithinPartitions(*order).write.parquet(f"{folder}/{part}")
        return _placed(df.sparkSession.read.parquet(f"{folder}/{part}"), block)

    placed = written(body if in_place else body.repartition(block), "rows")
    pieces = materialise(_pieces(placed, last), f"{purpose}-pieces")
    mixed = pieces.groupBy(_BLOCK).agg(F.max(_MIXED).alias(_MIXED)).where(_MIXED).select(_BLOCK)
    if not mixed.isEmpty():
        again = written(placed.join(F.broadcast(mixed), _BLOCK, "left_semi").select(*columns).repartition(block), "gathered")
        pieces = pieces.join(F.broadcast(mixed), _BLOCK, "left_anti").unionByName(_pieces(again, last))
        placed = _placed(df.sparkSession.read.parquet(f"{folder}/rows", f"{folder}/gathered"), block)
    earlier = Window.orderBy(_BLOCK, "__low").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(_BLOCK, _FILE, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias(_OFF))
    new_id = (F.lit(start).cast("long") + F.col(_OFF) + F.col(_POS)).cast(id_type).alias(id_col)
    return placed.join(F.broadcast(materialise(shifts, f"{purpose}-shifts")), [_BLOCK, _FILE]).select(new_id, *columns)


def _placed(written: DataFrame, block: Column) -> DataFrame:
    """Written rows with their block, their file and their place in it."""
    return written.select(
        "*", block.alias(_BLOCK), F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_POS)
    )


def _pieces(placed: DataFrame, last: str) -> DataFrame:
    """What each file holds of each block: rows, first place, and whether the
    range of ``last``, the order's last column that tells blocks apart, meets
    that of the piece before."""
    found = placed.groupBy(_BLOCK, _FILE).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"), F.min(last).alias("__low"), F.max(last).alias("__high")
    )
    before = Window.partitionBy(_BLOCK).orderBy("__low", "__high")
    apart = F.coalesce(F.lag("__high").over(before) < F.col("__low"), F.row_number().over(before) == 1)
    return found.withColumn(_MIXED, ~apart)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared work
    root and read it back, cutting its lineage: later reads see exactly the
    rows written, and read only the columns they need."""
    spark = df.sparkSession
    folder = fresh_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def max_id(df: DataFrame, id_col: str = "objectid") -> Column:
    """Aggregate: the largest non-NULL id, 0 when there is none."""
    return F.coalesce(F.max(F.col(id_col)).cast("long"), F.lit(0).cast("long"))


def id_high_water(
    target: DataFrame,
    registry: DataFrame,
    table_name: str,
    id_col: str = "objectid",
) -> DataFrame:
    """One row: ``table_name, max_objectid, floor, base``.

    ``floor`` is the registry's ``base_id`` (NULL when the table is not
    registered); ``base`` is the larger of the two, NULL when unregistered
    because such a table receives no new ids.
    """
    high = target.agg(max_id(target, id_col).alias("max_objectid")).withColumn(
        "table_name", F.lit(table_name)
    )
    floor = registry.where(F.col("table_name") == table_name).select(
        "table_name", F.col("base_id").cast("long").alias("floor")
    )
    return high.join(floor, "table_name", "left").select(
        "table_name",
        "max_objectid",
        "floor",
        F.when(F.col("floor").isNull(), F.lit(None).cast("long"))
        .otherwise(F.greatest("max_objectid", "floor"))
        .alias("base"),
    )


def id_base(target: DataFrame, registry: DataFrame, table_name: str) -> int | None:
    """The base for new ids of one target, or None when it has no counter.

    The result is a single scalar, read once per run.
    """
    row = id_high_water(target, registry, table_name).first()
    return None if row is None or row["base"] is None else int(row["base"])
