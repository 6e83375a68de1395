"""Shards along a Hilbert curve over document metadata.

Language, source and size are quantised to a grid; documents are sorted by
the position of their grid cell on a Hilbert curve and cut into runs. Each
shard then covers a compact block of the grid, so filters on any of the
dimensions skip most files.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.ranking import ROWS_PER_BUCKET, running_total
from feedsync.llm.tables import broadcast_if_small, documents, saved

GRID_BITS = 4
IDENTITY = ["doc_id", "text_crc32", "size", "source", "lang"]  # rows equal in these are interchangeable


def hilbert_index(point: tuple[int, ...], bits: int = GRID_BITS) -> int:
    """Position of a grid point on the Hilbert curve through all 2**bits cells per axis."""
    x, top = list(point), 1 << (bits - 1)
    level = top
    while level > 1:  # undo the rotations of each level, coarse to fine
        low = level - 1
        for axis in range(len(x)):
            if x[axis] & level:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[axis]) & low
                x[0] ^= swap
                x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = 0
    while top > 1:
        if x[-1] & top:
            flip ^= top - 1
        top >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def text_steps(rows: DataFrame, dimension: str, steps: int) -> DataFrame:
    """(value, step) for each text of a dimension: its place among all rows, in ``steps`` equal parts.

    Whole values are ranked, from their counts; their first bytes only deal
    them to tasks. A value goes where the middle of its rows lies.
    """
    value = F.col(f"`{dimension}`")
    start = F.coalesce(F.substring(F.encode(value, "UTF-8"), 1, 6), F.lit(b""))
    counts = rows.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n"), F.first(start).alias("start"))
    counts = saved(counts.withColumn("all", F.lit(0)), "values")
    total = counts.agg(F.sum("n")).first()[0] or 1
    middle = 2 * F.col("before") + F.col("n")
    return saved(running_total(counts, "all", "start", ["value"], "n").select("value", F.floor(middle * steps / (2 * total)).alias("step")), "steps")


def with_cells(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add __cell: the Hilbert index of each row's grid cell.

    Each dimension is cut so that cells follow the data: numbers at their
    approximate quantiles, texts by their rank. NULL goes to the first cell of
    its axis. Only the cut points reach the driver.
    """
    kinds = dict(rows.dtypes)
    steps = 1 << GRID_BITS
    shares = [k / steps for k in range(1, steps)]
    numbers = [d for d in dimensions if kinds[d] != "string"]
    cuts = {}
    if numbers:
        quantiles = [F.percentile_approx(F.col(f"`{d}`").cast("double"), shares, 1000).alias(f"c{k}") for k, d in enumerate(numbers)]
        cuts = dict(zip(numbers, rows.agg(*quantiles).first()))
    placed, cell = rows, F.lit(0)
    for k, d in enumerate(dimensions):
        if d in cuts:
            number = F.col(f"`{d}`").cast("double")
            step = sum((F.when(number > edge, 1).otherwise(0) for edge in cuts[d] or []), F.lit(0))
        else:
            found = text_steps(rows, d, steps).toDF(f"__value{k}", f"__step{k}")
            placed = placed.join(broadcast_if_small(found), F.col(f"`{d}`") == F.col(f"__value{k}"), "left")
            step = F.coalesce(f"__step{k}", F.lit(0))
        cell = cell * steps + step
    curve = ",".join(str(hilbert_index(point)) for point in product(range(steps), repeat=len(dimensions)))
    return placed.select(*[f"`{c}`" for c in rows.columns], F.get(F.expr(f"array({curve})"), cell.cast("int")).alias("__cell"))


def place(rows: DataFrame, dimensions: list[str], identity: list[str], shards: int = 8) -> DataFrame:
    """Add shard and slot: equal runs along the curve, row counts at most one apart.

    Slots count from 0 within a shard. ``identity`` names the columns that
    order rows within a cell; rows equal in all of them are interchangeable.
    A cell with many rows is split by a hash, so no task sorts a whole cell.
    ``rows`` should be a narrow, written table. No rows give no shards.
    """
    placed = saved(with_cells(rows, dimensions), "curve")
    cells = placed.groupBy("__cell").agg(F.ceil(F.count("*") / ROWS_PER_BUCKET).alias("__parts"))
    spread = F.pmod(F.xxhash64(*identity), F.col("__parts"))
    ordered = running_total(
        placed.join(cells, "__cell").select(
            *rows.columns, F.lit(0).alias("__all"), F.struct("__cell", spread.alias("part")).alias("__bucket"), F.lit(1).alias("__one")
        ),
        "__all", "__bucket", identity, "__one",
    )
    total = placed.count()
    shard = F.expr(f"before * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard.cast("int")).select(
        *rows.columns, "shard", (F.col("before") - first).cast("long").alias("slot")
    )


def text_measures() -> tuple[Column, Column]:
    """Size of the text in bytes plus one, and its CRC-32; NULL counts as empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return F.octet_length(text).cast("long") + 1, F.crc32(text)


def measured(docs: DataFrame) -> DataFrame:
    """Narrow rows for placement: ids, metadata, size in bytes plus one, and CRC-32 of the text."""
    size, crc = text_measures()
    return docs.select("doc_id", "lang", "source", size.alias("size"), crc.alias("text_crc32"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, along lang, source and size.

    One row per row of ``docs``: doc_id, lang, source, size, text_crc32, shard,
    slot. NULL texts have size 1 and the CRC of an empty text; repeated rows
    get slots of their own.
    """
    rows = saved(measured(docs), "measured")
    return place(rows, ["lang", "source", "size"], IDENTITY, shards)


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with size, text_crc32, shard and slot, which replace columns of those names.

    Rows are dealt and sorted by shard and slot, so each file written from the
    result holds a run of the curve. Texts are shuffled twice, to meet their
    places and to get into this order; placement itself moves only ids and
    metadata.
    """
    rows = saved(measured(docs), "measured")
    places = place(rows, ["lang", "source", "size"], IDENTITY, shards)
    added = ["size", "text_crc32", "shard", "slot"]
    plain = docs.drop(*added)
    size, crc = text_measures()
    key = F.struct("doc_id", crc.alias("text_crc32"), size.alias("size"), "source", "lang").alias("__key")
    # Rows that share a key are numbered on both sides; a fixed order keeps the numbers when a task is run again.
    content = F.xxhash64(*[f"`{name}`" for name, kind in plain.dtypes if "map<" not in kind])
    texts = plain.select(key, *[f"`{c}`" for c in plain.columns]).withColumn(
        "__copy", F.row_number().over(Window.partitionBy("__key").orderBy(content))
    )
    places = places.select(F.struct(*IDENTITY).alias("__key"), *added).withColumn(
        "__copy", F.row_number().over(Window.partitionBy("__key").orderBy("shard", "slot"))
    )
    placed = texts.join(places, ["__key", "__copy"]).drop("__key", "__copy")
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents table with equal row counts."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
