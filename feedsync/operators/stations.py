"""Delivered station lists: one row per station, the latest state, and drift.

A delivery date names one full station list. Codes in the lists come with
stray spaces and mixed case, a list can name a station more than once, and
NaN or empty text stands for a missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attributes in the order that decides between several rows of one station.
PLACE = ("countyname", "datum", "latitude", "longitude")
ATTRIBUTES = PLACE + ("stationname", "watershed", "landuse")


def _known(name: str, dtype: T.DataType) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(dtype, T.StringType):
        return F.when(col != "", col)
    return col


def station_lists(deliveries: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per station and list: ``stationcode, deliverydate, attributes``.

    Codes are trimmed and upper-cased; rows without one are skipped. Of several
    rows the one that sorts first by ``attributes`` stays, NULLs first.
    """
    types = {f.name.lower(): (f.name, f.dataType) for f in deliveries.schema.fields}
    rows = deliveries.select(
        F.upper(F.trim(F.col("StationCode"))).alias("stationcode"),
        F.col("DeliveryDate").alias("deliverydate"),
        F.struct(*[_known(*types[a]).alias(a) for a in attributes]).alias("row"),
    ).where(F.col("stationcode") != "")
    return (
        rows.groupBy("stationcode", "deliverydate")
        .agg(F.min("row").alias("row"))
        .select("stationcode", "deliverydate", "row.*")
    )


def latest_stations(deliveries: DataFrame) -> DataFrame:
    """Each station as the latest list that names it has it."""
    lists = station_lists(deliveries)
    newest = F.max_by(F.struct(*ATTRIBUTES), "deliverydate").alias("row")
    return lists.groupBy("stationcode").agg(newest).select("stationcode", "row.*")


def station_changes(deliveries: DataFrame) -> DataFrame:
    """Stations whose county, datum or coordinates differ from the latest
    earlier list that names them, with old and new values.

    The window holds one row per list for a station, so it stays small
    however often a list repeats a station.
    """
    lists = station_lists(deliveries, PLACE)
    by_date = Window.partitionBy("stationcode").orderBy("deliverydate")
    pairs = lists.select(
        "stationcode",
        "deliverydate",
        F.lag("deliverydate").over(by_date).alias("previous_date"),
        F.lag(F.struct(*PLACE)).over(by_date).alias("old"),
        F.struct(*PLACE).alias("new"),
    )
    values = [F.col(f"{side}.{a}").alias(f"{side}_{a}") for a in PLACE for side in ("old", "new")]
    return pairs.where(F.col("previous_date").isNotNull() & (F.col("old") != F.col("new"))).select(
        "stationcode", "deliverydate", "previous_date", *values
    )
