"""Jobs on the station lists delivered since the lookup was last loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsync.operators.merge import upsert
from feedsync.operators.stations import latest_stations, station_changes
from feedsync.plans.config import Inputs
from feedsync.session import fresh_run_folder
from feedsync.store import TableStore

DELIVERIES = "station_deliveries"
LOOKUP = "station_lookup"


def refresh_station_lookup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """station_lookup brought up to date from the delivered station lists.

    The new table is a new version in the store; the old one stays readable.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, store_dir or fresh_run_folder(spark, "stations"), inputs.seeds())
    return store.write(LOOKUP, upsert(store.read(LOOKUP), latest_stations(inputs.read(DELIVERIES)), ["stationcode"]))


def station_lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that moved, changed datum or county between station lists."""
    return station_changes(Inputs(spark, data_dir).read(DELIVERIES))
