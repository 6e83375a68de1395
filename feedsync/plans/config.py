"""The feeds, targets and routes a sync run knows about.

Target keys are declared here because Spark's catalog keeps no primary keys.
Routes say which translated rows reach a target: benthic rows split between
the invertebrate taxonomy table and the algae table by the collection method
name looked up for their method code; habitat and chemistry have one route
each and no filter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedsync.operators.crosswalk import Join


@dataclass(frozen=True)
class Target:
    """A shared table. ``dated`` is the key column whose year tells in which
    part of the stored table a row lies."""

    name: str
    keys: tuple[str, ...]
    dated: str = "sampledate"


@dataclass(frozen=True)
class Route:
    """Which translated rows reach ``target``: ``conditions`` on source
    columns, and the lookup ``joins`` those conditions need."""

    target: str
    conditions: dict | None = None
    joins: tuple[Join, ...] = ()


@dataclass(frozen=True)
class Dataset:
    name: str
    table: str
    routes: tuple[Route, ...]
    lookups: tuple[str, ...] = field(default=("method_lookup", "station_lookup"))


TAXONOMY = Target(
    "unified_taxonomy",
    ("stationcode", "sampledate", "collectionmethodcode", "replicate", "finalid", "lifestagecode"),
)
ALGAE = Target(
    "unified_algae",
    ("stationcode", "sampledate", "collectionmethodcode", "replicate", "sampletypecode", "finalid"),
)
PHAB = Target("unified_phab", ("stationcode", "sampledate", "analytename", "locationcode", "replicate"))
CHEMISTRY = Target(
    "unified_chemistry",
    ("stationcode", "sampledate", "matrixname", "analytename", "fractionname", "replicate"),
)
TARGETS = {t.name: t for t in (TAXONOMY, ALGAE, PHAB, CHEMISTRY)}

# Collection method names routed to the invertebrate taxonomy target.
TAXONOMY_METHODS = ("BMI_RWB", "BMI_RWB_MCM", "BMI_TRC", "BMI_SNARL", "BMI_CSBP_Comp", "BMI_CSBP_Trans")
# Collection method names routed to the algae target.
ALGAE_METHODS = ("Algae_EMAP", "Algae_RWB", "Algae_SWAMP", "Algae_Regional")

METHOD_NAME = "method_lookup.collectionmethodname"

# The route filters test the method name looked up for the staged code.
METHOD_JOIN = Join("method_lookup", "benthic_snapshot", (("collectionmethodcode", "collectionmethodcode"),))

TAXONOMY_ROUTE = Route(TAXONOMY.name, {METHOD_NAME: list(TAXONOMY_METHODS)}, (METHOD_JOIN,))
ALGAE_ROUTE = Route(ALGAE.name, {METHOD_NAME: list(ALGAE_METHODS)}, (METHOD_JOIN,))
PHAB_ROUTE = Route(PHAB.name)
CHEMISTRY_ROUTE = Route(CHEMISTRY.name)

BENTHIC = Dataset("benthic", "benthic_snapshot", (TAXONOMY_ROUTE, ALGAE_ROUTE))
HABITAT = Dataset("habitat", "habitat_snapshot", (PHAB_ROUTE,))
CHEMISTRY_FEED = Dataset("chemistry", "chemistry_snapshot", (CHEMISTRY_ROUTE,))
DATASETS = {d.name: d for d in (BENTHIC, HABITAT, CHEMISTRY_FEED)}

# Updates touch only target rows the feed owns.
FEED_GUARD = {"record_origin": "FEED"}

RULES_TABLE = "xwalk_rules"
REGISTRY_TABLE = "id_registry"
LOOKUP_TABLES = ("method_lookup", "station_lookup")


class Inputs:
    """Tables of one feed delivery, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def seeds(self) -> dict[str, str]:
        """Lookups, rules, registry and targets a run starts from."""
        names = list(LOOKUP_TABLES) + [RULES_TABLE, REGISTRY_TABLE] + list(TARGETS)
        return {n: self.path(n) for n in names}
