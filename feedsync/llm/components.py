"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.tables import saved


def _neighbours(links: DataFrame) -> DataFrame:
    return links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour (or itself)."""
    both = _neighbours(links)
    hubs = both.groupBy("node").agg(F.min("other").alias("hub"))
    return (
        both.join(hubs, "node")
        .where("other > node")
        .select(F.least("node", "hub").alias("low"), F.col("other").alias("high"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours and itself to the smallest of them."""
    hubs = links.groupBy("high").agg(F.min("low").alias("hub"))
    handed = links.join(hubs, "high").where("low > hub").select(F.col("hub").alias("low"), F.col("low").alias("high"))
    return handed.union(hubs.select(F.col("hub").alias("low"), "high")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node that a link names.

    ``links`` has two columns of one orderable type, in any direction and
    with repeats; links with a NULL end and self-links are ignored. The
    component is the smallest node reachable. Each pass halves long chains,
    minima combine before they are shuffled, and a node with very many links
    is a skewed join that adaptive execution splits. Links are written to
    shared storage after each pass; only a count and a checksum reach the
    driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = saved(
        links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links"
    )
    before = _state(links)
    while before[0]:
        links = saved(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
