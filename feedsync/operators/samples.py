"""Summaries of biological samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = ("stationcode", "sampledate", "collectionmethodcode", "replicate")


def sample_metrics(
    rows: DataFrame, sample: Sequence[str] = SAMPLE, taxon: str = "finalid", count: str = "baresult"
) -> DataFrame:
    """One row per sample: ``total_count, taxa, dominant_taxon,
    dominant_share, shannon`` (natural logarithm).

    Counts of one taxon are added up; rows without a positive count are left
    out. The window holds one row per taxon of a sample.
    """
    taxa = (
        rows.where(F.col(count) > 0)
        .groupBy(*sample, F.col(taxon).alias("taxon"))
        .agg(F.sum(F.col(count).cast("long")).alias("n"))
    )
    shares = taxa.withColumn("total", F.sum("n").over(Window.partitionBy(*sample))).withColumn(
        "p", F.col("n") / F.col("total")
    )
    first = F.min(F.struct((-F.col("n")).alias("rank"), "taxon", "p"))
    return shares.groupBy(*sample).agg(
        F.max("total").alias("total_count"),
        F.count(F.lit(1)).alias("taxa"),
        first.getField("taxon").alias("dominant_taxon"),
        first.getField("p").alias("dominant_share"),
        (F.lit(0.0) - F.sum(F.col("p") * F.log("p"))).alias("shannon"),
    )
