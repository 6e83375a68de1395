"""Estimates that size a sync before running it.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
across partitions and are exact for small groups; quantiles use
``percentile_approx``, whose rank error is at most n / accuracy and which
always returns a value of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.operators.staging import stage_snapshot
from feedsync.plans.config import BENTHIC, CHEMISTRY_FEED, TARGETS, Inputs
from feedsync.plans.reports import _all_translated

# Sketch size (log2 of buckets): 2^12 gives about 1.6% relative error.
TAXA_SKETCH_LG_K = 12
# Feed keys size a merge; 2^16 buckets give about 0.4% relative error.
KEY_SKETCH_LG_K = 16
# Rank error of the quantiles is at most n / this.
QUANTILE_ACCURACY = 10_000


def key_fingerprint(keys: Sequence[str]) -> Column:
    """A 64-bit hash of a composite key in which NULL equals NULL and a NULL
    in one column never collides with a value moved to another."""
    parts = [F.col(k) for k in keys] + [F.col(k).isNull() for k in keys]
    return F.xxhash64(*parts)


def approx_distinct(column: Column, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_taxa_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct taxa per staged station code and sample year."""
    staged = stage_snapshot(Inputs(spark, data_dir).read(BENTHIC.table), number=False).rows
    return (
        staged.where(F.col("finalid").isNotNull())
        .groupBy("stationcode", F.year("sampledate").alias("sample_year"))
        .agg(approx_distinct(F.col("finalid"), TAXA_SKETCH_LG_K).cast("long").alias("est_taxa"))
    )


def approx_result_quantiles_by_analyte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and approximate quartiles and 95th percentile of staged
    chemistry results per analyte, fraction and unit."""
    staged = stage_snapshot(Inputs(spark, data_dir).read(CHEMISTRY_FEED.table), number=False).rows
    q = F.percentile_approx(F.col("result").cast("double"), [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    grouped = (
        staged.where(F.col("result").isNotNull())
        .groupBy("analytename", "fractionname", "unitname")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    )
    return grouped.select(
        "analytename", "fractionname", "unitname", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


def approx_distinct_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: translated rows (exact) and estimated distinct keys."""
    _, translated = _all_translated(spark, data_dir, number=False)
    frames = []
    for name, tr in translated.items():
        keys = list(TARGETS[name].keys)
        frames.append(
            tr.agg(
                F.count(F.lit(1)).cast("long").alias("translated_rows"),
                approx_distinct(key_fingerprint(keys), KEY_SKETCH_LG_K).cast("long").alias("est_keys"),
            ).select(F.lit(name).alias("target"), "translated_rows", "est_keys")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
