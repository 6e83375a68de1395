"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Vectors are rotated at random and reduced to the signs of their coordinates.
Pairs that agree in all signs of some band are candidates. For each, the code
of one vector and its stored correction factor give an unbiased estimate of
the cosine with an error bound; only pairs whose upper bound reaches the
threshold are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.components import connected_components
from feedsync.llm.tables import saved
from feedsync.session import ship_package

MISSED = 1e-5  # chance that a pair right at the threshold shares no band
SPREAD = 6.0  # standard deviations in the bound of an estimate


def rotations(size: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random rotations of ``size`` dimensions, one above the other."""
    random = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(count)])


def band_plan(rows: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """(bits, bands): bands so wide that few unlike vectors meet, and enough of them to lose no pair."""
    bits = max(8, math.ceil(math.log2(max(rows, 2))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(places, unit vectors) of those non-empty arrays of one length that have a direction."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = flat.reshape(len(column), sizes[0]) if len(sizes) else flat.reshape(0, 1)
    largest = np.abs(matrix).max(axis=1, initial=0)
    places = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    scaled = matrix[places] / largest[places, None]
    return places, scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def encode(classes: DataFrame, bits: int, bands: int) -> DataFrame:
    """Add to each vector its sign code, the code's correction factor, and a bucket per band.

    The factor is the inner product of the unit vector with its own code.
    Vectors without a direction are left out. Only vectors of equal length and
    label share buckets.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                places, unit = unit_vectors(part.column("embedding"))
                size = int(size)
                if size not in turns:
                    turns[size] = rotations(size, -(-bits * bands // size))
                turned = unit @ turns[size].T
                signs = turned > 0
                factor = np.abs(turned[:, :size]).sum(axis=1) / math.sqrt(size)
                powers = np.int64(1) << np.arange(bits, dtype=np.int64)
                keys = signs[:, : bits * bands].reshape(-1, bands, bits) @ powers
                part = part.take(pa.array(places))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), part.column("label"), pa.array([size] * len(places), pa.int32()),
                        pa.array([row.tobytes() for row in np.packbits(signs[:, :size], axis=1)], pa.binary()),
                        pa.array(factor), pa.array(list(keys), pa.list_(pa.int64())),
                    ],
                    ["id", "label", "size", "code", "factor", "keys"],
                )

    kinds = dict(classes.dtypes)
    filled = classes.where(F.size("embedding") > 0).where(~F.exists("embedding", lambda x: x.isNull()))
    coded = filled.select("id", "label", "embedding").mapInArrow(
        compute, f"id {kinds['id']}, label {kinds['label']}, size int, code binary, factor double, keys array<long>"
    )
    return coded.select("id", "code", "factor", "label", "size", F.posexplode("keys").alias("band", "key")).select(
        F.xxhash64("label", "size", "band", "key").alias("bucket"), "id", "code", "factor"
    )


def estimated(pairs: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, code, factor, b, other) whose cosine may reach ``threshold``.

    The sign code of a, divided by its factor, estimates the inner product of a
    with ``other``, the vector of b, without bias.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("other").value_lengths().to_numpy(zero_copy_only=False)
            for size in map(int, np.unique(sizes)):
                part = batch.filter(pa.array(sizes == size))
                _, unit = unit_vectors(part.column("other"))
                code = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(part), -1)
                signs = np.unpackbits(code, axis=1, count=size) * 2.0 - 1
                factor = part.column("factor").to_numpy()
                estimate = (signs * (unit @ rotations(size, 1).T)).sum(axis=1) / math.sqrt(size) / factor
                error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
                # The error is that of the part of b across a, whose length the threshold bounds.
                across = math.sqrt(1 - threshold**2)
                close = estimate + SPREAD * error * across + 1e-9 >= threshold
                yield part.filter(pa.array(close)).select(["a", "b", "other"])

    kinds = dict(pairs.dtypes)
    return pairs.mapInArrow(compute, f"a {kinds['a']}, b {kinds['b']}, other {kinds['other']}")


def exact_links(pairs: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose vectors ``one`` and ``other`` have a cosine of at least ``threshold``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("other").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cosine = (unit_vectors(part.column("one"))[1] * unit_vectors(part.column("other"))[1]).sum(axis=1)
                yield part.filter(pa.array(cosine >= threshold)).select(["a", "b"])

    kinds = dict(pairs.dtypes)
    return pairs.mapInArrow(compute, f"a {kinds['a']}, b {kinds['b']}")


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable, itself
    included) and kept (vec_id is that id). Every link found is exact; one
    right at the threshold is missed with a chance of ``MISSED``. Equal vectors
    are compared as one and counted as many. Vectors that are NULL, empty or
    zero, hold a NULL or non-finite component, or have no label link with
    nothing.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("same"))
    classes = saved(
        rows.where("label is not null and vec_id is not null").groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        ),
        "vectors",
    )
    coded = saved(encode(classes, *band_plan(classes.count(), threshold)), "codes")
    other = coded.select("bucket", F.col("id").alias("b"))
    near = coded.withColumnRenamed("id", "a").join(other, "bucket").where("a < b").dropDuplicates(["a", "b"])
    exact = classes.select(F.col("id"), F.col("embedding"))
    likely = estimated(
        near.join(exact.toDF("b", "other"), "b").select("a", "code", "factor", "b", "other"), threshold
    )
    links = saved(exact_links(likely.join(exact.toDF("a", "one"), "a"), threshold), "vector-links")

    copies = classes.select("id", "copies")
    both = links.union(links.select("b", "a")).toDF("id", "partner")
    counts = both.join(copies.toDF("partner", "copies"), "partner").groupBy("id").agg(F.sum("copies").alias("linked"))
    groups = connected_components(links).toDF("id", "component")
    found = classes.select("same", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    # Equal vectors link with each other only if they have a direction; those do when they were coded.
    directed = coded.select("id").distinct().withColumn("directed", F.lit(True))
    found = found.join(directed, "id").select(
        "same", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.select("vec_id", F.when(F.col("label").isNotNull(), F.col("same")).alias("same")).join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.98."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
