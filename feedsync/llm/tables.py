"""Helpers shared by the corpus operators: written intermediate tables,
broadcasts of a measured size, and deterministic splits by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.session import fresh_run_folder

BROADCAST_BYTES = 32 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    work behind ``df`` is done once.
    """
    spark = df.sparkSession
    path = fresh_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast if the measured rows fit in ``max_bytes``.

    A larger table is returned as it is, and the join shuffles. Measuring
    reads the table once, so pass a written table.
    """
    width = F.lit(16 * len(table.columns)).cast("long")
    for name, kind in table.dtypes:
        if kind in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    size = table.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus`` (0 for a NULL id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % modulus


def document_key() -> Column:
    """Identifies a document by id and text; exact repetitions of a row share it."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``document_key()`` is not in ``keys`` (document)."""
    marked = docs.withColumn("__document", document_key())
    unwanted = broadcast_if_small(saved(keys.select(F.col("document").alias("__document")).distinct(), "unwanted"))
    return marked.join(unwanted, "__document", "left_anti").drop("__document")
