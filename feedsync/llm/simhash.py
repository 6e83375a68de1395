"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most d bits have a common variant: one
that lies within half of d from each. So every distinct fingerprint emits
all variants in that ball, one shuffle on the variants brings the candidates
together, and their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.components import connected_components
from feedsync.llm.tables import broadcast_if_small, document_key, documents, saved, without
from feedsync.llm.words import words, xxh64
from feedsync.session import ship_package

SEED = 42


def simhashes(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """64-bit SimHash of the word shingles of each text, as signed integers.

    A bit is 1 if it is set in more than half of the shingles' hashes. Words
    are runs of anything but ASCII white space, A-Z in lower case; a text of
    fewer words is one shingle, and a text without words gives 0.
    """
    ones = np.zeros((len(texts), 64), np.int64)
    shingles = np.zeros(len(texts), np.int64)
    for found in words((text and text.lower() for text in texts), overlap=shingle_words - 1):
        group_start = np.flatnonzero(np.append(True, found.row[1:] != found.row[:-1])[: len(found.row)])
        sizes = np.diff(np.append(group_start, len(found.row)))
        counts = np.maximum(sizes - shingle_words + 1, 1)
        first = np.repeat(group_start, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        last = np.minimum(first + shingle_words, np.repeat(group_start + sizes, counts)) - 1
        hashes = xxh64(found.data, found.starts[first], found.ends[last], SEED)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        rows = found.row[group_start]
        if len(rows):
            ones[rows] += np.add.reduceat(bits, np.cumsum(counts) - counts, axis=0, dtype=np.int64)
            shingles[rows] += counts
    return np.packbits(ones * 2 > shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, document, fingerprint long) for every row of ``docs``; document is its key."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", document_key().alias("document"), F.col("text").cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhashes(batch.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("document"), pa.array(prints)], ["doc_id", "document", "fingerprint"]
            )

    return rows.mapInArrow(compute, f"doc_id {dict(rows.dtypes)['doc_id']}, document long, fingerprint long")


def ball(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` ones, as signed integers, fewest ones first."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint. One
    side of a pair needs variants within half the distance rounded down, the
    other within half rounded up. A variant's group holds distinct
    fingerprints of one ball, so its size never depends on the data, and it
    is enough to link each member to the smallest one of the inner ball: the
    others follow through it. The distance of each link is checked.
    """
    inner, outer = len(ball(max_distance // 2)), ball((max_distance + 1) // 2)
    masks = F.array(*[F.lit(m).cast("long") for m in outer])
    variants = prints.select("id", "fingerprint", F.posexplode(masks).alias("n", "mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        F.struct("id", "fingerprint").alias("member"),
        (F.col("n") < inner).alias("near"),
    )
    hub = F.min(F.when(F.col("near"), F.col("member"))).over(Window.partitionBy("variant"))
    return (
        variants.withColumn("hub", hub)
        .where("hub.id != member.id")
        .where(F.bit_count(F.col("hub.fingerprint").bitwiseXOR(F.col("member.fingerprint"))) <= max_distance)
        .select(F.col("hub.id").alias("a"), F.col("member.id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``max_distance`` or fewer bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits), component_id, the smallest doc_id reachable through links, and the
    document's key.
    Equal fingerprints are joined before any pair is looked at, so a large
    group of copies costs one row. NULL and blank texts have fingerprint 0
    and link like any other; rows with a NULL doc_id keep it and take their
    group's component_id. Repeated rows stay repeated; no rows give no rows.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    found = connected_components(fingerprint_links(distinct.where("id is not null"), max_distance))
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "document"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of exactly repeated rows one stays. Documents without an id form groups of
    equal fingerprints.
    """
    groups = saved(near_duplicates(docs, shingle_words, max_distance), "groups").withColumn(
        "group", F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("="), "fingerprint"))
    )
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "document")).alias("first"))
    others = groups.join(first.select("first.document"), "document", "left_anti")
    kept = without(docs, others)
    repeated = saved(groups.groupBy("document").count().where("count > 1").select("document"), "repeated")
    again = kept.withColumn("__document", document_key()).join(
        broadcast_if_small(repeated.withColumnRenamed("document", "__document")), "__document", "left_semi"
    )
    return without(kept, repeated).union(again.dropDuplicates(["__document"]).select(*[f"`{c}`" for c in docs.columns]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, two bits."""
    return near_duplicates(documents(spark, data_dir))
