"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsync.llm.tables import documents, id_remainder, saved
from feedsync.llm.texts import slices
from feedsync.session import ship_package

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
LANGUAGES_AT_ONCE = 200  # a block of log-probabilities takes about 50 MB


def ngram_buckets(pieces: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start of each piece in the joined text, and one bucket array per n-gram order.

    Pieces are lower-cased and joined by enough line breaks that no n-gram
    holds characters of two pieces. One n-gram of each order begins at every
    character, so a piece gives the same ones wherever it stands.
    """
    gap = "\n" * max(ORDERS)
    lowered = [p.lower() + gap for p in pieces]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join([*lowered, gap[1:]]).encode("utf-32-le", "surrogatepass"), "<u4")
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for order in ORDERS:
        mixed = mixed * np.uint32(0x01000193) + codes  # one character more than in the order before
        found.append((mixed[: sizes.sum()] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
        mixed = mixed[:-1]
        codes = codes[1:]
    return np.cumsum(sizes) - sizes, found


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n): n-gram counts of all texts by language; NULL languages are left out.

    Tasks add up the counts of their own rows, so a language that holds most
    rows sends no more than the others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in totals.items():
                bucket = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(bucket)), pa.array(bucket.astype("i4")), pa.array(counts[bucket])],
                    ["lang", "bucket", "n"],
                )
            totals.clear()

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for rows, pieces in slices((t.as_py() for t in batch.column("text")), overlap=max(ORDERS) - 1):
                by_lang: dict[str, list[str]] = {}
                for row, piece in zip(rows, pieces):
                    by_lang.setdefault(langs[row], []).append(piece)
                for lang, own in by_lang.items():
                    counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for buckets in ngram_buckets(own)[1]:
                        counts += np.bincount(buckets, minlength=BUCKETS)
            if len(totals) > 100:
                yield from flush()
        yield from flush()

    parts = docs.where("lang is not null and text is not null").select("lang", "text")
    return parts.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> DataFrame:
    """The model: n-gram counts (lang, bucket, n, block) of all texts that name their language.

    Languages are dealt into blocks of about ``LANGUAGES_AT_ONCE``, so their
    number has no limit.
    """
    ship_package(docs.sparkSession)
    counts = saved(ngram_counts(docs), "ngram-counts")
    blocks = -(-counts.select("lang").distinct().count() // LANGUAGES_AT_ONCE)
    return counts.withColumn("block", F.pmod(F.xxhash64("lang"), F.lit(max(blocks, 1))))


def log_probabilities(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of one block in code point order and their log-probabilities, one row per bucket."""
    langs = sorted(row.lang for row in counts.select("lang").distinct().collect())
    matrix = np.ones((BUCKETS, len(langs)), np.float32)
    for first in range(0, len(langs), 20):  # at most 20 times BUCKETS rows are fetched at once
        own = counts.where(F.col("lang").isin(langs[first : first + 20])).select("lang", "bucket", "n").toArrow()
        grams = np.ones((BUCKETS, len(langs[first : first + 20])))
        grams[own["bucket"].to_numpy(), np.searchsorted(langs[first:], own["lang"].to_pylist())] += own["n"].to_numpy()
        matrix[:, first : first + 20] = np.log(grams / grams.sum(axis=0))
    return langs, matrix


def log_likelihoods(texts: list[str | None], matrix: np.ndarray) -> np.ndarray:
    """Log-probability of each text under each language."""
    totals = np.zeros((len(texts), matrix.shape[1]))
    columns = [np.ascontiguousarray(matrix[:, k]) for k in range(matrix.shape[1])]
    for rows, pieces in slices(texts, overlap=max(ORDERS) - 1):
        starts, orders = ngram_buckets(pieces)
        for buckets in orders:
            for k, column in enumerate(columns):
                np.add.at(totals[:, k], rows, np.add.reduceat(column[buckets], starts, dtype=np.float64))
    return totals


def compare(rows: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """Bring (lang_pred, score, likelihood) of each row up to date with one more block of languages.

    likelihood is that of the best language so far, and score its probability
    among all languages so far.
    """
    model = rows.sparkSession.sparkContext.broadcast(matrix)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            totals = log_likelihoods(texts, model.value)
            place, top = totals.argmax(axis=1), totals.max(axis=1)
            share = np.exp(totals - top[:, None]).sum(axis=1)
            found = []
            for k, before in enumerate(zip(*(batch.column(c).to_pylist() for c in ("lang_pred", "score", "likelihood")))):
                new = langs[place[k]], 1 / share[k], top[k]
                if not any(map(str.isalpha, texts[k] or "")):
                    new = before
                elif before[0] != UNKNOWN:
                    better, worse = (new, before) if (new[2], before[0]) > (before[2], new[0]) else (before, new)
                    others = np.exp(worse[2] - better[2]) / worse[1]
                    new = better[0], 1 / (1 / better[1] + others), better[2]
                found.append(new)
            kept = batch.schema.names[:-3]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], *(pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64())))],
                [*kept, "lang_pred", "score", "likelihood"],
            )

    return rows.mapInArrow(predict, rows.schema)


def identify(docs: DataFrame, model: DataFrame) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score, which replace columns of those names.

    score is the probability of the predicted language among the learned
    ones; ties go to the first language in code point order. NULL and empty
    texts, texts without a letter, and all texts when no language was learned
    get ``und`` and score 0. Long texts are scored whole, and repeated rows get
    equal results. Each further block of languages reads the texts once more.
    """
    start = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("likelihood")]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "lang_pred", "score")]
    rows = docs.select(F.struct(*others).alias("others"), "text", *start)
    blocks = [row.block for row in model.select("block").distinct().orderBy("block").collect()]
    for place, block in enumerate(blocks):
        rows = compare(saved(rows, "languages") if place else rows, *log_probabilities(model.where(F.col("block") == block)))
    columns = [F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return rows.select(*columns, "lang_pred", "score")


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which a language can be told, learned from all rows that name theirs.

    NULL and empty texts and texts without a letter are rejected, and no
    others, also when no row names its language. A NULL lang becomes the
    predicted one; other columns stay as they are, and repeated rows stay
    repeated.
    """
    model = train(docs)
    if model.isEmpty():  # one language without a name, which all texts with a letter are in
        model = docs.sparkSession.createDataFrame([("", 0, 1, 0)], "lang string, bucket int, n long, block long")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    known = identify(docs.select(F.struct(*others).alias("others"), "text"), model)
    filled = {"text": F.col("text"), "lang": F.coalesce("others.lang", F.nullif("lang_pred", F.lit(""))).alias("lang")}
    columns = [filled.get(c, F.col(f"others.`{c}`")) for c in docs.columns]
    return known.where(F.col("lang_pred") != UNKNOWN).select(*columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the ids."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    return identify(docs.select("doc_id", "text"), train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
