"""Quality scores: logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import linear
from feedsync.llm.tables import documents, id_remainder
from feedsync.llm.words import words, xxh64
from feedsync.session import ship_package

REPEATED = np.uint64(0x5265706561746564)  # stands for any word that follows itself
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_features(texts: list[bytes | None]) -> Iterator[linear.Features]:
    """Features of the words and word pairs of each text.

    Case and punctuation stay, as they tell prose from tables and noise. A
    word that follows itself gives one common feature, whatever the word.
    """
    for found in words(texts, overlap=1):
        hashes = xxh64(found.data, found.starts, found.ends)
        pairs = np.where(hashes[1:] == hashes[:-1], REPEATED, (hashes[:-1] * MIX) ^ hashes[1:]) * MIX
        inside = found.row[1:] == found.row[:-1]
        yield linear.Features(
            np.concatenate((found.row, found.row[1:][inside])), linear.fold(np.concatenate((hashes, pairs[inside])))
        )


def quality_scores(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``, learned from ``sample``.

    See ``linear.labelled_sample`` for the sample. Empty texts get the score of
    the bias alone; repeated rows get equal scores.
    """
    ship_package(docs.sparkSession)
    return linear.score(docs, linear.train(sample, ngram_features), ngram_features)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the ids."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    sample = linear.labelled_sample(docs, labels, "quality", ~held_out)
    return quality_scores(docs, sample).select("doc_id", held_out.alias("held_out"), "score", "predicted")
