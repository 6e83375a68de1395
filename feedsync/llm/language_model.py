"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Tasks count the n-grams of their own texts, Spark brings the counts of each
n-gram together, and every shard of the model becomes a file of sorted keys in
shared storage. Workers map those files into memory and look n-grams up by
binary search, so a model may be larger than a worker's memory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import documents, id_remainder, saved
from feedsync.llm.words import words, xxh64
from feedsync.session import fresh_run_folder, ship_package

END, BEGIN = np.int64(1), np.int64(2)  # stand where a word's hash would
SHARD_KEYS = 2_000_000
HELD_KEYS = 4_000_000
MAPPED_FILES = 20_000  # Linux allows a process some 65,000 mappings


# Sorted arrays in shared storage


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays of 8-byte integers of one length, one behind the other, under a new name."""
    system, path = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array, "<i8").tobytes())
    return name


@lru_cache(maxsize=MAPPED_FILES)
def map_arrays(folder: str, name: str, columns: int) -> np.ndarray:
    """Map a written file into memory; storage that cannot be mapped is copied to an unnamed local file first.

    The mapping outlasts the file handle, which is closed, so a model of many
    files needs no more open files than a small one.
    """
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(f"{path}/{name}") as file:
            return np.frombuffer(file.read_buffer(), "<i8").reshape(columns, -1)
    with tempfile.NamedTemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        with pa.memory_map(copy.name) as file:
            return np.frombuffer(file.read_buffer(), "<i8").reshape(columns, -1)


class Shards(NamedTuple):
    """Where the files of a sharded table are: one name and row count per shard, in order."""

    folder: str
    names: tuple[str, ...]
    rows: tuple[int, ...]
    columns: int


@lru_cache(maxsize=8)
def rows_before(shards: Shards) -> np.ndarray:
    return np.cumsum((0, *shards.rows))


def touched(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does."""
    order = np.argsort(parts, kind="stable")
    found, first = np.unique(parts[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def shard_of(keys: np.ndarray, count: int) -> np.ndarray:
    mixed = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return (mixed % np.uint64(count)).astype(np.int32)


def look_up(shards: Shards, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key in the whole table (-1 if absent) and its value (0 if absent)."""
    place, value = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    before = rows_before(shards)
    for shard, own in touched(shard_of(keys, len(shards.names))):
        if shards.rows[shard]:
            held, values = map_arrays(shards.folder, shards.names[shard], shards.columns)
            at = np.minimum(np.searchsorted(held, keys[own]), len(held) - 1)
            hit = held[at] == keys[own]
            place[own[hit]], value[own[hit]] = at[hit] + before[shard], values[at[hit]]
    return place, value


# Counting


def token_stream(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, previous token, token) of texts; every text ends with an END token.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    """
    blank = np.array([row for row, text in enumerate(texts) if not (text and text.strip())], np.int64)
    yield blank, np.full(len(blank), BEGIN), np.full(len(blank), END)
    row, last = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the text that is open, and its latest word
    for found in words(text and text.lower() for text in texts):
        if not len(found.row):
            continue
        hashes = xxh64(found.data, found.starts, found.ends).view(np.int64)
        rows = np.concatenate((row, found.row))
        tokens = np.concatenate((last, hashes))
        ends = np.flatnonzero(rows[1:] != rows[:-1])
        previous = np.append(BEGIN, tokens[:-1])
        previous[1:][ends] = BEGIN
        new = slice(len(row), None)
        yield (
            np.concatenate((rows[new], rows[ends])),
            np.concatenate((previous[new], tokens[ends])),
            np.concatenate((tokens[new], np.full(len(ends), END))),
        )
        row, last = rows[-1:], tokens[-1:]
    yield row, last, np.full(len(row), END)


def count_in_shards(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], shards: int) -> DataFrame:
    """(shard, keys, counts): sorted keys with their counts in each task's own texts, packed as bytes.

    Keys are counted before they are shuffled, so a frequent n-gram costs as
    much as a rare one.
    """

    def packed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        found = [(shard, keys[own].tobytes(), counts[own].tobytes()) for shard, own in touched(shard_of(keys, shards))]
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))],
            ["shard", "keys", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, previous, token in token_stream(batch.column("text").to_pylist()):
                held.append(keys_of(previous, token))
                size += len(token)
                if size >= HELD_KEYS:
                    yield packed(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if held:
            yield packed(*np.unique(np.concatenate(held), return_counts=True))

    return texts.mapInArrow(count, "shard int, keys binary, counts binary")


def merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of one shard with their total counts."""
    keys, counts = (np.concatenate([np.frombuffer(part.as_buffer(), "<i8") for part in group[c]]) for c in ("keys", "counts"))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Model(NamedTuple):
    """A trained model: files of its tables, and the figures that smoothing needs."""

    vocabulary: Shards  # word hash, count
    followers: Shards  # by word position: distinct words before it; followers seen once, twice, more often
    bigrams: Shards  # positions of both words, count
    tokens: int
    types: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_backoff: float


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What to take off counts of 0, 1, 2 and more, from how many n-grams occur 1 to 4 times."""
    if not (n1 and n2 and n3 and n4):
        return 0.0, 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return 0.0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(found))


def pair_keys(vocabulary: Shards, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One number for two words, by their positions in the vocabulary; -1 if one is unknown."""
    before, after = look_up(vocabulary, previous)[0], look_up(vocabulary, token)[0]
    return np.where((before >= 0) & (after >= 0), before << 32 | after, -1)


def train(docs: DataFrame) -> Model:
    """Count words, then word pairs, of all texts of ``docs`` (NULL counts as empty).

    Only file names and totals reach the driver. The vocabulary may hold up to
    four billion words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_run_folder(spark, "language-model")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // (4 * SHARD_KEYS)))

    def shard_files(written: list, columns: int, count: int) -> Shards:
        by_shard = {row.shard: row for row in written}
        found = [by_shard.get(k) for k in range(count)]
        return Shards(folder, tuple(r.name if r else "" for r in found), tuple(r.n if r else 0 for r in found), columns)

    def keep_words(group: pa.Table) -> pa.Table:
        keys, counts = merged(group)
        words_only = keys != BEGIN
        return pa.table({
            "shard": group["shard"][:1], "name": [write_arrays(folder, keys, counts)], "n": [len(keys)],
            "tokens": [int(counts[words_only].sum())], "types": [int(words_only.sum())],
        })

    def words_and_starts(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        return np.concatenate((token, previous[previous == BEGIN]))

    kept = count_in_shards(texts, words_and_starts, shards).groupBy("shard").applyInArrow(
        keep_words, "shard int, name string, n long, tokens long, types long"
    ).collect()
    vocabulary = shard_files(kept, 2, shards)

    def keep_pairs(group: pa.Table) -> pa.Table:
        keys, counts = merged(group)
        name = write_arrays(folder, keys, counts)
        before, pairs_before = np.unique(keys >> 32, return_inverse=True)
        after, words_before = np.unique(keys & 0xFFFFFFFF, return_counts=True)
        often = [np.bincount(pairs_before, m, len(before)).astype(np.int64) for m in (counts == 1, counts == 2, counts > 2)]
        none = np.zeros(len(after), np.int64)
        total = [[int((counts == k).sum())] for k in (1, 2, 3, 4)]
        rows = [np.concatenate(x) for x in ((before, after), (np.zeros(len(before), np.int64), words_before), *((o, none) for o in often))]
        head = [np.array([-1]), np.array([len(keys)]), *map(np.array, total[:3])]
        out = pa.table([np.concatenate(x) for x in zip(head, rows)], ["word", "before", "once", "twice", "more"])
        first = [group["shard"][0].as_py()] + [None] * (len(out) - 1)
        return (
            out.append_column("shard", pa.array(first, pa.int32()))
            .append_column("name", pa.array([name] + [None] * (len(out) - 1), pa.string()))
            .append_column("four", pa.array(total[3] + [None] * (len(out) - 1), pa.int64()))
        )

    def word_pairs(previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        return pair_keys(vocabulary, previous, token)

    counted = saved(
        count_in_shards(texts, word_pairs, shards).groupBy("shard").applyInArrow(
            keep_pairs, "word long, before long, once long, twice long, more long, shard int, name string, four long"
        ),
        "pair-counts",
    )
    heads = counted.where("word < 0").select("shard", "name", F.col("before").alias("n"), "once", "twice", "more", "four").collect()

    def keep_followers(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        place = group["word"].to_numpy() - block * SHARD_KEYS
        table = np.zeros((4, place.max() + 1), np.int64)
        for k, column in enumerate(("before", "once", "twice", "more")):
            table[k, place] = group[column].to_numpy()
        often = np.bincount(np.minimum(table[0], 5), minlength=6).tolist()
        more = int((table[0] > 2).sum())
        return pa.table({
            "shard": pa.array([block], pa.int32()), "name": [write_arrays(folder, *table)], "n": [table.shape[1]],
            "often": [often[1:5]], "more": [more],
        })

    totals = counted.where("word >= 0").groupBy("word").agg(*[F.sum(c).alias(c) for c in ("before", "once", "twice", "more")])
    blocks = totals.withColumn("block", F.expr(f"int(word div {SHARD_KEYS})")).groupBy("block").applyInArrow(
        keep_followers, "shard int, name string, n long, often array<long>, more long"
    ).collect()
    n = [sum(row.often[k] for row in blocks) for k in range(4)]
    pairs = sum(row.n for row in heads)
    word_discounts = discounts(*n)
    taken = sum(d * k for d, k in zip(word_discounts[1:], (n[0], n[1], sum(row.more for row in blocks))))
    return Model(
        vocabulary, shard_files(blocks, 4, len(blocks)), shard_files(heads, 2, shards),
        sum(row.tokens for row in kept), sum(row.types for row in kept), pairs,
        discounts(*(sum(getattr(row, c) for row in heads) for c in ("once", "twice", "more", "four"))),
        word_discounts, taken / pairs if pairs else 1.0,
    )


# Scoring


def follower_counts(model: Model, places: np.ndarray) -> np.ndarray:
    """The four figures of each word position; zeros for unknown words."""
    out = np.zeros((4, len(places)), np.int64)
    known = np.flatnonzero(places >= 0)
    for block, own in touched(places[known] // SHARD_KEYS):
        table = map_arrays(model.followers.folder, model.followers.names[block], model.followers.columns)
        out[:, known[own]] = table[:, places[known[own]] % SHARD_KEYS]
    return out


def token_scores(model: Model, previous: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its count in training, log10 of its add-0.1 share, log10 of its smoothed probability."""
    place, count = look_up(model.vocabulary, token)
    base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
    off = np.array(model.word_discounts)
    seen_after = follower_counts(model, place)[0]
    single = np.maximum(seen_after - off[np.minimum(seen_after, 3)], 0) / max(model.pairs, 1)
    single += model.word_backoff / (model.types + 1)

    history, history_count = look_up(model.vocabulary, previous)
    known = (history >= 0) & (place >= 0)
    pair = np.zeros(len(token), np.int64)
    pair[known] = look_up(model.bigrams, history[known] << 32 | place[known])[1]
    off = np.array(model.pair_discounts)
    _, once, twice, more = follower_counts(model, history)
    total = np.maximum(history_count, 1)
    backoff = np.where(history >= 0, (off[1] * once + off[2] * twice + off[3] * more) / total, 1.0)
    joint = np.maximum(pair - off[np.minimum(pair, 3)], 0) / total + backoff * single
    return count, base, np.log10(joint)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score, score and perplexity for every row of ``docs``.

    Scores are log10 probabilities of the whole text. NULL and blank texts
    hold the end token alone.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((4, len(batch)))
            for row, previous, token in token_stream(batch.column("text").to_pylist()):
                count, base, full = token_scores(model, previous, token)
                for k, value in enumerate((None, count > 0, base, full)):
                    totals[k] += np.bincount(row, value, len(batch))
            tokens, known = totals[:2].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (tokens, known, totals[2], totals[3]))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    scored = rows.mapInArrow(compute, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of the ids."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )
