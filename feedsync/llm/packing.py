"""Packing of tokenised documents into sequences of one length with little padding.

Every full window of a document is a sequence of its own. The ends of many
documents are divided over windows by Karmarkar-Karp differencing, which makes
the windows nearly equal, so almost nothing is left to pad.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import documents, saved
from feedsync.llm.words import parts
from feedsync.session import ship_package

ID_BYTES = 4
CACHED_WORDS = 800_000
UNLIKE_IN_LOWER_CASE = (b"<|", b"\xcc", b"\xcd")
PIECES_PER_GROUP = 2_000
GRAIN = 256  # the end of a document is cut once, at a multiple of this many tokens


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The vocabulary must ignore case, drop white space and never join characters
    across it, so that each word can be encoded once and remembered.
    """

    MARK = "|"

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        (self.mark,) = self._ids(self.MARK)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return found.ids

    def _learn(self, new: Iterable[bytes]) -> None:
        """Encode new words in one go, with a mark between them that none of them holds.

        A full stop or comma behind a letter is always a token of its own, so
        such words are put together from their parts.
        """
        mark = self.MARK.encode()
        stops = [word for word in new if word[-1:] in (b".", b",") and word[-2:-1].isalpha()]
        alone = {word[:-1] for word in stops} | {word[-1:] for word in stops} | set(new).difference(stops)
        plain = []
        for word in alone - {word for word in alone if word in self.known}:
            if mark in word:
                self.known[word] = np.array(self._ids(word.decode()), "<u4").tobytes()
            else:
                plain.append(word)
        for k in range(0, len(plain), 1000):
            some = plain[k : k + 1000]
            ids = np.array(self._ids((b" " + mark + b" ").join(some).decode()), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)).tolist()
            start = 0
            for word, end in zip(some, ends, strict=True):
                self.known[word] = ids[start:end].tobytes()
                start = end + 1
        for word in stops:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def encode(self, text: bytes | None) -> Iterator[bytes]:
        """The ids of a text, a part of it at a time; NULL counts as empty."""
        for part in parts(text or b"", 1 << 20, 0):
            # Case makes no difference, but for names of special tokens and letters with a combining mark.
            if not any(map(part.__contains__, UNLIKE_IN_LOWER_CASE)):
                part = part.lower()
            words = part.split()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn([word for word in set(words) if word not in self.known])
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def cut(ids: Iterable[bytes], capacity: int, grain: int = GRAIN) -> tuple[list[tuple[int, int, int]], int]:
    """Pieces (start, length, CRC-32) of a document's ids, and their total number.

    Pieces are as long as ``capacity`` while the ids last. The rest is cut at a
    multiple of ``grain``: small ends fill the gaps that large pieces leave.
    """
    found, held, start = [], b"", 0
    window = capacity * ID_BYTES
    for part in ids:
        held += part
        whole = len(held) // window * window
        for at in range(0, whole, window):
            found.append((start, capacity, zlib.crc32(held[at : at + window])))
            start += capacity
        held = held[whole:]
    left = len(held) // ID_BYTES
    for length in (left // grain * grain, left % grain):
        if length:
            found.append((start, length, zlib.crc32(held[: length * ID_BYTES])))
            held = held[length * ID_BYTES :]
            start += length
    return found, start


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, such that the windows' sums are nearly equal.

    A partial partition is a row of sums, largest first. The two partitions
    with the largest differences are merged, the largest sum of one with the
    smallest of the other, until one partition is left.
    """
    sums = {}
    queue = []
    for k, size in enumerate(sizes.tolist()):
        sums[k] = np.zeros(windows, np.int64)
        sums[k][0] = size
        queue.append((-size, k))
    heapq.heapify(queue)
    merges = []
    while len(queue) > 1:
        (_, a), (_, b) = heapq.heappop(queue), heapq.heappop(queue)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order] - both[order[-1]]
        merged = len(sizes) + len(merges)
        merges.append((a, b, order.astype(np.int32)))
        sums[merged] = both
        heapq.heappush(queue, (-int(both[0]), merged))
    placed = {queue[0][1]: np.arange(windows)} if queue else {}
    for k in reversed(range(len(merges))):
        a, b, order = merges[k]
        own = placed.pop(len(sizes) + k)
        placed[a], placed[b] = np.empty_like(own), np.empty_like(own)
        placed[a][order] = own
        placed[b][windows - 1 - order] = own
    return np.array([placed[k][0] for k in range(len(sizes))], np.int64)


def windows_for(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, in as few windows as differencing can fill without exceeding ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes, windows).max(initial=0) <= capacity:
            return window
        windows += 1


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of every piece of every document."""
    ship_package(docs.sparkSession)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, found, totals = [], [], []
            for row, text in enumerate(batch.column("text")):
                own, total = cut((*encoder(tokenizer_file).encode(text.as_py()), end), capacity)
                rows += [row] * len(own)
                found += own
                totals += [total] * len(own)
            values = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, values), pa.array(totals, pa.int64())], columns
            )

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(compute, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset (tokens before it in its sequence). A document ends
    with ``end_id``, so a NULL or empty text is one piece of one token. Repeated
    rows are packed once each. Texts of any length are encoded a part at a time.
    The file must be readable under the same path on every worker.
    """
    found = saved(
        pieces(docs, tokenizer_file, capacity, end_id).withColumn("sequence_id", F.monotonically_increasing_id()), "pieces"
    )
    full, rest = found.where(F.col("length") == capacity), found.where(F.col("length") < capacity)
    groups = -(-rest.count() // PIECES_PER_GROUP)

    def place(table: pa.Table) -> pa.Table:
        """A sequence is named after the first of its pieces."""
        table = table.sort_by("sequence_id")
        sizes, names = table.column("length").to_numpy(), table.column("sequence_id").to_numpy()
        window = windows_for(sizes, capacity)
        order = np.argsort(window, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(window[order], window[order])
        table = table.take(pa.array(order))
        at = table.column_names.index("sequence_id")
        return table.set_column(at, "sequence_id", pa.array(names[order][first])).append_column(
            "offset", pa.array(before - before[first])
        )

    group = F.pmod(F.xxhash64("sequence_id"), F.lit(max(groups, 1)))
    packed = rest.groupBy(group).applyInArrow(place, rest.withColumn("offset", F.lit(0).cast("long")).schema)
    return packed.unionByName(full.withColumn("offset", F.lit(0).cast("long")))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens of the 49,000-word vocabulary.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
