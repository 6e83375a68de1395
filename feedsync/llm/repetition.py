"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a stretch where words q apart are equal, so it lies on the
diagonal of lag q in the text's match matrix. Lags are searched in classes from
small to large. A run of a class holds at least a certain number of matches in a
row, hence some matching k-gram that starts at a multiple of the stride. Pairs of
such k-grams with their later occurrences are the seeds; those that continue each
other on one lag count as one, which is then extended word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.session import ship_package

SHORTEST = 12  # words in a run, at least
WORDS_AT_ONCE = 1 << 18
CELLS_AT_ONCE = 1 << 20
FIELDS = pa.schema(
    [(name, pa.int64()) for name in ("n_runs", "start", "length", "period", "exponent_milli")]
    + [(name, pa.string()) for name in ("runs_sha256", "collapsed_sha256")]
)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring grams from the hashes of their halves."""
    with np.errstate(over="ignore"):
        x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        return x * np.uint64(0x94D049BB133111EB)


def later(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front; behind the end stands zero."""
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), values.dtype)))


def repeated(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, place) of those grams at the ascending ``places`` that occur more
    than once there, equal ones together and in order."""
    order = places[np.argsort(grams[places], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    keep = (np.append(False, same) | np.append(same, False))[: len(order)]
    return np.cumsum(np.append(True, ~same))[: len(order)][keep], order[keep]


def seeds(group: np.ndarray, place: np.ndarray, stride: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag), by lag, of pairs of equal grams whose first lies at a
    multiple of ``stride`` and whose second lies ``near`` to ``far`` - 1 places later."""
    key = group * (place.max(initial=0) + far + 1) + place
    first = place % stride == 0
    low = np.searchsorted(key, key[first] + near)
    found = np.searchsorted(key, key[first] + far) - low
    at = np.repeat(place[first], found)
    lag = place[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())] - at
    order = np.lexsort((at, lag))
    return at[order], lag[order]


def matches(words: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``lag`` later; ``most`` at most."""
    out = np.zeros(len(at), np.int64)
    rows = max(1, CELLS_AT_ONCE // most)
    for k in range(0, len(at), rows):
        one = at[k : k + rows, None] + step * np.arange(most)
        two = one + lag[k : k + rows, None]
        inside = (one >= 0) & (two < len(words))
        equal = inside & (words[np.where(inside, one, 0)] == words[np.where(inside, two, 0)])
        out[k : k + rows] = np.where(equal.all(axis=1), most, equal.argmin(axis=1))
    return out


def known(found: np.ndarray, start: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """True where a match at ``start`` lies in a run found before whose period divides the lag.

    Of the runs that begin no later, the one that reaches furthest is looked at.
    """
    if not len(found):
        return np.zeros(len(start), bool)
    reach = np.maximum.accumulate(found[:, 1])
    best = np.maximum.accumulate(np.where(found[:, 1] == reach, np.arange(len(found)), 0))
    before = np.searchsorted(found[:, 0], start, side="right") - 1
    _, end, period = found[best[before]].T
    return (before >= 0) & (end >= start + lag) & (lag % period == 0)


def extended(words: np.ndarray, at: np.ndarray, lag: np.ndarray, length: int, found: np.ndarray) -> np.ndarray:
    """The runs (start, end, period) on which seeds of ``length`` words lie, added to those in ``found``."""
    # How far earlier seeds of the lag reach: one that begins within that adds nothing new.
    new = np.append(True, (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + length))[: len(at)]
    start, end, lag = at[new], at[np.roll(new, -1)] + length, lag[new]
    fresh = ~known(found, start, lag)
    start, end, lag = start[fresh], end[fresh], lag[fresh]
    start = start - matches(words, start - 1, lag, -1, length)
    end = end + matches(words, end, lag, 1, length) + lag
    long = end - start >= np.maximum(SHORTEST, 2 * lag)
    found = np.concatenate((found, np.stack((start, end, lag), axis=1)[long]))
    # A stretch that repeats with several periods counts for the shortest.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]


def runs(words: np.ndarray) -> np.ndarray:
    """(start, end, period) of every maximal run, sorted by start, then period.

    ``words`` holds a number per word. Texts lie one behind another, and no
    number occurs in two of them, so that no run crosses from one to the next.
    No class has more than twice as many seeds as words, whatever they repeat.
    """
    numbers = words.astype(np.uint64)
    two = mixed(numbers, later(numbers, 1))
    grams = mixed(two, later(two, 2))
    group, place = repeated(grams, np.arange(len(words)))
    # Lags up to 7: at least six matches in a row.
    six = repeated(mixed(grams, later(two, 4)), np.sort(place))
    found = extended(words, *seeds(*six, 1, 1, 8), 6, np.zeros((0, 3), np.int64))
    # Lags from ``near`` to twice that: at least ``near`` matches in a row, so a whole block of half that length.
    near = 8
    while len(place) and 2 * near <= len(words):
        found = extended(words, *seeds(group, place, near // 2, near, 2 * near), near // 2, found)
        grams = mixed(grams, later(grams, near // 2))
        group, place = repeated(grams, np.sort(place))
        near *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def describe(words: list[bytes], found: np.ndarray) -> tuple:
    """The result columns of one text, from its words and its runs."""
    lengths = found[:, 1] - found[:, 0]
    listed = "".join(f"{s},{e - s},{q}\n" for s, e, q in found.tolist())
    longest = (None,) * 4
    if len(found):
        k = int(lengths.argmax())  # the first of equals: smallest start, then period
        start, length, period = int(found[k, 0]), int(lengths[k]), int(found[k, 2])
        longest = (start, length, period, 1000 * length // period)
        # Words behind a run's first period repeat what stands before them.
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    digests = (hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest())
    return len(found), *longest, *digests


def described(texts: Iterable[bytes | None]) -> Iterator[tuple]:
    """The result columns of each text; texts are searched together, about ``WORDS_AT_ONCE`` words at a time."""
    held: list[list[bytes]] = []
    numbers: list[np.ndarray] = []
    size, counter = 0, count()

    def finish() -> Iterator[tuple]:
        starts = np.cumsum([0, *map(len, held)])
        found = runs(np.concatenate(numbers))
        cuts = np.searchsorted(found[:, 0], starts)
        for words, start, a, b in zip(held, starts, cuts, cuts[1:]):
            yield describe(words, found[a:b] - [start, start, 0])

    for text in texts:
        words = (text or b"").split()
        own = defaultdict(counter.__next__)
        held.append(words)
        numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield from finish()
            held, numbers, size = [], [], 0
    if held:
        yield from finish()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text without its repetitions.

    A run is a stretch of at least ``SHORTEST`` words and two periods in which
    words a period apart are equal; it reaches as far as that holds, and its
    period is the smallest. Words are separated by ASCII white space.

    One row per row of ``docs``: doc_id, n_runs; start, length, period and
    exponent_milli (1000 times length by period) of the longest run, the first
    of equals, NULL without runs; runs_sha256 of all runs as ``start,length,
    period`` lines; collapsed_sha256 of the words that are left, joined by
    spaces, once each run is cut down to its first period. NULL and blank texts
    have no words. Repeated rows are described once each.
    """
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(FIELDS.names, row)) for row in described(text.as_py() for text in batch.column("text"))]
            found = pa.RecordBatch.from_pylist(rows, FIELDS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *FIELDS.names])

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    columns = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
    return texts.mapInArrow(compute, f"doc_id {kind}, {columns}")
