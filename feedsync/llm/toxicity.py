"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike characters, separators between letters and
repeated letters. A suspicious word is read as a lattice of what its writer
may have meant; the best path under a character model of the corpus gives the
restored word. Scores come from a linear model over restored words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import linear
from feedsync.llm.language_id import BUCKETS, ngram_buckets
from feedsync.llm.tables import documents, id_remainder
from feedsync.llm.texts import slices
from feedsync.llm.words import Words, words, xxh64
from feedsync.session import ship_package

# What a look-alike character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c",
}
SEPARATORS = ".-_*~"
SWAPPED, DROPPED, SPACED, JOINED, SHORTENED, HALVED, KEPT = 0.5, 0.5, 4.0, 4.0, 0.7, 3.0, 8.0  # costs, in natural logarithms
REMEMBERED, REMEMBERED_BYTES = 200_000, 64  # only short strings come again often
SYMBOLS = 64
OVERLAP = 100  # words that parts of a long text share; no word written apart has more letters


def _class(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


LETTER = _class("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
ALIKE, SEPARATOR = _class("".join(LOOK_ALIKES)), _class(SEPARATORS)
INNER = LETTER | _class("0123456789")
RUN = re.compile(r"(.)\1*", re.DOTALL)


def character_counts(docs: DataFrame) -> np.ndarray:
    """Counts of hashed character pairs and triples of all texts: two rows of ``BUCKETS``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for _, pieces in slices((t.as_py() for t in batch.column("text")), overlap=2):
                for k, buckets in enumerate(ngram_buckets(pieces)[1][1:]):
                    totals[k] += np.bincount(buckets, minlength=BUCKETS)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(2 * BUCKETS, np.int64)
    totals[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return totals.reshape(2, BUCKETS)


class Restorer:
    """Finds disguised words in texts and what they stand for."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.costs: dict[str, float] = {}
        self.known: dict[bytes, list[int]] = {}
        self.closed: dict[str, bool] = {}

    def cost(self, triple: str) -> float:
        """Negative log-probability of a triple's last character after the first two."""
        if triple not in self.costs:
            pair, whole = (int(ngram_buckets([part])[1][len(part) - 1][0]) for part in (triple[:2], triple))
            self.costs[triple] = math.log((self.counts[0, pair] + 0.5 * SYMBOLS) / (self.counts[1, whole] + 0.5))
        return self.costs[triple]

    def lattice(self, text: str, start: int = 0) -> Iterator[list[tuple[str, float]]]:
        """Readings of each run of one character from ``start``, with their costs.

        Separators and spaces may stand for nothing. Between two single letters
        that is the rule, and a space that parts words is the exception.
        """
        for run in RUN.finditer(text, start):
            character, length = run[1], len(run[0])
            if character == " ":
                before, after = text[max(run.start() - 2, 0) : max(run.start() - 1, 0)], text[run.end() + 1 : run.end() + 2]
                spelled = before in ("", " ") and after in ("", " ")
                yield [(" ", SPACED), ("", 0.0)] if spelled else [(" ", 0.0), ("", JOINED)]
                continue
            if character in SEPARATORS:
                yield [(character, 0.0), ("", DROPPED), (" ", SPACED)]
                continue
            readings = [(character, KEPT if character in LOOK_ALIKES else 0.0)]
            readings += [(letter, SWAPPED) for letter in LOOK_ALIKES.get(character, "")]
            if length > 1:
                fewer = SHORTENED if length > 2 else HALVED
                readings = [(letter * n, cost + (fewer if n < length else 0.0)) for letter, cost in readings for n in (1, 2)]
            yield readings

    def restore(self, text: str, given: int = 0) -> str:
        """The most likely plain reading of a disguised text (Viterbi search, last two characters as state).

        The first ``given`` characters are taken as they are and left out.
        """
        paths: dict[str, tuple[float, tuple | None]] = {("  " + text[:given])[-2:]: (0.0, None)}
        for readings in [*self.lattice(text, given), [(" ", 0.0)]]:
            longer: dict[str, tuple[float, tuple | None]] = {}
            for state, (total, so_far) in paths.items():
                for reading, cost in readings:
                    now, sum_now = state, total + cost
                    for character in reading:
                        sum_now += self.cost(now + character)
                        now = now[1] + character
                    if now not in longer or sum_now < longer[now][0]:
                        longer[now] = sum_now, (so_far, reading)
            paths = longer
        step, found = min(paths.values(), key=lambda path: path[0])[1], []
        while step:
            step, reading = step
            found.append(reading)
        return "".join(reversed(found))[:-1]

    def meanings(self, raw: bytes) -> list[int]:
        """Hashes of the words that a disguised word, or several words, stand for."""
        found = self.known.get(raw)
        if found is None:
            plain = self.restore(raw.decode("utf-8", "replace").strip(".,;:?\"')"))
            found = [xxhash.xxh64_intdigest(word.encode(), 42) for word in plain.split()]
            if len(raw) <= REMEMBERED_BYTES:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                self.known[raw] = found
        return found

    def closes(self, around: str, given: int) -> bool:
        """Whether the best reading of some words drops a space.

        The search knows two characters of what came before, so the first and
        the last word need no more than the two next to their space. ``given``
        characters belong to the first.
        """
        found = self.closed.get(around)
        if found is None:
            found = self.restore(around, given).count(" ") < around.count(" ")
            if len(around) <= REMEMBERED_BYTES:
                if len(self.closed) > REMEMBERED:
                    self.closed.clear()
                self.closed[around] = found
        return found

    def parted(self, found: Words) -> Iterator[tuple[int, int]]:
        """First and last word of each group of words that are likely one word, or several, written apart."""
        text = found.data.decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        space = np.flatnonzero(codes == 32)  # one after each word
        single = np.diff(space, prepend=-1) == 2
        same_row = np.append(found.row[1:] == found.row[:-1], False)
        joined = np.zeros(len(space) + 1, bool)  # with the next word

        whole = np.flatnonzero(same_row & ~single & ~np.append(single[1:], False))
        around = np.zeros(len(whole), np.uint64)
        for step in (-2, -1, 1, 2):
            around = around << np.uint64(16) | codes[space[whole] + step] & np.uint64(0xFFFF)
        kinds, kind = np.unique(around, return_inverse=True)
        letters = [[chr(k >> shift & 0xFFFF) for shift in (48, 32, 16, 0)] for k in kinds.tolist()]
        joined[whole] = np.array([self.closes(f"{a}{b} {c}{d}", 2) for a, b, c, d in letters], bool)[kind]

        edge = np.flatnonzero(np.append(True, (single[1:] != single[:-1]) | ~same_row[:-1])[: len(single)])
        for first, end in zip(edge.tolist(), np.append(edge[1:], len(single)).tolist()):
            if single[first]:
                given = 2 if first and same_row[first - 1] else 0
                start = space[first] - 1 - (given and given + 1)
                stop = space[end - 1] + (3 if same_row[end - 1] else 0)
                if self.closes(text[start:stop], given):
                    joined[first - (first > 0 and same_row[first - 1]) : end - 1 + same_row[end - 1]] = True

        turns = np.flatnonzero(np.diff(joined, prepend=False))
        yield from zip(turns[::2].tolist(), turns[1::2].tolist())

    def features(self, texts: list[bytes | None]) -> Iterator[linear.Features]:
        """Features of all words of each text, disguised ones as what they stand for.

        Parts of a long text share ``OVERLAP`` words. Words written apart that
        touch a cut are left to the part that holds them whole.
        """
        held, continued = None, False
        for found in chain(words((text and text.lower() for text in texts), overlap=OVERLAP), [None]):
            if held is not None:
                goes_on = found is not None and len(held.row) > 0 and len(found.row) > 0 and held.row[-1] == found.row[0]
                yield self._features(held, continued, goes_on)
                continued = goes_on
            held = found

    def _features(self, found: Words, continued: bool, goes_on: bool) -> linear.Features:
        data = np.frombuffer(found.data, np.uint8)
        within = lambda mask, first, last: (total := np.append(0, np.cumsum(mask)))[last] - total[first]
        inner = np.append(np.flatnonzero(INNER[data]), len(data))
        first = inner[np.searchsorted(inner, found.starts)]
        last = inner[np.searchsorted(inner, found.ends) - 1] + 1
        plain = first < found.ends

        letters = np.append(-1, np.flatnonzero(LETTER[data]))
        last_letter = np.maximum(letters[np.searchsorted(letters, found.ends) - 1], found.starts)
        same = np.append(data[1:] == data[:-1], False) & LETTER[data]
        odd = within(ALIKE[data], found.starts, last_letter) > 0
        odd |= within(SEPARATOR[data], first.clip(max=found.ends), last_letter) > 0
        odd |= within(same & np.append(same[1:], False), found.starts, found.ends) > 0
        odd &= plain & (within(LETTER[data], found.starts, found.ends) > 1)

        usual = plain & ~odd
        rows = [found.row[usual]]
        hashes = [xxh64(found.data, first[usual], last[usual])]
        disguised = [(found.row[k], found.data[found.starts[k] : found.ends[k]]) for k in np.flatnonzero(odd)]
        for k, last in self.parted(found):
            cut = continued and k == 0 or goes_on and last == len(found.row) - 1
            if not cut or last - k >= OVERLAP - 1:
                disguised.append((found.row[k], found.data[found.starts[k] : found.ends[last]]))
        for row, raw in disguised:
            meant = self.meanings(raw)
            rows.append(np.full(len(meant), row))
            hashes.append(np.array(meant, np.uint64))
        return linear.Features(np.concatenate(rows), linear.fold(np.concatenate(hashes)))


def toxicity_scores(docs: DataFrame, sample: DataFrame, counts: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``, learned from ``sample``.

    ``counts`` is the character model of the corpus. NULL and blank texts get
    the score of the bias alone; repeated rows get equal scores.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(counts)
    restorer: list[Restorer] = []  # one for each task

    def features(texts: list[bytes | None]) -> Iterator[linear.Features]:
        if not restorer:
            restorer.append(Restorer(model.value))
        return restorer[0].features(texts)

    return linear.score(docs, linear.train(sample, features), features)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    sample = linear.labelled_sample(docs, labels, "toxic", ~held_out)
    return toxicity_scores(docs, sample, character_counts(docs)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
