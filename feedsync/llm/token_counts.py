"""Token counts of texts for a byte-pair vocabulary, merged in numpy.

Pre-tokens of a batch are held as one ragged array of symbols. In each step
every pre-token applies its lowest-rank pair; all pre-tokens do so at once.
What is left are the tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import documents
from feedsync.session import ship_package

SPACE = "▁"
NO_RANK = np.int64(1) << 40
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 20_000
SPACED = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n[^{SPACE}\n]*").findall


def words(text: str) -> list[str]:
    """Pre-tokens of a text, without the one space that each has before it.

    No piece holds a line break or a space behind another character, so
    pieces never cross these places. A word that follows a line break starts
    with it and has no space before it; more spaces in a row stay with the
    word behind them.
    """
    text = text.replace(SPACE, " ").replace("\n", " \n")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    marked = SPACE + text.replace(" \n", "\n").replace(" ", SPACE)
    return [word if word[0] == "\n" else word[1:] for word in SPACED(marked)]


class PieceCounter:
    """Counts the tokens of texts for a sentencepiece BPE vocabulary with byte fallback.

    The vocabulary file must not normalise text beyond marking spaces.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [
            i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        ids.sort(key=lambda i: -model.get_score(i))
        self.rank = {model.id_to_piece(i): rank for rank, i in enumerate(ids)}
        pairs = {}
        for piece, rank in self.rank.items():
            for cut in range(1, len(piece)):
                left, right = self.rank.get(piece[:cut]), self.rank.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([pairs.get(k, NO_RANK) for k in self.keys.tolist()])
        code = np.arange(0x110000)
        self.characters = -1 - (code >= 0x80) - (code >= 0x800) - (code >= 0x10000)
        for piece, rank in self.rank.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = rank
        if any("\n" in piece for piece in self.rank):
            raise ValueError("line breaks must not be part of a piece")
        self.known: dict[str, int] = {}

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two adjacent symbols make, or NO_RANK; unknown symbols are negative."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], NO_RANK)

    def merge(self, pretokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token.

        A symbol is the rank of its piece; an unknown character is negative
        and stands for as many tokens as it has bytes. ``rank`` holds what
        each symbol makes with the next one of its pre-token.
        """
        symbols = self.characters[np.frombuffer("".join(pretokens).encode("utf-32-le", "surrogatepass"), "<u4")]
        owner = np.repeat(np.arange(len(pretokens)), np.fromiter(map(len, pretokens), np.int64, len(pretokens)))
        counts = np.bincount(owner, np.maximum(1, -symbols), len(pretokens)).astype(np.int64)
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._merge_rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            keep = lowest != NO_RANK
            places = self._places(symbols, owner, rank, np.flatnonzero((rank == lowest) & keep))
            symbols[places] = rank[places]
            counts -= np.bincount(owner[places], minlength=len(counts))
            keep[places + 1] = False
            now_at = np.cumsum(keep) - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = now_at[places]
            changed = np.concatenate((changed, changed[changed > 0] - 1))
            inner = changed[changed + 1 < len(owner)]
            inner = inner[owner[inner] == owner[inner + 1]]
            rank[changed] = NO_RANK
            rank[inner] = self._merge_rank(symbols[inner], symbols[inner + 1])
        return counts

    def _places(self, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Those places of each pre-token's lowest-rank pair that can be applied at once.

        In a run of one repeated symbol that is every second place. Places
        count from the left up to the first one whose new piece makes a pair
        that must be applied before the next place.
        """
        first = np.append(True, np.diff(places) > 1)
        run_start = np.maximum.accumulate(np.where(first, places, 0))
        places = places[(places - run_start) % 2 == 0]
        own = owner[places]
        again = np.append(False, own[1:] == own[:-1])
        if not again.any():
            return places
        piece, last = rank[places], len(symbols) - 1
        touching = again & np.append(False, np.diff(places) == 2)
        before = np.where(touching, piece, symbols[places - 1])
        before[(places == 0) | (owner[places - 1] != own)] = -1
        next_at = np.minimum(places + 2, last)
        behind = np.where((places + 2 <= last) & (owner[next_at] == own), symbols[next_at], -1)
        urgent = np.minimum(self._merge_rank(before, piece), self._merge_rank(piece, behind)) <= piece
        earlier = np.cumsum(urgent) - urgent
        at_start = np.maximum.accumulate(np.where(again, 0, np.arange(len(places))))
        return places[earlier == earlier[at_start]]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; NULL and empty texts have none."""
        totals, held, size = [0] * len(texts), [], 0
        for row, text in enumerate(texts):
            if text:
                held.append((row, words(text)))
                size += len(text)
            if size and (size >= 1 << 20 or row == len(texts) - 1):
                self._learn(set().union(*(found for _, found in held)))
                for at, found in held:
                    totals[at] = sum(map(self.known.__getitem__, found))
                held, size = [], 0
        return totals

    def _learn(self, found: set[str]) -> None:
        """Count the tokens of new words, of similar length together."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = sorted(found - self.known.keys(), key=len)
        for k in range(0, len(new), WORDS_AT_ONCE):
            part = new[k : k + WORDS_AT_ONCE]
            pretokens = [word if word[:1] == "\n" else SPACE + word for word in part]
            self.known.update(zip(part, self.merge(pretokens).tolist()))


@lru_cache(maxsize=1)
def counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    Tokens are those of the vocabulary in ``model_file`` without any begin,
    end or special token; special strings in a text are ordinary text. NULL
    counts as empty: no bytes, no tokens. The file must be readable under the
    same path on every worker.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = counter(model_file).count(batch.column("__text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("text").alias("__text")
    )
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table for the 32,000-piece vocabulary.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
