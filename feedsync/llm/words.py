"""Words of many texts at once as numpy arrays, and their XXH64 hashes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\r\x0b\x0c"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
AFTER_WORD = re.compile(rb"[ \t\n\r\x0b\x0c]").search


class Words(NamedTuple):
    """Words of a group of texts. ``data`` holds them with one space between."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # the text that each word belongs to


def parts(text: bytes, size: int, overlap: int) -> Iterator[bytes]:
    """Cut a long text at white space; each part repeats the last ``overlap`` words of the one before."""
    at, reach = 0, size
    while at + reach < len(text) and (found := AFTER_WORD(text, at + reach)):
        part = text[at : found.start()]
        before = part.rsplit(None, overlap)
        if len(before) <= overlap:
            reach += size
            continue
        yield part
        at += len(before[0]) if overlap else len(part)
        reach = size
    last = text[at:]
    if not at or len(last.split(None, overlap)) > overlap:
        yield last


def words(texts: Iterable[bytes | None], overlap: int = 0, size: int = 1 << 18) -> Iterator[Words]:
    """Words (runs of anything but ASCII white space) of texts, about ``size`` bytes at a time.

    A text longer than that comes in parts that share ``overlap`` words.
    NULL and blank texts have no words.
    """
    rows, held, length = [], [], 0
    for row, text in enumerate(texts):
        for part in parts(text or b"", size, overlap):
            rows.append(row)
            held.append(part)
            length += len(part)
            if length >= size:
                yield _split(rows, held)
                rows, held, length = [], [], 0
    if rows:
        yield _split(rows, held)


def _split(rows: list[int], held: list[bytes]) -> Words:
    raw = np.frombuffer(b" ".join(held) + b" ", np.uint8)
    space = IS_SPACE[raw]
    word_end = np.append(False, ~space[:-1]) & space
    keep = ~space | word_end
    data = np.where(word_end, np.uint8(32), raw)[keep]
    ends = np.flatnonzero(word_end[keep])
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    text_ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1)
    row = np.array(rows)[np.searchsorted(text_ends, np.flatnonzero(word_end), side="right").clip(max=len(rows) - 1)]
    # A text's last word ends at the joining space, one before its own end.
    return Words(data.tobytes(), starts, ends, row)


P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many spans of ``data`` at once, as unsigned integers."""
    padded = data + b"\0" * 8
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at, left = starts.astype(np.int64), (ends - starts).astype(np.int64)
    length, seed = left.astype(np.uint64), np.uint64(seed)
    with np.errstate(over="ignore"):
        total = np.full(len(at), seed + P5)
        long = np.flatnonzero(left >= 32)
        if len(long):
            lanes = [np.full(len(long), s) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            own, rest = at[long], left[long]
            while len(live := np.flatnonzero(rest >= 32)):
                for k, lane in enumerate(lanes):
                    lane[live] = _turn(lane[live] + eight[own[live] + 8 * k] * P2, 31) * P1
                own[live] += 32
                rest[live] -= 32
            joined = sum((_turn(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))), np.uint64(0))
            for lane in lanes:
                joined = (joined ^ (_turn(lane * P2, 31) * P1)) * P1 + P4
            total[long], at[long], left[long] = joined, own, rest
        total += length
        while len(live := np.flatnonzero(left >= 8)):
            lane = _turn(eight[at[live]] * P2, 31) * P1
            total[live] = _turn(total[live] ^ lane, 27) * P1 + P4
            at[live] += 8
            left[live] -= 8
        live = np.flatnonzero(left >= 4)
        total[live] = _turn(total[live] ^ ((eight[at[live]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        at[live] += 4
        left[live] -= 4
        while len(live := np.flatnonzero(left > 0)):
            total[live] = _turn(total[live] ^ ((eight[at[live]] & np.uint64(0xFF)) * P5), 11) * P1
            at[live] += 1
            left[live] -= 1
        total ^= total >> np.uint64(33)
        total *= P2
        total ^= total >> np.uint64(29)
        total *= P3
        total ^= total >> np.uint64(32)
    return total
