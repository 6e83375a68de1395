"""Packing, periodic runs and vector codes against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedsync.llm import packing, repetition, vector_codes

SCHEMA = "doc_id long, text string, sequence_id string, start string, label string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, repeated stretches, odd characters, blanks, NULL and two very long ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß,.'|", k=rng.randint(1, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]
    made += [" ".join((rng.choices(words, k=rng.randint(1, 60)) * 9)[: rng.randint(20, 300)]) for _ in range(40)]
    made += [None, "", " \n\t", "a " * 500, "<|endoftext|> <|ENDOFTEXT|>", "H̱ İ ΣΣ", "x\x1cy\x85z\xa0w", "a.b. c,d, .,"]
    made += [" ".join(rng.choices(words, k=150_000)), "ab " * 100_000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "x", "y", "z") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5] + [(None, "no id", "x", "y", "z")], SCHEMA)


def test_packed_sequences_hold_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(pieces) == {None, *range(len(texts))}
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[k], key=lambda r: r.start)
        if k in (3, 4):
            assert own[::2] and [r.start for r in own[::2]] == [r.start for r in own[1::2]]
            own = own[::2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= 2048
    total = sum(r.length for r in rows)
    assert len(sequences) * 2048 <= 1.02 * total + 2048


def test_differencing_balances_and_adds_windows():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(packing.differencing(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(packing.windows_for(np.array([6, 6, 6]), 10))) == [1, 1, 1]


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_periodic_runs_equal_all_diagonals(docs, texts):
    got = {row.doc_id: row for row in repetition.periodic_runs(docs).collect()}
    assert repetition.periodic_runs(docs).count() == docs.count()
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 2000:
            continue
        runs = plain_runs(words)
        kept = [
            word for at, word in enumerate(words) if not any(start + period <= at < start + length for start, period, length in runs)
        ]
        listed = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        row = got[k]
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        if runs:
            start, period, length = min(runs, key=lambda r: (-r[2], r[0], r[1]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, period, 1000 * length // period)
        else:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4
    assert got[len(texts) - 1][1:6] == (1, 0, 100_000, 1, 100_000_000)


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcde"])
def test_runs_of_small_alphabets(alphabet):
    rng = random.Random(len(alphabet))
    for _ in range(300):
        words = rng.choices(alphabet, k=rng.randint(0, 120))
        words = words[: rng.randint(0, 40)] * rng.randint(1, 5) + words
        found = repetition.runs(np.array([ord(c) for c in words], np.int64)).tolist()
        assert [(start, period, end - start) for start, end, period in found] == plain_runs(words)


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds with every distance computed."""
    split = np.stack(np.split(vectors, parts, axis=1))
    books = split[:, :entries].copy()
    for step in range(rounds + 1):
        distance = ((split[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if step == rounds:
            return nearest, distance.min(axis=2).sum(axis=0), books
        for k in range(parts):
            for entry in range(books.shape[1]):
                own = split[k][nearest[k] == entry]
                if len(own):
                    books[k][entry] = own.sum(axis=0) // len(own)


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(size=(900, 8)), np.tile(rng.normal(size=8), (300, 1)), rng.integers(-2, 3, (400, 8)) / 4])
    values = values[rng.permutation(len(values))].astype(np.float32).astype(float)
    rows = [(k, v.tolist(), None if k % 7 == 0 else k % 5, "x") for k, v in enumerate(values)]
    odd = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(10_000 + k, v, 1, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    got = {r.vec_id: r for r in vector_codes.vector_codes(table, entries=40).collect()}
    codes, errors, books = plain_codes(np.floor(values * 1024).astype(np.int64), 4, 40, 4)
    by_label = defaultdict(int)
    for k, row in enumerate(rows[: len(values)]):
        by_label[row[2]] += int(errors[k])
    assert len(got) == len(values)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    for k, row in enumerate(rows[: len(values)]):
        expected = (bytes(codes[:, k].tolist()).hex(), int(errors[k]), by_label[row[2]], digest)
        assert (got[k].code, got[k].error, got[k].label_error, got[k].codebooks_sha256) == expected


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert repetition.periodic_runs(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.vector_codes(vectors).count() == 0
    one = spark.createDataFrame([(3, [0.5] * 4, None)] * 2, vectors.schema)
    assert vector_codes.vector_codes(one).select("code", "error", "label_error").distinct().collect() == [("00000000", 0, 0)]
    assert docs.where(F.col("text").isNull()).count() == 1
