"""Corpus operators against brute-force versions, on rows built here that include odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import resource
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedsync.llm import (
    decontamination, embeddings, language_id, language_model, linear, mixing, quality, sharding, simhash, token_counts, toxicity,
)
from feedsync.llm import words as W
from feedsync.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
SYLLABLES = "ra to mi ke lu son dar vel pim gro".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, NULLs, blanks, repeated rows and a long text."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:12] + [t + " extra" for t in texts[12:20]] + [t.upper() for t in texts[20:24]]
    texts += [None, "", " \n\t ", "123 456", "...", "É é\x0bÉ", "one two", prose(rng, 20_000), "x" * 70_000]
    made = [(i, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", None]), None, "x") for i, t in enumerate(texts)]
    return made + made[3:6]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_hashes_and_words_equal_plain_ones():
    rng = random.Random(1)
    data = bytes(rng.randrange(256) for _ in range(2000))
    starts = np.array([rng.randrange(1800) for _ in range(500)])
    ends = starts + np.array([rng.randrange(150) for _ in range(500)])
    assert W.xxh64(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts, ends)]
    texts = [b"a  b\nc ", None, b"", b"long word " * 50, b"\x1c \x00"]
    for size in (7, 1 << 20):
        got = defaultdict(list)
        for found in W.words(texts, size=size):
            for a, b, row in zip(found.starts, found.ends, found.row):
                got[row].append(found.data[a:b])
        assert [got[k] for k in range(len(texts))] == [(t or b"").split() for t in texts]


def test_connected_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def plain_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(prints, linked)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got} == {(i, prints[i], expected[i]) for i in prints}
    kept = simhash.one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 3])
def test_fingerprint_links_at_any_distance(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(63) for _ in range(10)]
    prints += [p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in prints]
    prints += [p ^ 1 for p in prints]
    prints = dict(enumerate(dict.fromkeys(prints)))
    table = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    found = [(r.a, r.b) for r in simhash.fingerprint_links(table, distance).collect()]
    all_pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    assert components(prints, found) == components(prints, all_pairs)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 64))
    near = base[:25] + rng.standard_normal((25, 64)) * np.linspace(0.02, 0.3, 25)[:, None]
    vectors = [v.astype("f4").tolist() for v in np.concatenate([base, near, near[:3]])]
    vectors += [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, vectors[0], [1.0, 2.0]]
    labels = [i % 5 % 2 if i < 40 else (i - 40) % 25 % 5 % 2 for i in range(len(vectors))]
    labels[-2] = None
    got = embeddings.near_duplicates(
        spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<float>, label int")
    ).collect()

    def cosine(a, b):
        if any(not v or None in v or len(v) != len(a) or not np.isfinite(v).all() or not np.any(v) for v in (a, b) if a and b) or not a or not b:
            return -1
        a, b = np.array(a, "f8"), np.array(b, "f8")
        return a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)

    ids = range(len(vectors))
    linked = [(a, b) for a in ids for b in ids if a < b and labels[a] is not None and labels[a] == labels[b] and cosine(vectors[a], vectors[b]) >= 0.98]
    counts, expected = Counter(x for pair in linked for x in pair), components(ids, linked)
    assert len(linked) > 10
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (counts[i], expected[i], expected[i] == i) for i in ids}


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_equals_window_search(spark, docs, rows, empty):
    items = [(1, " ".join(rows[3][1].split()[:14])), (20, rows[4][1]), (3, "one TWO"), (4, None), (5, "!"), (6, "É é é"), (7, "ra ra never"), (1, "one two")]
    windows = defaultdict(set)
    for item, text in items:
        found = plain_words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(str(item))
    expected = {}
    for doc_id, text, *_ in rows:
        found, hit, held = plain_words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= owners
        expected[doc_id] = len(found), len(hit), sorted(held), bool(hit)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, table).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == expected
    assert any(e[3] for e in expected.values())
    assert decontamination.contamination(docs, empty.selectExpr("doc_id as item_id", "text")).where("contaminated").count() == 0


def test_proximity_matches_allow_slack(spark):
    docs = spark.createDataFrame([(1, "red fox jumps over lazy dogs"), (2, "red brown fox jumps over lazy dogs"), (3, "dogs over fox")], "doc_id long, text string")
    wanted = spark.createDataFrame([(9, "red fox jumps over".split())], "phrase long, terms array<string>")
    index = decontamination.build_index(docs, wanted.select(F.explode("terms").alias("term")).distinct())
    assert decontamination.find_phrases(index, wanted).select("doc").distinct().count() == 1
    assert decontamination.find_phrases(index, wanted, slack=1).select("doc").distinct().count() == 2


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    letters = {"aa": "abcde", "bb": "defgh"}
    made = [(i, " ".join("".join(rng.choices(letters[l], k=4)) for _ in range(30)), l) for i, l in enumerate(["aa", "bb"] * 40)]
    made += [(100, None, "aa"), (101, "12 .", "bb"), (102, "", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(table, language_id.train(table.where("doc_id % 4 > 1"))).collect()}
    assert all(got[i].lang_pred == l for i, _, l in made[:80])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (100, 101, 102))
    assert language_id.with_language(table).count() == 80
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in language_id.with_language(unlabelled).collect()) == list(range(80))
    assert language_id.identify(table, language_id.train(empty)).where("lang_pred != 'und'").count() == 0


def test_any_number_of_languages_is_compared(spark):
    rng = random.Random(3)
    made = [(k, prose(rng, 6), f"junk {k}") for k in range(1001)] + [(2000, prose(rng, 40), None), (2001, "Ra", None), (2002, "?", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    grams = lambda text: np.concatenate(language_id.ngram_buckets([text])[1])
    shares = {}
    for _, text, lang in made[:1001]:
        counts = 1.0 + np.bincount(grams(text), minlength=language_id.BUCKETS)
        shares[lang] = np.log(counts / counts.sum()).astype("f4")
    asked = table.where("doc_id % 100 = 0 or doc_id > 1000")
    got = language_id.identify(asked, language_id.train(table)).collect()
    assert len(got) == 14 and {r.lang_pred for r in got if r.doc_id == 2002} == {"und"}
    for r in got:
        if r.doc_id != 2002:
            totals = {lang: share[grams(r.text)].sum(dtype="f8") for lang, share in shares.items()}
            best = max(totals, key=totals.get)
            assert r.lang_pred == best
            assert math.isclose(r.score, 1 / sum(math.exp(t - totals[best]) for t in totals.values()), rel_tol=1e-6)


def test_predicted_languages_fill_missing_ones(spark):
    made = [(1, "abc abd abc", "aa", "x"), (2, "xyz xyy xyz", "bb", "y"), (3, "xyz yyz", None, "z"), (3, "xyz yyz", None, "z"), (4, None, "aa", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, lang_pred string")
    kept = language_id.with_language(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [made[0], made[1], (3, "xyz yyz", "bb", "z"), (3, "xyz yyz", "bb", "z")]


def test_curve_visits_every_cell_in_single_steps():
    order = sorted(((sharding.hilbert_index((x, y, z), 2), (x, y, z)) for x in range(4) for y in range(4) for z in range(4)))
    assert [i for i, _ in order] == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(order, order[1:]))


def test_shards_are_even_and_gapless(docs, rows, empty):
    got = sharding.sharded(docs)
    slots = defaultdict(list)
    for r in got.select("shard", "slot").collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.text or "" for r in got.collect()) == sorted(r[1] or "" for r in rows)
    assert sharding.shard_documents(empty).count() == 0


def test_shards_keep_the_other_columns_of_repeated_rows(spark):
    made = [(1, "t", "aa", None, note) for note in ("first", "second", "second")] + [(None, None, None, None, "third")]
    got = sharding.sharded(spark.createDataFrame(made, "doc_id long, text string, lang string, source string, note string"), 2)
    assert sorted(r.note for r in got.collect()) == ["first", "second", "second", "third"]
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_sources_with_a_common_beginning_lie_apart(spark):
    rows = [(k, "aa", f"https://crawl.example/{'ab'[k % 2]}", 100) for k in range(400)] + [(400, None, None, 100)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, size long")
    placed = sharding.with_cells(table, ["lang", "source", "size"])
    cells = {source: {r[0] for r in placed.where(F.col("source") == source).select("__cell").collect()} for source in (rows[0][2], rows[1][2])}
    assert placed.count() == len(rows) and [len(found) for found in cells.values()] == [1, 1]
    assert len(set.union(*cells.values())) == 2
    steps = {r.value: r.step for r in sharding.text_steps(table, "source", 16).collect()}
    assert steps == {rows[0][2]: 4, rows[1][2]: 12}


def test_each_file_of_shards_is_a_run_of_the_curve(spark, docs, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins shuffle, as they do for large tables
    try:
        sharding.sharded(docs).write.parquet(f"{tmp_path}/shards")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    files = [pq.read_table(f, columns=["shard", "slot"]).to_pylist() for f in tmp_path.glob("shards/*.parquet")]
    runs = sorted([(r["shard"], r["slot"]) for r in rows] for rows in files if rows)
    assert sum(runs, []) == sorted(sum(runs, []))


def test_mix_meets_targets(spark, empty):
    rng = random.Random(4)
    made = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", None])) for i in range(900)] + [(5000, None, "d"), (5001, "w", "tiny")]
    table = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = mixing.mix(table).join(table.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(made) and all(r.taken <= 3 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1e-6
    assert target["tiny"] == 3 and all(abs(taken[s] - target[s]) <= 3 for s in target)
    again = {r.doc_id: r.taken for r in mixing.mix(table.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    assert mixing.mix(empty).count() == 0 and mixing.mixed(table).count() == sum(r.copies for r in got)


def test_mix_ends_within_half_of_the_smallest_document(spark):
    rng = random.Random(12)
    sizes = [(i, "long", 1 << rng.randrange(4, 16)) for i in range(60)] + [(i, "long", 1) for i in range(60, 80)]
    sizes += [(i, "other", 40_000) for i in range(100, 110)] + [(200, "p", 100), (201, "q", 90), (202, "q", 350), (203, None, 7)]
    sizes += [(204, "q", 0), (205, "zero", 0), (None, "q", 40), (206, "r", 50), (206, "r", 50)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    repeats = Counter(sizes)
    for seed in range(2):
        chosen = defaultdict(list)
        for r in mixing.document_copies(table, seed).collect():
            chosen[r.document.source].append((r.document.size * repeats[tuple(r.document)], r.copies, r.target))
        assert sum(map(len, chosen.values())) == len(repeats)
        for own in chosen.values():
            missing = own[0][2] - sum(words * copies for words, copies, _ in own)
            spare = [words for words, copies, _ in own if words and copies < 3]
            assert all(0 <= copies <= 3 for _, copies, _ in own)
            assert abs(missing) <= min(spare, default=0) / 2 + 1e-6


def test_each_single_document_is_taken_as_often_as_lands_nearest(spark):
    table = spark.createDataFrame([(k, s, 100) for k, s in enumerate("abc")], "doc_id long, source string, size long")
    found = {r.document.source: (round(r.target, 1), r.copies) for r in mixing.document_copies(table).collect()}
    assert found == {"a": (187.5, 2), "b": (75.0, 1), "c": (37.5, 0)}


def test_documents_are_drawn_as_often_as_their_chances_say(spark):
    sizes = [(k, "ab"[k % 2], 4 ** (1 + k // 2 % 4)) for k in range(16_000)]
    found = defaultdict(list)
    for r in mixing.document_copies(spark.createDataFrame(sizes, "doc_id long, source string, size long")).collect():
        found[r.document.source, r.document.size].append((r.copies, int(r.target / r.source_size) + r.chance))
    assert len(found) == 8 and len({round(own[0][1], 6) for own in found.values()}) == 8
    for own in found.values():
        copies, expected = np.mean(own, axis=0)
        assert abs(copies - expected) < 0.04


def test_token_counts_equal_the_library(spark, docs, rows):
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(6)
    parts = ["a", "the", "▁", " ", "  ", "\n", "é", "中", "😀", "\x00", "ing", "1", "<s>", "aaaa", "er", "\t", ".", ","]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(3000)] + ["a" * 3000, "ab" * 2000, " " * 999, None]
    expected = [len(library.encode(t or "")) for t in texts]
    assert token_counts.PieceCounter(model_file).count(texts) == expected
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, model_file).collect()}
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or ""))
        assert got[doc_id] == (len((text or "").encode()), n, n > 4096)


def test_disguised_words_are_restored(spark):
    rng = random.Random(8)
    made = [(i, prose(rng, 30) + " grumpfish" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    sample = linear.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "toxic", F.lit(True))
    disguised = ["ra grumpfi5h", "to grumpf1sh so", "mi g r u m p f i s h", "ke gruuuumpfish", "lu g.r.u.m.p.f.i.s.h"]
    tests = spark.createDataFrame(list(enumerate([*disguised, "ra to mi", None, "", "x" * 70_000])), "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(tests, sample, toxicity.character_counts(table)).collect()}
    assert [got[k] for k in range(9)] == [1] * 5 + [0] * 4


def test_words_disguised_in_places_or_at_length_are_restored(spark):
    rng = random.Random(8)
    made = [(i, prose(rng, 30) + (" grumpfish" if i % 8 else " fex") * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    sample = linear.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "toxic", F.lit(True))
    # Made-up spellings of made-up words.
    disguised = ["mi gr" + "u" * 60 + "mpfish", "g" + "." * 30 + "r" + "." * 30 + "umpfish", "grump-fish", "ra gr.ump.fish", "ra gr u m p fish to", "grum pfish", "f e x"]
    plain = ["ra to mi", "ra. to, mi", "lu-son ra", "ra t o"]
    tests = spark.createDataFrame(list(enumerate(disguised + plain)), "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(tests, sample, toxicity.character_counts(table)).collect()}
    assert [got[k] for k in range(len(got))] == [1] * len(disguised) + [0] * len(plain)


def test_words_written_apart_are_restored_across_cuts_of_long_texts(spark):
    rng = random.Random(8)
    made = [(i, prose(rng, 30) + " grumpfish" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    sample = linear.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "toxic", F.lit(True))
    filler = "ra to mi ke " * 22_000
    tests = [filler[: (1 << 18) - at].rsplit(" ", 1)[0] + " g r u m p f i s h " + filler for at in (4, 12, 20)] + [filler * 2]
    asked = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(asked, sample, toxicity.character_counts(table)).collect()}
    assert [got[k] for k in range(4)] == [1, 1, 1, 0]


def test_character_model_counts_every_document(spark, small, monkeypatch):
    counted = []
    none = np.zeros((2, toxicity.BUCKETS), np.int64)
    monkeypatch.setattr(toxicity, "character_counts", lambda docs: counted.append(docs.count()) or none)
    rows = toxicity.document_toxicity(spark, small).count()
    assert counted == [rows]


def test_quality_is_learned_on_held_out_rows(spark, empty):
    rng = random.Random(9)
    made = [(i, prose(rng, 60) if i % 3 else " ".join(w + "%%%" for w in prose(rng, 60).split()), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    sample = linear.labelled_sample(table.select("doc_id", "text"), table.select("doc_id", "quality"), "quality", F.col("doc_id") < 400)
    got = quality.quality_scores(table, sample).join(table, "doc_id").where("doc_id >= 400")
    assert got.where("predicted = quality").count() >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    none = linear.labelled_sample(empty.select("doc_id", "text"), table.limit(0), "quality", F.lit(True))
    assert {r.score for r in quality.quality_scores(odd, none).collect()} == {0.5}


def test_language_model_is_normalised_and_counts_are_exact(spark, docs, rows, empty):
    train = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 10]
    model = language_model.train(spark.createDataFrame(train, SCHEMA))
    tokens = {r[0]: (r[1] or "").encode().lower().split() + [None] for r in rows}
    counts = Counter(t for r in train for t in tokens[r[0]])
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    for r in language_model.score(docs, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    names = [w for w in counts if w is not None]
    joined = b" ".join(names)
    ends = np.cumsum([len(w) + 1 for w in names]) - 1
    every = np.append(W.xxh64(joined, np.append(0, ends[:-1] + 1), ends).view(np.int64), [language_model.END, 12345])
    for history in (every[0], every[3], language_model.BEGIN, np.int64(999)):
        share = 10 ** language_model.token_scores(model, np.full(len(every), history), every)[2]
        assert math.isclose(share.sum(), 1, rel_tol=1e-9)
    assert language_model.score(docs, language_model.train(empty)).count() == len(rows)


def test_smoothed_scores_equal_a_plain_model(spark, rows):
    texts = [["<s>", *(r[1] or "").lower().encode().split(), None] for r in rows[:70]]
    pairs = Counter(pair for t in texts for pair in zip(t, t[1:]))
    history = Counter(h for t in texts for h in t[:-1])
    before = Counter(w for _, w in pairs)
    of_pairs, of_words = (
        language_model.discounts(*(sum(n == k for n in c.values()) for k in (1, 2, 3, 4))) for c in (pairs, before)
    )
    spread = sum(of_words[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)
    left = defaultdict(float)
    for (h, _), n in pairs.items():
        left[h] += of_pairs[min(n, 3)] / history[h]

    def chance(h, w):
        single = max(before[w] - of_words[min(before[w], 3)], 0) / len(pairs) + spread
        if h not in history:
            return single
        return max(pairs[h, w] - of_pairs[min(pairs[h, w], 3)], 0) / history[h] + left[h] * single

    model = language_model.train(spark.createDataFrame(rows[:70], SCHEMA))
    for r in language_model.score(spark.createDataFrame(rows[60:84], SCHEMA), model).collect():
        own = ["<s>", *(dict((x[0], x[1]) for x in rows)[r.doc_id] or "").lower().encode().split(), None]
        assert math.isclose(r.score, sum(math.log10(chance(h, w)) for h, w in zip(own, own[1:])), rel_tol=1e-9)


def test_a_model_of_many_files_needs_few_open_ones(tmp_path):
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 62, 3000))
    shard = language_model.shard_of(keys, 400)
    parts = [keys[shard == k] for k in range(400)]
    names = tuple(language_model.write_arrays(str(tmp_path), part, part % 97) for part in parts)
    shards = language_model.Shards(str(tmp_path), names, tuple(map(len, parts)), 2)
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (max(map(int, os.listdir("/proc/self/fd"))) + 20, limits[1]))
    try:
        place, value = language_model.look_up(shards, np.append(keys, 5))
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert (np.concatenate(parts)[place[:-1]] == keys).all() and (value[:-1] == keys % 97).all() and place[-1] == -1


def test_pipeline_keeps_the_right_documents(spark, tmp_path):
    rng = random.Random(21)
    texts = {k: prose(rng, 80) for k in range(12)}
    texts |= {20: texts[3], 21: texts[4].upper(), 22: None, 23: "12 34", 24: texts[5] + " " + (leak := prose(rng, 12)) + " " + prose(rng, 40)}
    made = [(k, t, None if k == 7 else "aa", "s") for k, t in texts.items()]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(k, texts[k], "aa") for k in range(12)]


def test_pipeline_keeps_columns_until_the_last_stage(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
        assert {"shard", "slot"} <= set(corpus_pipeline.cut_shards(spark, docs, folder).columns)
