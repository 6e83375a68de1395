"""Benchmark passages in training documents, found in a positional inverted index.

The index holds the postings (word, document, position) of every word that
some benchmark phrase needs. Each phrase first intersects the lists of its
rarest words, shifted by their offsets in the phrase; what is left is checked
against the lists of all its words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.tables import broadcast_if_small, document_key, documents, saved, without

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PROBES = 2


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, NOT_WORD), ""), F.array().cast("array<string>"))


def phrases(items: DataFrame, length: int = 10) -> DataFrame:
    """(item_id, phrase, terms): every run of ``length`` words of each item.

    An item of fewer words is one phrase; an item without words has none.
    phrase is a hash of the words, so equal phrases of several items share it.
    """
    runs = F.expr(f"transform(sequence(1, greatest(size(w) - {length} + 1, 1)), i -> slice(w, i, {length}))")
    return (
        items.select("item_id", words(F.col("text")).alias("w"))
        .where("size(w) > 0")
        .select("item_id", F.explode(runs).alias("terms"))
        .select("item_id", F.xxhash64(F.array_join("terms", " ")).alias("phrase"), "terms")
        .distinct()
    )


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (term, doc, position) of all words of ``docs`` that are in ``vocabulary`` (term)."""
    tokens = docs.select(document_key().alias("doc"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    return saved(tokens.join(broadcast_if_small(vocabulary), "term").select("term", "doc", "position"), "postings")


def find_phrases(index: DataFrame, wanted: DataFrame, slack: int = 0) -> DataFrame:
    """Places (doc, phrase, start, length) where a document holds a phrase.

    ``wanted`` has distinct rows (phrase, terms). With ``slack`` 0 a match is
    the exact phrase. Otherwise it is a proximity match: each word lies within
    ``slack`` positions of where the phrase, aligned on its rarest word, has
    it. Only the lists of the rarest words are read for all phrases; the
    longer lists are joined to the few places that remain.
    """
    frequency = broadcast_if_small(saved(index.groupBy("term").agg(F.count("*").alias("n")), "frequency"))
    slots = wanted.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    by_rarity = Window.partitionBy("phrase").orderBy("n", "offset")
    ranked = saved(slots.join(frequency, "term").withColumn("rank", F.row_number().over(by_rarity) - 1), "phrase-terms")

    probes = saved(ranked.where(F.col("rank") < PROBES), "probes")
    shifts = F.when(F.col("rank") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-slack), F.lit(slack)))
    starts = (
        index.join(broadcast_if_small(probes), "term")
        .withColumn("shift", F.explode(shifts))
        .withColumn("start", F.col("position") - F.col("offset") + F.col("shift"))
    )
    found = (
        starts.groupBy("doc", "phrase", "start", "length")
        .agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("seen"))
        .where(F.col("seen") == F.expr(f"shiftleft(1, least(length, {PROBES})) - 1"))
        .drop("seen")
    )
    found = saved(found, "aligned")

    rest = found.join(ranked.where(F.col("rank") >= PROBES).select("phrase", "offset", "term"), "phrase")
    expected = rest.withColumn(
        "position", F.explode(F.sequence(F.col("start") + F.col("offset") - slack, F.col("start") + F.col("offset") + slack))
    )
    candidates = broadcast_if_small(saved(found.select("doc").distinct(), "aligned-documents"))
    checked = (
        expected.join(index.join(candidates, "doc", "left_semi"), ["doc", "term", "position"])
        .groupBy("doc", "phrase", "start", "length")
        .agg(F.count_distinct("offset").alias("met"))
        .where(F.col("met") == F.col("length") - PROBES)
        .drop("met")
    )
    return found.where(F.col("length") <= PROBES).union(checked)


def covered_words(matches: DataFrame) -> DataFrame:
    """(doc, n_hit): number of words that lie inside at least one match."""
    spans = matches.groupBy("doc", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh_from = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return spans.withColumn("fresh", F.greatest(F.col("end") - fresh_from, F.lit(0))).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))


def matched_documents(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """(document, n_hit, item_ids) of the documents that hold a phrase of some item; a written table."""
    held = saved(phrases(items, length), "phrases")
    wanted = saved(held.select("phrase", "terms").distinct(), "wanted")
    vocabulary = saved(wanted.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    matches = saved(find_phrases(build_index(docs, vocabulary), wanted), "matches")
    in_items = (
        matches.select("doc", "phrase").distinct()
        .join(held.select("phrase", F.col("item_id").cast("string").alias("item")), "phrase")
        .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    return saved(covered_words(matches).join(in_items, "doc").withColumnRenamed("doc", "document"), "contaminated")


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Benchmark overlap of every row of ``docs``.

    Returns doc_id, n_words, n_hit (words inside any occurrence of an item's
    phrase), n_items, item_ids (those items as strings, sorted) and
    contaminated. NULL and blank texts have no words and match nothing;
    repeated rows get equal results; without items nothing is contaminated.
    """
    found = broadcast_if_small(matched_documents(docs, items, length))
    rows = docs.select("doc_id", document_key().alias("document"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(found, "document", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"),
    )


def uncontaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no phrase of any item, with their columns as they are."""
    return without(docs, matched_documents(docs, items, length))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the documents table with the benchmark table, ten words at a time."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(documents(spark, data_dir), items).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
