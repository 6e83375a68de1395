"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsync.llm.ranking import ROWS_PER_BUCKET, running_total
from feedsync.llm.tables import broadcast_if_small, documents, saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
SURE = 1e-9  # chances closer to 0 or 1 than this count as this close
LAP = 1 << 40  # puts documents that were drawn already behind all others


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add target: the words to take from each source.

    ``sizes`` has one row (source, source_size) per source. Sources in code
    point order, NULL last, get ``weights`` in turn and share the sum of all
    sizes by weight. No target exceeds ``MAX_COPIES`` times its source; what is
    cut off is shared again among the rest. With sources sorted by their cap
    per unit of weight, the common level is the highest one that results from
    capping all sources before some place.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights))
    capped = sizes.withColumn("weight", weight).withColumn("cap", MAX_COPIES * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = capped.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def digits(size: str) -> Column:
    """Binary digits of a size. Documents of equally many digits have equal chances."""
    return F.length(F.bin(size))


def inclusion_chances(classes: DataFrame) -> DataFrame:
    """Add whole, the certain copies of every document, and chance, that of one copy more.

    ``classes`` has one row (source, digits, words, source_size, target) for
    the documents of a source whose sizes have equally many digits. All
    documents of a source get the whole part of target / source_size as
    certain copies. Chances for the rest grow with the digits, as longer texts
    hold more context, up to 1; the words expected from them are those that
    are still missing.
    """
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + SURE)
    longest_first = Window.partitionBy("source").orderBy(F.desc("digits"))
    before = F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum(F.col("words") * F.col("digits")).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    gap = F.col("target") - F.col("whole") * F.col("source_size")
    levels = classes.withColumn("whole", whole).withColumn("level", F.coalesce(F.try_divide(gap - before, left), F.lit(0.0)))
    level = F.max("level").over(Window.partitionBy("source"))
    return levels.withColumn("chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), level * F.col("digits")))).drop("level")


def document_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Number of copies of each document that brings every source to its target.

    ``rows`` is a written table (doc_id, source, size); the result has one row
    (document, source_size, target, chance, copies) for each distinct row,
    where document is the struct of these three.

    Beside the certain copies, documents are ranked by their random odds
    divided by their inclusion odds, and taken in that order while they fit
    into the words still missing. Smaller ones then fill what is left, in
    rounds; documents that were drawn come again after all others, up to
    ``MAX_COPIES``. When none fits any more, the smallest is added if that
    lands nearer. A source thus misses its target by at most half the size of
    its smallest document that could still be repeated. Random numbers depend
    on doc_id and ``seed`` alone, so reruns agree. Repeated rows share one
    decision.
    """
    units = rows.groupBy("doc_id", "source", "size").agg(F.sum("size").alias("words"))
    classes = saved(
        rows.groupBy("source", digits("size").alias("digits")).agg(F.sum("size").alias("words"), F.count("*").alias("documents")),
        "size-classes",
    )
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("documents").alias("documents"))
    targets = source_targets(sizes.select("source", "source_size")).withColumnRenamed("source", "s")
    sources = sizes.drop("source_size").join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    named = classes.drop("documents").withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    chances = saved(inclusion_chances(named).withColumnsRenamed({"source": "s", "digits": "d"}).drop("words"), "chances")

    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    chance = F.greatest(F.least("chance", F.lit(1 - SURE)), F.lit(SURE))
    # At most a quarter of a source's ranks lie within one unit, whatever the chances are.
    per_bucket = F.ceil(F.col("documents") / ROWS_PER_BUCKET) / 4
    same_class = F.col("source").eqNullSafe(F.col("s")) & (digits("size") == F.col("d"))
    plan = saved(
        units.join(broadcast_if_small(chances), same_class)
        .withColumn("rank", F.ln(draw / (1 - draw)) - F.ln(chance / (1 - chance)))
        .select(
            F.struct("doc_id", "source", "size").alias("document"), "words", "source_size", "target", "chance", "rank",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
            F.floor(F.col("rank") * per_bucket).alias("bucket"), F.col("whole").alias("copies"),
            (F.col("target") - F.col("whole") * F.col("source_size")).alias("gap"),
        ),
        "mix",
    )
    open_ = f"words > 0 and words <= gap and copies < {MAX_COPIES}"
    left = saved(plan.where(open_).select("document", "group", "words", "rank", "bucket", "copies", "gap"), "mix-left")
    drawn = plan.limit(0).select("document")
    while not left.isEmpty():
        # The first document of each source fits, so every round takes some.
        placed = saved(running_total(left, "group", "bucket", ["rank", "document"], "words"), "mix-placed")
        taken = F.col("before") + F.col("words") <= F.col("gap")
        filled = saved(placed.where(taken).groupBy("group").agg(F.sum("words").alias("filled")), "mix-filled")
        drawn = drawn.union(placed.where(taken).select("document"))
        again = placed.withColumn("again", taken.cast("int")).join(broadcast_if_small(filled), "group").withColumns({
            "gap": F.col("gap") - F.col("filled"), "copies": F.col("copies") + F.col("again"),
            "bucket": F.col("bucket") + F.col("again") * LAP,
        })
        left = saved(again.where(open_).select(left.columns), "mix-left")

    more = drawn.groupBy("document").agg(F.count("*").alias("drawn"))
    chosen = saved(
        plan.join(more, "document", "left").withColumn("copies", F.col("copies") + F.coalesce("drawn", F.lit(0))).select(
            "document", "group", "words", "rank", "source_size", "target", "chance", "copies"
        ),
        "mix-drawn",
    )
    smallest = F.min(F.when((F.col("words") > 0) & (F.col("copies") < MAX_COPIES), F.struct("words", "rank", "document")))
    missing = F.first("target") - F.sum(F.col("words") * F.col("copies"))
    nearer = chosen.groupBy("group").agg(smallest.alias("next"), missing.alias("missing")).where("next.words < 2 * missing")
    added = broadcast_if_small(saved(nearer.select("next.document", F.lit(1).alias("added")), "mix-added"))
    return chosen.join(added, "document", "left").select(
        "document", "source_size", "target", "chance", (F.col("copies") + F.coalesce("added", F.lit(0))).alias("copies")
    )


def size_in_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken for every row of ``docs``.

    size counts words and is 0 for NULL. taken is copies times size: the words
    that the mix holds of the document. A NULL source is a source like others.
    """
    rows = saved(docs.select("doc_id", "source", size_in_words().alias("size")), "sized")
    return (
        rows.withColumn("document", F.struct("doc_id", "source", "size"))
        .join(document_copies(rows, seed), "document")
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with its columns as they are."""
    rows = saved(docs.select("doc_id", "source", size_in_words().alias("size")), "sized")
    wanted = document_copies(rows, seed).where("copies > 0").select(F.col("document").alias("__document"), F.col("copies").alias("__copies"))
    return (
        docs.withColumn("__document", F.struct("doc_id", "source", size_in_words().alias("size")))
        .join(broadcast_if_small(saved(wanted, "copies")), "__document")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
        .select(*[f"`{c}`" for c in docs.columns])
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to source weights 5, 2, 1 in turn."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
