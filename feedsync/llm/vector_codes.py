"""Short codes for vectors: each part is replaced by its nearest codebook entry.

The codebooks are fitted to all vectors by k-means. Each batch of vectors is
kept as metric trees, one per part, built from the middle by the anchors
hierarchy. A ball of a tree knows how many parts it holds and their sum. Going
down, it inherits the entries that may be nearest to any of its parts and drops
those that cannot; once one is left, the ball belongs to it as a whole, and its
sum is added without a look at the parts.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import broadcast_if_small, saved
from feedsync.session import ship_package

SCALE = 1024
LARGEST = 1 << 22  # up to here, sums of squares are exact in double precision
LEAF = 128


class Tree(NamedTuple):
    """Balls over points, the first one holding all. Ball k holds the points
    ``order[first[k]:last[k]]``; a leaf has no children (-1)."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The nearest of ``count`` anchors for each point; fewer anchors if all points lie on one.

    Each new anchor is the point furthest from its own. It takes over points
    that are nearer to it; those within half the way between both anchors are not.
    """
    places = [0]
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    owner = np.zeros(len(points), np.int64)
    while len(places) < count:
        new = int(distance.argmax())
        if distance[new] == 0:
            break
        halfway = np.sqrt(((points[places] - points[new]) ** 2).sum(axis=1)) / 2
        maybe = np.flatnonzero(distance >= halfway[owner])
        own = np.sqrt(((points[maybe] - points[new]) ** 2).sum(axis=1))
        nearer = own < distance[maybe]
        distance[maybe[nearer]] = own[nearer]
        owner[maybe[nearer]] = len(places)
        places.append(new)
    return owner


class Ball(NamedTuple):
    total: np.ndarray
    count: int
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()
    places: np.ndarray | None = None


def leaf(points: np.ndarray, places: np.ndarray) -> Ball:
    own = points[places]
    total = own.sum(axis=0)
    centre = total / len(own)
    return Ball(total, len(own), centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())), (), places)


def joined(balls: list[Ball]) -> Ball:
    """One ball over all: again and again, the two that fit into the smallest ball are merged."""
    centre, radius = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    around = np.sqrt(((centre[:, None] - centre) ** 2).sum(axis=2)) + radius + radius[:, None]
    np.fill_diagonal(around, np.inf)
    live = np.ones(len(balls), bool)
    a = 0
    for _ in range(len(balls) - 1):
        a, b = divmod(int(around.argmin()), len(balls))
        pair = balls[a], balls[b]
        total, count = pair[0].total + pair[1].total, pair[0].count + pair[1].count
        middle = total / count
        reach = max(float(np.sqrt(((ball.centre - middle) ** 2).sum())) + ball.radius for ball in pair)
        balls[a] = Ball(total, count, middle, reach, pair)
        live[b] = False
        centre[a], radius[a] = middle, reach
        around[a] = np.where(live, np.sqrt(((centre - middle) ** 2).sum(axis=1)) + radius + reach, np.inf)
        around[a, a] = around[b] = np.inf
        around[:, a], around[:, b] = around[a], np.inf
    return balls[a]


def build(points: np.ndarray, places: np.ndarray) -> Ball:
    """The ball of some points: anchors first, then the balls within and above them."""
    owner = anchors(points[places], int(len(places) ** 0.5)) if len(places) > LEAF else np.zeros(1, np.int64)
    if not owner.any():
        return leaf(points, places)
    return joined([build(points, places[owner == k]) for k in range(owner.max() + 1)])


def grow(points: np.ndarray) -> Tree:
    """The metric tree of integer points, laid out in arrays."""
    order, rows, size = [], [], 0
    waiting = [(build(points.astype(np.float64), np.arange(len(points))), 0, -1)]
    while waiting:
        ball, first, parent = waiting.pop()
        if parent >= 0:
            rows[parent][2 if rows[parent][2] < 0 else 3] = len(rows)
        waiting += [(child, first + k * ball.children[0].count, len(rows)) for k, child in enumerate(ball.children)][::-1]
        if ball.places is not None:
            order.append(ball.places)
        rows.append([first, first + ball.count, -1, -1, ball.centre, ball.radius, ball.total])
    first, last, left, right, centre, radius, total = map(np.array, zip(*rows))
    return Tree(np.concatenate(order), first, last, left, right, centre, radius, total)


def owners(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(balls, their entries, places, their entries): every point is in one of
    these balls or at one of these places, with its nearest entry; ties go to the first."""
    exact = entries.astype(np.float64)
    squares = (exact**2).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * exact @ exact.T, 0))
    # Of equal entries only the first can own anything.
    _, first = np.unique(entries, axis=0, return_index=True)
    waiting = [(0, np.sort(first))]
    owned, nearest, places = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while waiting:
        ball, maybe = waiting.pop()
        distance = squares[maybe] - 2 * exact[maybe] @ tree.centre[ball] + (tree.centre[ball] ** 2).sum()
        best = distance.argmin()
        # The least by which any point of the ball is nearer to the best entry than to another.
        lead = distance - distance[best] - 2 * tree.radius[ball] * apart[maybe[best]][maybe]
        maybe = maybe[lead <= 0.5 + 1e-9 * squares[maybe]]
        if len(maybe) == 1:
            owned.append((ball, maybe[0]))
        elif tree.left[ball] < 0:
            own = tree.order[tree.first[ball] : tree.last[ball]]
            places.append(own)
            nearest.append(maybe[(squares[maybe] - 2 * points[own] @ exact[maybe].T).argmin(axis=1)])
        else:
            waiting += [(tree.left[ball], maybe), (tree.right[ball], maybe)]
    balls, entry = np.array(owned, np.int64).reshape(-1, 2).T
    return balls, entry, np.concatenate(places), np.concatenate(nearest)


def codes_of(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point."""
    balls, owner, places, nearest = owners(tree, points, entries)
    out = np.zeros(len(points), np.int64)
    out[places] = nearest
    for ball, entry in zip(balls, owner):
        out[tree.order[tree.first[ball] : tree.last[ball]]] = entry
    return out


def sums_of(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per entry, the sum of the points nearest to it, and behind that their number."""
    balls, owner, places, nearest = owners(tree, points, entries)
    out = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    np.add.at(out, owner, np.column_stack((tree.total[balls], tree.last[balls] - tree.first[balls])).astype(np.int64))
    np.add.at(out, nearest, np.column_stack((points[places], np.ones(len(places)))).astype(np.int64))
    return out


def packed(*arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, *arrays)
    return out.getvalue()


def unpacked(data: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(data)) as stored:
        return [stored[name] for name in stored.files]


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down; one row per vector."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return values.astype(np.int64).reshape(-1, size)


def planted(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """Per batch of vectors one row: ids, labels, points, and a tree per part."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = whole_numbers(batch.column("embedding"), size)
                trees = [packed(*grow(part)) for part in np.split(points, parts, axis=1)]
                ids, labels = ([batch.column(name).to_pylist()] for name in ("vec_id", "label"))
                columns = [
                    pa.array(ids, pa.list_(batch.schema.field("vec_id").type)),
                    pa.array(labels, pa.list_(batch.schema.field("label").type)),
                    pa.array([packed(points.astype(np.int32))]), pa.array([trees], pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "points", "trees"])

    kinds = dict(vectors.dtypes)
    schema = f"ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, points binary, trees array<binary>"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(compute, schema)


def trees_of(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, int, np.ndarray, Tree]]:
    """(row, part, points, tree) for each stored tree."""
    for row in range(len(batch)):
        (points,) = unpacked(batch.column("points")[row].as_py())
        for k, part in enumerate(np.split(points.astype(np.float64), parts, axis=1)):
            yield row, k, part, Tree(*unpacked(batch.column("trees")[row][k].as_py()))


def refitted(forest: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it.

    Sums are added up within each task, then over tasks; what reaches the driver
    is as large as the codebooks. Entries without parts stay as they are.
    """
    parts, entries, width = codebooks.shape

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, k, points, tree in trees_of(batch, parts):
                sums[k] += sums_of(tree, points, codebooks[k])
        cells = np.flatnonzero(np.repeat(sums[..., -1:], width + 1, axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "value"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in forest.mapInArrow(compute, "cell long, value long").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)


def coded(forest: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every vector."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: dict[int, list[np.ndarray]] = {}
            errors: dict[int, np.ndarray] = {}
            for row, k, points, tree in trees_of(batch, len(codebooks)):
                code = codes_of(tree, points, codebooks[k])
                codes.setdefault(row, []).append(code)
                errors[row] = errors.get(row, 0) + ((points - codebooks[k][code]) ** 2).sum(axis=1)
            for row, found in codes.items():
                digits = np.stack(found, axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[row].values, batch.column("labels")[row].values,
                        pa.array([digits[at : at + width] for at in range(0, len(digits), width)]),
                        pa.array(errors[row].astype(np.int64)),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    kinds = {name: kind[len("array<") : -1] for name, kind in forest.dtypes}
    return forest.mapInArrow(compute, f"vec_id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Compress vectors to one byte per part by codebooks of up to 256 entries.

    Components are scaled by ``SCALE`` and rounded down. The codebooks start as
    the parts of the vectors with the smallest vec_ids and are fitted in
    ``rounds`` rounds of k-means over all vectors, exactly, ties going to the
    first entry. One row per vector: vec_id, label, code (two hex digits per
    part), error (squared distance to what the code stands for), label_error
    (summed over the vectors of the label, NULL being one) and codebooks_sha256.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite
    component, or differ in length from the one with the smallest vec_id.
    Repeated rows are coded once each. No vectors give no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.size("embedding") > 0).where(finite)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    size = len(first[0][0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    start = whole_numbers(pa.array([row[0] for row in first if len(row[0]) == size], pa.list_(pa.float64())), size)
    codebooks = np.stack(np.split(start, parts, axis=1))
    forest = saved(planted(usable.where(F.size("embedding") == size), size, parts), "vector-trees")
    for _ in range(rounds):
        codebooks = refitted(forest, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = saved(coded(forest, codebooks), "vector-codes")
    errors = saved(rows.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("__label"))).drop("__label").withColumn(
        "codebooks_sha256", F.lit(digest)
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table compressed to four bytes per vector."""
    return vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
