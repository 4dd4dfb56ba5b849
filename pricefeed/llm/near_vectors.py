"""Groups of vectors with nearly the same direction, found block by block.

Scaled to length one, two vectors with a cosine of ``c`` lie at a squared distance
of ``2 - 2c``. A fixed random rotation spreads this distance evenly over the
coordinates, which are split into blocks of few dimensions. The budget is divided
among the blocks in proportion to their dimensions: at least one block of any close
pair keeps within its share. So only pairs within the share of some block can be
close, and the union of these candidates is checked with the full vectors.

The join runs on packs of vectors that lie on the same sides of many planes. In each
block a pack is a ball; packs whose balls are too far apart in every block never meet.
Of two packs that do, a task compares the blocks of all vectors, then the exact cosines
of the candidates. It returns how many links each vector has and which vectors are
connected, never the pairs, so a large group of near copies is spread over packs
like any other rows. Vectors that are equal in all components travel once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.components import connected_components
from pricefeed.llm.scratch import scratch_tables, settled, small_side
from pricefeed.llm.words import sliced

#: Dimensions of a block, vectors in a pack, and how many of them a task compares with another pack at once.
BLOCK, PACK, ROWS = 16, 8192, 1024
#: Slack for the rounding of single-precision block distances; only adds candidates.
SLACK = 1e-4


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings its largest component near one; loses no digit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one under a rotation that depends on their width only."""
    width = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ turn


def blocks(width: int) -> list[slice]:
    return [slice(at, min(at + BLOCK, width)) for at in range(0, width, BLOCK)]


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns that may hold links, and the links among them, for all pairs of two sets of vectors."""
    width = a.shape[1]
    turned_a, turned_b = rotated(a).astype(np.float32), rotated(b).astype(np.float32)
    near = np.zeros((len(a), len(b)), bool)
    for block in blocks(width):
        left, right = turned_a[:, block], turned_b[:, block]
        share = (2 - 2 * cosine) * left.shape[1] / width + SLACK
        # |x - y|^2 <= share, with the constant parts of each side taken out of the comparison.
        product = left @ right.T
        product -= ((left * left).sum(axis=1) / 2)[:, None]
        near |= product >= ((right * right).sum(axis=1) - share) / 2
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    left, right = a[rows], b[columns]
    exact = left @ right.T / (np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1))
    return rows, columns, near[np.ix_(rows, columns)] & (exact >= cosine)


def joined(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest label that links lead to, for the labels of rows and columns."""
    while True:
        order = np.argsort(b)
        least = np.where(links.any(axis=1), np.minimum(a, b[order][links[:, order].argmax(axis=1)]), a)
        order = np.argsort(least)
        new = np.where(links.any(axis=0), np.minimum(b, least[order][links[order].argmax(axis=0)]), b)
        if (least == a).all() and (new == b).all():
            return a, b
        a, b = least, new


def _vectors(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = values.value_lengths().to_numpy()
    return width, np.concatenate([[0], np.cumsum(width)]), values.flatten().to_numpy()


def _placed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each vector with the sides of up to 62 planes on which it lies, as a number."""
    width, first, flat = _vectors(batch.column("vector"))
    place = np.zeros(len(width), np.int64)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        side = rotated(scaled(flat[first[rows][:, None] + np.arange(w)].astype(float)))[:, :62] > 0
        place[rows] = side @ (1 << np.arange(side.shape[1], dtype=np.int64)[::-1])
    return pa.record_batch([*batch.columns, pa.array(width.astype(np.int32)), pa.array(place)], [*batch.schema.names, "width", "place"])


def _pack(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    turned = rotated(scaled(vectors.astype(float)))
    centre = turned.mean(axis=0)
    reach = [np.sqrt(((turned[:, block] - centre[block]) ** 2).sum(axis=1).max()) for block in blocks(vectors.shape[1])]
    return pa.record_batch({
        "width": pa.array([vectors.shape[1]], pa.int32()), "centre": pa.array([centre.tolist()]), "reach": pa.array([reach], pa.list_(pa.float64())),
        "ids": pa.array([ids.tobytes()], pa.binary()), "copies": pa.array([copies.tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary()),
    })


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs of up to ``size`` vectors of one width, in the order in which they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def full(w: int, least: int) -> Iterator[pa.RecordBatch]:
            while sum(len(part[0]) for part in waiting[w]) >= least:
                ids, copies, vectors = (np.concatenate(part) for part in zip(*waiting[w]))
                yield _pack(ids[:size], copies[:size], vectors[:size])
                waiting[w] = [(ids[size:], copies[size:], vectors[size:])]

        for batch in batches:
            width, first, flat = _vectors(batch.column("vector"))
            for w in np.unique(width).tolist():
                rows = np.flatnonzero(width == w)
                own = (batch.column(c).to_numpy()[rows] for c in ("id", "copies"))
                waiting.setdefault(w, []).append((*own, flat[first[rows][:, None] + np.arange(w)]))
                yield from full(w, size)
        for w in waiting:
            yield from full(w, 1)

    return run


def _compared(cosine: float, kind: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """``id, links, other``: the links of each vector of two packs with the other pack, and ids that are connected."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.zeros((3, 0), np.int64)]
        for n in range(batch.num_rows):
            (a_ids, a_copies, a), (b_ids, b_copies, b) = (
                (np.frombuffer(batch.column(side + "ids")[n].as_py(), np.int64), np.frombuffer(batch.column(side + "copies")[n].as_py(), np.int64),
                 scaled(np.frombuffer(batch.column(side + "vectors")[n].as_py(), kind).reshape(-1, batch.column("width")[n].as_py()).astype(float)))
                for side in ("a_", "b_")
            )
            same, label, count = batch.column("same")[n].as_py(), b_ids.copy(), np.zeros(len(b_ids), np.int64)
            for at in range(0, len(a), ROWS):
                i, j, links = linked(a[at : at + ROWS], b, cosine)
                if same:
                    links &= (i + at)[:, None] != j
                if not links.any():
                    continue
                own, other = joined(a_ids[at + i], label[j], links)
                found.append(np.stack([a_ids[at + i], links.astype(float) @ b_copies[j], own]).astype(np.int64))
                found.append(np.stack([label[j], np.zeros(len(j), np.int64), other]))
                label[j] = other
                if not same:
                    count[j] += (a_copies[at + i] @ links.astype(float)).astype(np.int64)
            found.append(np.stack([b_ids, count, b_ids])[:, count > 0])
        out = np.concatenate(found, axis=1)
        out = out[:, (out[1] > 0) | (out[0] != out[2])]
        return pa.record_batch([pa.array(part) for part in out], ["id", "links", "other"])

    return rows


def _meetings(packs: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a, b`` of packs whose balls come close enough in some block, each pair once and each pack with itself.

    One narrow row stands for each pack. The rows of one side are copied to as many
    tasks as a shuffle has, so that no task compares all of them.
    """
    spread = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = packs.select("pack", "width", "centre", "reach")
    left = balls.select(*(F.col(c).alias(f"a_{c}") for c in balls.columns), F.pmod(F.xxhash64("pack"), F.lit(spread)).cast("int").alias("part"))
    right = balls.select(*(F.col(c).alias(f"b_{c}") for c in balls.columns), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    apart = lambda at: F.aggregate(
        F.zip_with(F.slice("a_centre", at * BLOCK + 1, BLOCK), F.slice("b_centre", at * BLOCK + 1, BLOCK), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x
    )
    share = lambda at: F.least(F.lit(BLOCK), F.col("a_width") - at * BLOCK) * (2 - 2 * cosine) / F.col("a_width") + SLACK
    close = F.exists(F.sequence(F.lit(0), F.size("a_reach") - 1), lambda at: F.sqrt(apart(at)) <= F.sqrt(share(at)) + F.get("a_reach", at) + F.get("b_reach", at))
    pairs = left.join(right, "part").where("a_width = b_width and a_pack <= b_pack")
    return pairs.where(close).select(F.col("a_pack").alias("a"), F.col("b_pack").alias("b"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, pack: int = PACK) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row for each row of ``vectors``.

    Rows are linked if the cosine of their ``embedding`` is ``cosine`` or more, in
    double precision. ``n_links`` counts the other rows that a row is linked with,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` marks
    the rows that carry it. Vectors that are null, empty or zero, or hold a null,
    NaN or infinity are linked with nothing; so are vectors of different widths, and
    rows without a vec_id, whose component is null and which are kept. Rows that
    repeat a vec_id with another vector share the links of both. ``pack`` vectors travel together.
    """
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    values = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("vector"))
    rows = rows.withColumn("vector", F.when(F.col("vec_id").isNotNull() & _usable(F.col("vector")), F.col("vector")))
    packed = "width int, centre array<double>, reach array<double>, ids binary, copies binary, vectors binary"
    with scratch_tables(vectors.sparkSession) as store:
        distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        kind = "array<float>" if single else "array<double>"
        placed = store(distinct.select("id", "copies", "vector").mapInArrow(sliced(_placed, "vector"), f"id long, copies long, vector {kind}, width int, place long"))
        parts = -(-placed.count() // pack) or 1
        ordered = placed.repartitionByRange(parts, "width", "place", "id").coalesce(parts)
        packs = store(ordered.mapInArrow(_packed(pack), packed).withColumn("pack", F.monotonically_increasing_id()))

        side = lambda name: packs.select(F.col("pack").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("ids", "copies", "vectors")), *(["width"] if name == "a" else []))
        tiles = _meetings(packs, cosine).join(side("a"), "a").join(side("b"), "b").withColumn("same", F.expr("a = b"))
        found = store(tiles.mapInArrow(sliced(_compared(cosine, "<f4" if single else "<f8"), "a_vectors"), "id long, links long, other long"))

        copied = small_side(store(distinct.where("copies > 1").select("vector", F.col("id").alias("first"), "copies")))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
        named = rows.join(copied, "vector", "left").select("vec_id", F.coalesce("first", "vec_id").alias("id"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("others"))
        return settled(
            named.join(links, "id", "left").join(components, "id", "left")
            .select("vec_id", (F.col("others") + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )
