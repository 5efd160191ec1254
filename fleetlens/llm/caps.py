"""Near-duplicate vectors by spherical-cap filters.

Each filter is a direction, and a vector enters it if it lies in the cap around
it. Similar vectors share caps; unrelated ones seldom do. Directions are the
pairs of two short codes of random vectors, one for either half of the randomly
rotated space, so a vector's caps are listed from two small tables of products
instead of being tried one by one. Vectors that share a cap are compared exactly.

The cap's height grows with the number of vectors, so that caps stay small, and
the number of directions follows from it, so that the expected number of shared
caps, and with it the share of links found, stays the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, stored
from fleetlens.llm.components import components
from fleetlens.llm.rooms import in_rooms, large_rooms, links, matrix, small_pairs, spread

#: Vectors that are compared in one task at a time.
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _tail(x: float) -> float:
    """How likely a normal variable exceeds x."""
    return math.erfc(x / math.sqrt(2)) / 2


def plan(vectors: int, cosine: float, shared: float) -> tuple[float, int]:
    """The caps' height and the length of either code.

    About two unrelated vectors enter a given cap, up to a height that keeps the
    codes short, and a linked pair shares ``shared`` caps on average.
    """
    height = 2.0
    while _tail(height) > 2 / max(vectors, 1) and height < 4.5:
        height += 0.05
    # Both of two vectors with this cosine in one cap: integrate over the first one's product.
    x = np.linspace(height, height + 6, 4001)
    second = np.array([_tail((height - cosine * v) / math.sqrt(1 - cosine**2)) for v in x])
    both = float(np.sum(np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * second) * (x[1] - x[0]))
    return height, math.ceil(math.sqrt(shared / both))


def _codes(dim: int, code: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, and random directions for either half of the rotated space."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    halves = dim - dim // 2, dim // 2
    return rotation, rng.normal(size=(halves[0], code)), rng.normal(size=(halves[1], code))


def list_caps(unit: np.ndarray, height: float, codes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors and the caps that they lie in."""
    rotation, left, right = codes
    turned = unit @ rotation
    a, b = turned[:, : left.shape[0]] @ left, turned[:, left.shape[0] :] @ right
    row, i = np.nonzero(a >= height - b.max(axis=1, keepdims=True))
    sums = a[row, i][:, None] + b[row]
    k, j = np.nonzero(sums >= height)
    return row[k], (i[k] * right.shape[1] + j).astype(np.int32)


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, shared: float = 30.0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``. Vectors that are null or zero, or hold null or non-finite parts,
    have no links, and neither have vectors of different lengths. Equal vectors
    are linked, and compared with others once. ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks it. Rows that repeat a
    ``vec_id`` are separate vectors.
    """
    v = F.col("embedding")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(v, lambda x: x != 0)
    ids = vectors.select(F.col("vec_id").cast("long"), F.when(usable, v).alias("v"))
    ids = ids.withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    classes = ids.filter("id is not null").groupBy("id").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("v").alias("v"))
    classes = stored(classes, new_dir(vectors.sparkSession, "vectors"))
    found = components(_neighbours(classes, cosine, shared)).withColumnRenamed("component_id", "group")
    found = stored(found, new_dir(vectors.sparkSession, "vector-groups"))
    # All links lie within a group; now each pair in it is counted once.
    sizes = found.groupBy("group").agg(F.count("*").alias("size"))
    members = found.join(sizes, "group").join(classes.select("id", F.size("v").alias("dim")), "id")
    near = _meet(members, classes, "group", lambda v, table, starts: _count(v, table, starts, cosine), "id long, n long").groupBy("id").agg(F.sum("n").alias("near"))
    known = classes.select("id", "least", "copies").join(near, "id", "left").join(found, "id", "left").withColumn("group", F.coalesce("group", "id"))
    least = stored(known.groupBy("group").agg(F.min("least").alias("component_id")), new_dir(vectors.sparkSession, "least-ids"))
    known = known.join(least, "group").select("id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), "component_id")
    out = ids.select("vec_id", "id").join(known, "id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _neighbours(classes: DataFrame, cosine: float, shared: float) -> DataFrame:
    """``a, b``: links that join the vectors of each cap as all its links would."""
    height, code = plan(classes.count(), cosine, shared)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple] = {}
        for batch in batches:
            table = pd.DataFrame({"id": batch.column("id").to_numpy(), "v": batch.column("v").to_pylist()})
            for dim, group in table.groupby(table.v.map(len)):
                if dim not in codes:
                    codes[dim] = _codes(dim, code, dim)
                for at in range(0, len(group), 256):
                    part = group.iloc[at : at + 256]
                    row, cap = list_caps(unit(np.array(part.v.tolist())), height, codes[dim])
                    caps = np.split(cap, np.searchsorted(row, np.arange(1, len(part))))
                    yield pa.record_batch([pa.array(part.id.to_numpy()), pa.array(np.full(len(part), dim, np.int32)), pa.array(caps, pa.list_(pa.int32()))], names=["id", "dim", "caps"])

    entered = classes.select("id", "v").mapInArrow(enter, "id long, dim int, caps array<int>")
    entered = stored(entered, new_dir(classes.sparkSession, "caps-entered"))
    members = entered.select("id", "dim", F.explode("caps").alias("cap"))
    sizes = members.groupBy("dim", "cap").agg(F.count("*").alias("size")).filter("size > 1")
    return _meet(members.join(sizes, ["dim", "cap"]), classes, "cap", lambda v, table, starts: _join(v, table, starts, cosine), "a long, b long")


def _meet(members: DataFrame, classes: DataFrame, group: str, run: Callable[[np.ndarray, pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``run`` to the unit vectors of each ``dim, group`` of ``members``, which know the group's ``size``.

    A crowded group is split into blocks, and every two blocks meet in a room of
    their own, so that a room never grows with the data.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rooms = members.select("id", "dim", group, mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rooms = rooms.select("id", "dim", group, "mine", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))

    def each(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        """Vectors of one length at a time."""
        dims, out = table.column("dim").to_numpy(), []
        edges = [*np.flatnonzero(np.diff(dims, prepend=-1)).tolist(), len(dims)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part = table.slice(a, b - a)
            out.append(run(unit(matrix(part, "v")), part, starts[(starts >= a) & (starts < b)] - a))
        return pa.record_batch([pa.concat_arrays([o.column(k) for o in out]) for k in range(out[0].num_columns)], schema=out[0].schema)

    return in_rooms(rooms.join(classes.select("id", "copies", "v"), "id"), ["dim", group, "i", "j"], each, schema)


def _near(v: np.ndarray, starts: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs within small rooms."""
    for a, b in small_pairs(starts, len(v)):
        for at in range(0, len(a), 1 << 15):
            x, y = a[at : at + (1 << 15)], b[at : at + (1 << 15)]
            near = np.einsum("nd,nd->n", v[x], v[y]) >= cosine
            yield x[near], y[near]


def _join(v: np.ndarray, table: pa.Table, starts: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Join what is linked in each room, comparing a vector only with those not reached yet."""
    pairs = list(_near(v, starts, cosine))
    for start, end in large_rooms(starts, len(v)):
        pairs.append(spread(np.arange(start, end), lambda k, rest: v[rest] @ v[k] >= cosine))
    return links(table.column("id").to_numpy(), pairs)


def _count(v: np.ndarray, table: pa.Table, starts: np.ndarray, cosine: float) -> pa.RecordBatch:
    """For each vector the linked copies of others in its room."""
    ids, copies, i, j, mine = (table.column(c).to_numpy() for c in ("id", "copies", "i", "j", "mine"))
    n = np.zeros(len(v))
    for a, b in _near(v, starts, cosine):  # a small room is never one of several
        np.add.at(n, a, copies[b])
        np.add.at(n, b, copies[a])
    for start, end in large_rooms(starts, len(v)):
        side, weight = mine[start:end], copies[start:end].astype(np.float64)
        for at in range(start, end, 512):
            rows = slice(at, min(at + 512, end))
            near = v[rows] @ v[start:end].T >= cosine
            near[np.arange(near.shape[0]), np.arange(near.shape[0]) + at - start] = False
            if i[start] != j[start]:
                near &= side[None, :] != mine[rows][:, None]
            n[rows] += near @ weight
    return pa.record_batch([pa.array(ids), pa.array(n.astype(np.int64))], names=["id", "n"])
