"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors at random onto eight dimensions and decodes them to points
of the E8 lattice, whose cells are the roundest known in eight dimensions.  Vectors with a
small angle land in the same cell or in neighbouring ones, so a vector is also sent to the
cells it lies nearest to.  Vectors that meet in a cell are compared by cosine in double
precision, which connects them into components.  Both ends of a link lie in one component,
so a vector's links are then counted inside its component, block against block: pairs are
never written out, and a large cell or component is spread over many tasks.

Equal vectors are one class and are compared once.  A vector that is null, zero, or holds a
null or non-finite component links with nothing, as do vectors of different lengths.  Rows
that share an id are judged each by its own vector; a row without an id links with nothing
and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.components import components
from bazaarlytics.llm.groups import by_group, link_batch, stars, whole_groups
from bazaarlytics.llm.words import mix
from bazaarlytics.sources.sinks import saved

TABLES = 4
PROBES = 8
SCALE = 7.0  # cell sizes against the unit sphere; a larger scale makes smaller cells
COSINE = 0.95
BLOCK_ROWS = 2048

_U = np.uint64


@lru_cache(maxsize=1)
def _shortest() -> np.ndarray:
    """The 240 lattice vectors of length sqrt(2): the steps to neighbouring cells."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1, 1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            whole.append(v)
    halves = [np.array(s) / 2 for s in product((-1, 1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(rest[odd]).argmax(1)
    point[odd, worst] += np.where(rest[odd, worst] < 0, -1, 1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cells(x: np.ndarray, probes: int) -> np.ndarray:
    """Each row's own cell and the ``probes`` neighbouring cells it lies nearest to (rows, cells, 8)."""
    home = nearest_point(x)
    steps = _shortest()
    nearness = (x - home) @ steps.T  # all steps have the same length
    nearest = np.argpartition(-nearness, probes, axis=1)[:, :probes] if probes else np.empty((len(x), 0), int)
    return np.concatenate([home[:, None], home[:, None] + steps[nearest]], 1)


def _cell_keys(unit: np.ndarray, table: int) -> np.ndarray:
    """64-bit keys of the cells that each unit vector is sent to in one table."""
    width = unit.shape[1]
    random = np.random.default_rng([table, width])
    projection = random.normal(size=(width, 8))
    if width > 8:
        projection = np.linalg.qr(projection)[0]
    projection *= SCALE * (width / 64) ** 0.5
    points = np.rint(2 * cells(unit @ projection, PROBES)).astype(np.int64).view(np.uint64)
    key = np.full(points.shape[:2], mix(np.array([table * 100_003 + width], np.uint64))[0])
    for k in range(8):
        key = mix(mix(key + _U(k)) ^ points[:, :, k])
    return key


def _units(values: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _read(vectors: DataFrame, id_column: str, vector: str, kind: str) -> DataFrame:
    """Each row's vector as bytes, null where it can't link: vec, vector."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column(1):
                x = row.values
                ok = x is not None and len(x) and not x.null_count
                x = x.to_numpy().astype(kind) + 0.0 if ok else None  # -0.0 as 0.0
                out.append(x.tobytes() if ok and np.isfinite(x).all() and x.any() else None)
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], ["vec", "vector"])

    return vectors.select(F.col(id_column).cast("long").alias("vec"), F.col(vector)).mapInArrow(read, "vec long, vector binary")


def block_pairs(rows: DataFrame, key: str, member: str, block_rows: int, weight: str | None = None) -> DataFrame:
    """Spread groups over pairs of blocks so that any two members of a group meet exactly once.

    Adds pair (what to group by), block, and whether the pair is of a block with itself
    (own).  A group of up to ``block_rows`` members stays one block; with a column ``weight``,
    one whose members weigh up to that together.
    """
    total = F.sum(weight) if weight else F.count("*")
    sizes = rows.groupBy(key).agg(F.ceil(total / block_rows).cast("int").alias("blocks"))
    block: Column = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    spread = rows.join(saved(sizes), key).withColumn("block", block)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64(F.col(key), F.least("block", "other"), F.greatest("block", "other"))
    return spread.select(pair.alias("pair"), "block", (F.col("block") == F.col("other")).alias("own"), *rows.columns)


def link_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, tables: int = TABLES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns a row per row of ``vectors``: vec_id, n_links (others linked with it directly),
    component_id (the smallest id that links lead to) and kept (whether that is its own).
    """
    kind = "<f4" if "float" in vectors.schema[vector].dataType.simpleString() else "<f8"
    read = saved(_read(vectors, id_column, vector, kind))
    classes = saved(
        read.where("vec is not null and vector is not null").groupBy("vector").agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("class"), "vec", "copies", "vector")
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, values = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array([len(v) for v in values])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = _units([values[k] for k in at], kind)
                for table in range(tables):
                    keys = _cell_keys(unit, table)
                    yield pa.record_batch([pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(number[at], keys.shape[1]))], ["cell", "class"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            number, values, links = table["class"].to_numpy(), table["vector"].to_pylist(), []
            for start, end in zip(bounds[:-1], bounds[1:]):
                unit = _units(values[start:end], kind)
                near = unit @ unit.T >= cosine
                if near.sum() > end - start:
                    links += stars(number[start:end], lambda k, left: near[k, left])
            yield link_batch(links)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            number, values, block, own, copies = (table[c].to_numpy() if c != "vector" else table[c].to_pylist() for c in ("class", "vector", "block", "own", "copies"))
            for start, end in zip(bounds[:-1], bounds[1:]):
                at = slice(start, end)
                unit = _units(values[at], kind)
                near = unit @ unit.T >= cosine
                np.fill_diagonal(near, False)
                if not own[start]:
                    near &= block[at, None] != block[None, at]
                yield pa.record_batch([pa.array(number[at]), pa.array((near @ copies[at]).astype(np.int64))], ["class", "n"])

    cells_of = saved(classes.select("class", "vector").mapInArrow(send, "cell long, class long").distinct())
    shared = cells_of.groupBy("cell").count().where("count > 1").select("cell")
    met = block_pairs(cells_of.join(saved(shared), "cell"), "cell", "class", block_rows).select("pair", "class")
    candidates = met.join(classes.select("class", "vector"), "class").select("pair", "class", "vector")
    found = components(by_group(candidates, "pair").mapInArrow(connect, "a long, b long"))

    members = found.withColumnRenamed("id", "class").join(classes, "class")
    groups = block_pairs(members.select("component", "class", "copies", "vector"), "component", "class", block_rows)
    counts = by_group(groups.select("pair", "class", "vector", "block", "own", "copies"), "pair").mapInArrow(count, "class long, n long")
    smallest = members.groupBy("component").agg(F.min("vec").alias("component_id"))
    linked = (
        found.join(smallest, "component").withColumnRenamed("id", "class")
        .join(counts.groupBy("class").agg(F.sum("n").alias("n")), "class").select("class", "component_id", "n")
    )
    labels = saved(
        classes.join(linked, "class", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id"))
    )
    return (
        read.join(labels, "vector", "left")
        .select(
            F.col("vec").alias("vec_id"),
            F.when(F.col("vec").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            F.when(F.col("vec").isNotNull(), F.coalesce("component_id", "vec")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
