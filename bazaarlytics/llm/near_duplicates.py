"""Near-duplicate documents by a chosen-path join of their sets of five-word shingles.

Documents with equal sets form one class, and only one of each class goes on.  Every class
has a sketch of minwise hashes.  Independent trees branch the classes: a node picks a few of
the sketch's places by its own path, and classes with the same value there go to the same
child.  Similar sets share most values, so they stay together in some branch of some tree,
while unrelated ones part at once.  A node is branched until it is small enough to compare
all its members, or until most of them stay together, as copies of one text do; such a node
is compared block against block.  Members are compared first by their sketches, which finds
groups of likely copies, and then, within those groups, by their full sets.  A group whose sets
are too large together is compared block against block, so memory doesn't grow with its texts.

Words are runs of characters other than ASCII white space, with A-Z as a-z.  A text with
fewer than five words is one shingle; a text without words has an empty set and links with
nothing.  A null text counts as empty.  Rows that share an id are judged each by its own
text; a row without an id links with nothing and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.components import components
from bazaarlytics.llm.groups import by_group, link_batch, stars, whole_groups
from bazaarlytics.llm.lattice_links import block_pairs
from bazaarlytics.llm.words import TextBlock, hashed_words, mix, text_blocks, windows
from bazaarlytics.sources.sinks import saved

SHINGLE_WORDS = 5
PLACES = 64
TREES = 6
BRANCHES = 2
NODE_LIMIT = 4096
BLOCK_SHINGLES = 1 << 21  # of a group's full sets in one block; a task compares two blocks at once
LOOSE_SHARE = 0.5  # of equal places from which full sets are compared; 4.6 standard errors under 0.75

_U = np.uint64


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct shingles, sorted within each text, and each text's bounds."""
    words = hashed_words(block, lower=True)
    shingles, at = windows(words, SHINGLE_WORDS)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        whole = block.n_texts * [0]
        for k in short:
            value = int(words.counts[k])
            for h in words.hash[words.bounds[k] : words.bounds[k + 1]]:
                value = (value * 0x9E3779B97F4A7C13 + int(h)) % 2**64
            whole[k] = value
        shingles = np.r_[shingles, mix(np.array([whole[k] for k in short], np.uint64))]
        text = np.r_[text, short]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(block.n_texts + 1))


def _sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minwise hashes of each set, 32 bits a place; zeros for an empty set."""
    out = np.zeros((len(bounds) - 1, PLACES), np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        factors = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | _U(1)
        for k, factor in enumerate(factors):
            hashed = sets * factor
            hashed ^= hashed >> _U(29)
            hashed *= _U(0xBF58476D1CE4E5B9)
            out[filled, k] = np.minimum.reduceat(hashed, bounds[filled]) >> _U(32)
    return out


def _binary(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The sketches of a binary column, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), PLACES)


def sketched(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Each document's set size, a 128-bit print of its set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets, bounds = shingle_sets(block)
                sums = [np.r_[_U(0), np.cumsum(mix(sets + _U(k)))] for k in (1, 2)]
                yield pa.record_batch(
                    [batch.column(0).slice(block.first_row, block.n_texts), pa.array(np.diff(bounds)),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums), _binary(_sketches(sets, bounds))],
                    ["doc", "n_shingles", "print_a", "print_b", "sketch"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(sketch, "doc long, n_shingles long, print_a long, print_b long, sketch binary")


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each (path, doc, sketch, size of the node) to the children that its node's path picks."""
    for batch in batches:
        path = batch.column(0).to_numpy().view(np.uint64)
        sketch = _matrix(batch.column(2))
        for k in range(BRANCHES):
            place = mix(path + _U(k)) % _U(PLACES)
            value = sketch[np.arange(len(path)), place.astype(np.int64)].astype(np.uint64)
            child = mix(path ^ mix(value + (place << _U(32)) + _U(1)))
            yield pa.record_batch([pa.array(child.view(np.int64)), batch.column(1), batch.column(3)], ["path", "doc", "parent_n"])


def small_nodes(classes: DataFrame, trees: int = TREES, limit: int = NODE_LIMIT) -> DataFrame:
    """Branch classes (doc, sketch) into nodes of about ``limit`` members at most: (path, doc).

    Nodes with one member are left out.  A large node that kept more than half of its parent
    is not branched on, as its members would only multiply: it is split into blocks, and each
    pair of blocks becomes a node, so that any two members meet.  All other nodes halve at
    every level, which bounds the depth.
    """
    roots = F.explode(F.array(*(F.xxhash64(F.lit(t)) for t in range(trees)))).alias("path")
    pending = classes.select(roots, "doc", "sketch", F.lit(classes.count()).cast("long").alias("n"))
    nodes = None
    while True:
        children = saved(pending.mapInArrow(_branch, "path long, doc long, parent_n long").distinct())
        sizes = saved(children.groupBy("path").agg(F.count("*").alias("n"), F.any_value("parent_n").alias("parent_n")).where("n > 1"))
        members = children.select("path", "doc")
        small = members.join(sizes.where(F.col("n") <= limit), "path").select("path", "doc")
        nodes = small if nodes is None else nodes.union(small)
        large = sizes.where(F.col("n") > limit)
        if large.isEmpty():
            return nodes
        dense = large.where("2 * n > parent_n")
        if not dense.isEmpty():
            pairs = block_pairs(members.join(dense, "path").select("path", "doc"), "path", "doc", max(1, limit // 2))
            nodes = nodes.union(pairs.select(F.col("pair").alias("path"), "doc"))
        pending = members.join(large.where("2 * n <= parent_n"), "path").join(classes, "doc").select("path", "doc", "sketch", "n")


def _loose_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the members of each node (path, doc, sketch) whose sketches are alike."""
    for table, bounds in whole_groups(batches):
        doc, sketch, pairs = table["doc"].to_numpy(), _matrix(table["sketch"]), []
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = sketch[start:end]
            pairs += stars(doc[start:end], lambda k, left: (own[left] == own[k]).sum(1) >= LOOSE_SHARE * PLACES)
        yield link_batch(pairs)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            sets, bounds = shingle_sets(block)
            rows = batch.slice(block.first_row, block.n_texts)
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.n_texts, [None, pa.py_buffer(bounds.astype(np.int64) * 8), pa.py_buffer(sets)])
            yield pa.record_batch([rows.column(0), rows.column(1), values.cast(pa.binary())], ["cluster", "doc", "shingles"])


def _exact_links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Connect the members of each cluster whose full sets are similar enough."""
        for table, bounds in whole_groups(batches, 1024):
            doc, sets, pairs = table["doc"].to_numpy(), table["shingles"].to_pylist(), []
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = [np.frombuffer(s, np.uint64) for s in sets[start:end]]
                size = np.array([len(s) for s in own])
                _, number = np.unique(np.concatenate(own), return_inverse=True)
                ends = np.cumsum(size)
                present = np.zeros(number.max(initial=0) + 1, np.int32)

                def linked(k: int, left: np.ndarray) -> np.ndarray:
                    present[number[ends[k] - size[k] : ends[k]]] = 1
                    if 3 * len(left) < len(size):
                        common = np.array([present[number[ends[j] - size[j] : ends[j]]].sum() for j in left])
                    else:
                        common = np.add.reduceat(present[number], ends - size)[left]
                    present[number[ends[k] - size[k] : ends[k]]] = 0
                    return 100 * common >= percent * (size[left] + size[k] - common)

                pairs += stars(doc[start:end], linked)
            yield link_batch(pairs)

    return link


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 75, trees: int = TREES, node_limit: int = NODE_LIMIT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union, directly or by a chain.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the group's smallest
    id) and kept (whether that is the document itself).
    """
    sketches = saved(sketched(docs, id_column, text))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = saved(
        sketches.where("n_shingles > 0 and doc is not null").groupBy(*prints).agg(F.min("doc").alias("doc"), F.any_value("sketch").alias("sketch"))
    )
    members = classes.select("doc", "sketch")
    nodes = saved(small_nodes(members, trees, node_limit))
    loose = components(by_group(nodes.join(members, "doc").select("path", "doc", "sketch"), "path").mapInArrow(_loose_links, "a long, b long"))

    small = loose.groupBy("component").count().where(F.col("count") <= node_limit).select("component")
    whole = loose.join(small, "component").select(F.col("component").alias("cluster"), F.col("id").alias("doc"))
    parts = nodes.join(loose.join(small, "component", "left_anti").select(F.col("id").alias("doc")), "doc").select("path", "doc")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    weighed = whole.union(parts.withColumnRenamed("path", "cluster")).join(classes.select("doc", "n_shingles"), "doc")
    blocks = block_pairs(weighed, "cluster", "doc", block_shingles, "n_shingles").select(F.col("pair").alias("cluster"), "doc")
    clusters = blocks.join(texts, "doc").select("cluster", "doc", "text")
    full = clusters.mapInArrow(_full_sets, "cluster long, doc long, shingles binary")
    found = components(by_group(full, "cluster").mapInArrow(_exact_links(percent), "a long, b long"))

    labels = saved(classes.join(found, classes.doc == found.id, "left").select(*prints, F.coalesce("component", "doc").alias("component_id")))
    return (
        sketches.select("doc", *prints).join(labels, prints, "left")
        .select(
            F.col("doc").alias("doc_id"), "n_shingles",
            F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
