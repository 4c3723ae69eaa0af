"""How well a text's words follow each other: a modified Kneser-Ney model of word pairs.

Every pair of neighbouring words of all texts is counted, so the model grows with the corpus.
Words fall into 2**CLASS_BITS classes by hash, in any script, and pairs into ranges by the sum of
their classes, which spreads the pairs of any one word evenly.  The model stays in sorted arrays
of pair numbers, each task holding some ranges, and texts never move:

1. blocks of texts send each range its pairs with their counts.  The ranges sum them up and tell,
   for every class, how often and by how many others it is followed and preceded;
2. blocks send each range their pairs again, now with the texts they are in.  The range counts
   them, looks up each pair's probability and returns one sum per text and block.

Both times numbers are sent sorted, as compressed differences.  Pairs too frequent for one task
are few; their probabilities go to all tasks instead.

Each pair is scored as if that one occurrence had not been counted: otherwise words that appear
nowhere else would predict each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.groups import by_group, whole_groups
from bazaarlytics.llm.words import hashed_words, text_blocks
from bazaarlytics.sources.sinks import saved

CLASS_BITS = 18
CLASSES = 1 << CLASS_BITS
TEXT_BITS = 13  # texts of a block
BLOCK_WORDS = 1 << 21
RANGE_WORDS = 1 << 20  # pairs that one task looks at together, on average
RANGES_PER_TASK = 16
BLOCKS_AT_ONCE = 1024  # whose sums one task keeps
WORD_BYTES = 6

_U = np.uint64


@dataclass(frozen=True)
class Ranges:
    """Pair numbers: those of a range follow each other, ordered by first word, so that pairs of a frequent word lie close."""

    n: int

    @property
    def width(self) -> int:
        """How many second words of a range a first word can have."""
        return (CLASSES - 1) // self.n + 1

    def numbers(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        return ((v + w) % _U(self.n) * _U(CLASSES) + v) * _U(self.width) + w // _U(self.n)

    def pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The classes v and w of each number."""
        rest, w = np.divmod(numbers.astype(np.int64), self.width)
        part, v = np.divmod(rest, CLASSES)
        return v, w * self.n + (part - v) % self.n

    def cut(self, numbers: np.ndarray) -> np.ndarray:
        """Where each range begins in sorted numbers, and their end."""
        return np.searchsorted(numbers, np.arange(self.n + 1).astype(_U) * _U(CLASSES * self.width))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Bring the rows of each range together, several ranges to a task."""
        return rows.repartition(self.n // RANGES_PER_TASK + 1, "part").sortWithinPartitions("part")


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte, so that high bytes, which are mostly equal, take hardly any room."""
    return pa.Codec("zstd", 1).compress(values.astype(_U).view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, 8 * n, asbytes=True), np.uint8)
    return planes.reshape(8, n).T.copy().view(_U).ravel()


@dataclass
class Block:
    """The word pairs of some texts: their numbers and the place of each pair's text in the block."""

    pairs: np.ndarray
    text: np.ndarray
    keys: np.ndarray  # of the texts


def _blocks(batches: Iterator[pa.RecordBatch], ranges: Ranges) -> Iterator[Block]:
    """Gather texts (key, text) into blocks of about BLOCK_WORDS words; a longer text is a block of its own."""
    pairs, texts, keys, size, n = [], [], [], 0, 0
    for batch in batches:
        own_keys = batch.column(0).to_numpy()
        for part in text_blocks(batch.column(1)):
            words = hashed_words(part)
            classes = words.hash >> _U(64 - CLASS_BITS)
            before = np.r_[_U(0), classes[:-1]] if len(classes) else classes
            before[words.bounds[:-1][words.counts > 0]] = 0
            if n and (n + part.n_texts > 1 << TEXT_BITS or size + len(classes) > BLOCK_WORDS):
                yield Block(np.concatenate(pairs), np.concatenate(texts), np.concatenate(keys))
                pairs, texts, keys, size, n = [], [], [], 0, 0
            for first in range(0, part.n_texts, 1 << TEXT_BITS):  # only blocks of tiny texts hold more
                last = min(first + (1 << TEXT_BITS), part.n_texts)
                at = slice(words.bounds[first], words.bounds[last])
                if n + last - first > 1 << TEXT_BITS:
                    yield Block(np.concatenate(pairs), np.concatenate(texts), np.concatenate(keys))
                    pairs, texts, keys, size, n = [], [], [], 0, 0
                pairs.append(ranges.numbers(before[at], classes[at]))
                texts.append((words.text[at] - first + n).astype(np.uint16))
                keys.append(own_keys[part.first_row + first : part.first_row + last])
                size, n = size + len(classes[at]), n + last - first
    if n:
        yield Block(np.concatenate(pairs), np.concatenate(texts), np.concatenate(keys))


def _differences(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=_U(0))


PACKED = "part int, block long, n int, numbers binary, more binary"


def _row(part: int, block: int, n: int, numbers: bytes, more: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([n], pa.int32()), pa.array([numbers], pa.binary()), pa.array([more], pa.binary())],
        ["part", "block", "n", "numbers", "more"],
    )


@dataclass
class PairModel:
    """What scoring a pair needs beside its own count; all arrays have one entry per class or frequent pair."""

    followed: np.ndarray  # how often each class is followed by another
    mass: np.ndarray  # discounts of the different pairs it begins
    preceded: np.ndarray  # how many different pairs it ends
    discount: np.ndarray  # of pairs that occur 0, 1, 2, 3 or more times
    ranges: Ranges
    frequent: np.ndarray  # sorted numbers of pairs too frequent for one task
    frequent_log_p: np.ndarray | None = None

    def log_p(self, numbers: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Log probability of each pair's second word after the first, without one of its occurrences."""
        v, w = self.ranges.pairs(numbers)
        cut, left = self.discount[np.minimum(count - 1, 3)], self.followed[v] - 1
        alone = count == 1
        below = (self.preceded[w] - alone + 0.5) / (self.preceded.sum() + 0.5 * CLASSES)
        mass = self.mass[v] - self.discount[np.minimum(count, 3)] + cut
        share = (count - 1 - cut + np.maximum(mass, 1e-3) * below) / np.maximum(left, 1)
        return np.log(np.where(left > 0, share, below))


def _count_pairs(texts: DataFrame, ranges: Ranges) -> PairModel:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, ranges):
            numbers, counts = np.unique(block.pairs, return_counts=True)
            at = ranges.cut(numbers)
            for part in np.flatnonzero(np.diff(at)):
                own = slice(at[part], at[part + 1])
                yield _row(part, 0, at[part + 1] - at[part], pack(_differences(numbers[own])), pack(counts[own]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per class: times followed, different pairs begun that occur once, twice and more often, different pairs ended.
        table = np.zeros((5, CLASSES), np.int64)
        kinds = np.zeros(5, np.int64)
        for numbers, counts, *_ in _ranges(batches):
            numbers, of = np.unique(numbers, return_inverse=True)
            counts = np.bincount(of, counts).astype(np.int64)
            v, w = ranges.pairs(numbers)
            table[0] += np.bincount(v, counts, CLASSES).astype(np.int64)
            for k in (1, 2, 3):
                table[k] += np.bincount(v[np.minimum(counts, 3) == k], minlength=CLASSES)
            table[4] += np.bincount(w, minlength=CLASSES)
            kinds += np.bincount(np.minimum(counts, 5), minlength=6)[1:]
            often = np.flatnonzero(counts > RANGE_WORDS // 8)
            yield _counted("pair", numbers[often].astype(np.int64), [counts[often]])
        used = np.flatnonzero(table.any(0))
        yield _counted("class", used, list(table[:, used]))
        yield _counted("kind", np.arange(1, 6), [kinds])

    found = ranges.spread(texts.mapInArrow(send, PACKED)).mapInArrow(count, "of string, id long, a long, b long, c long, d long, e long")
    summed = found.groupBy("of", "id").agg(*(F.sum(c).alias(c) for c in "abcde")).toArrow()
    of, ids = summed["of"].to_numpy(), summed["id"].to_numpy()
    values = np.array([summed[c].to_numpy() for c in "abcde"]).reshape(5, -1)
    table, kinds = np.zeros((5, CLASSES)), np.zeros(6)
    table[:, ids[of == "class"]] = values[:, of == "class"]
    kinds[ids[of == "kind"]] = values[0, of == "kind"]
    n = np.maximum(kinds, 1)
    y = n[1] / (n[1] + 2 * n[2])
    discount = np.clip([0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.9])
    frequent = np.flatnonzero(of == "pair")
    frequent = frequent[np.argsort(ids[frequent])]
    model = PairModel(table[0], discount[1:] @ table[1:4], table[4], discount, ranges, ids[frequent].astype(_U))
    model.frequent_log_p = model.log_p(model.frequent, values[0, frequent].astype(np.int64))
    return model


def _counted(of: str, ids: np.ndarray, values: list[np.ndarray]) -> pa.RecordBatch:
    columns = values + [np.zeros(len(ids), np.int64)] * (5 - len(values))
    return pa.record_batch([pa.array([of] * len(ids), pa.string()), pa.array(ids.astype(np.int64)), *map(pa.array, columns)], ["of", "id", *"abcde"])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int], np.ndarray]]:
    """The rows of each range put together: numbers, what was sent with them, and each row's block and end."""
    for table, bounds in whole_groups(batches, 1):
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield _range(table.slice(start, end - start))


def _range(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    ends = np.cumsum(rows["n"].to_numpy(), dtype=np.int64)
    numbers = np.empty(ends[-1], _U)
    more = np.empty(ends[-1] if rows["more"][0].as_py() else 0, _U)
    for k, (n, end) in enumerate(zip(rows["n"].to_pylist(), ends)):
        np.cumsum(unpack(rows["numbers"][k].as_py(), n), out=numbers[end - n : end])
        if len(more):
            more[end - n : end] = unpack(rows["more"][k].as_py(), n)
    return numbers, more, rows["block"].to_pylist(), ends


def word_log_p(docs: DataFrame, text: str = "text") -> DataFrame:
    """The log probability of all words of each text: text_key (its xxhash64), log_p.  Copies have a row each."""
    texts = docs.select(F.xxhash64(F.col(text).cast("string")).alias("text_key"), F.col(text).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    ranges = Ranges(size // (WORD_BYTES * RANGE_WORDS) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(_count_pairs(texts, ranges))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        task = TaskContext.get().partitionId() << 32
        for k, block in enumerate(_blocks(batches, ranges)):
            log_p = np.zeros(len(block.keys))
            if len(model.frequent):
                at = np.minimum(np.searchsorted(model.frequent, block.pairs), len(model.frequent) - 1)
                known = model.frequent[at] == block.pairs
                log_p = np.bincount(block.text[known], model.frequent_log_p[at[known]], len(block.keys))
                block.pairs, block.text = block.pairs[~known], block.text[~known]
            yield _row(k % ranges.n, task + k, 0, block.keys.astype(np.int64).tobytes(), log_p.astype(np.float32).tobytes())
            numbers = block.pairs << _U(TEXT_BITS) | block.text
            numbers.sort()
            at = ranges.cut(numbers >> _U(TEXT_BITS))
            for part in np.flatnonzero(np.diff(at)):
                yield _row(part, task + k, at[part + 1] - at[part], pack(_differences(numbers[at[part] : at[part + 1]])), b"")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up each text's pairs within a range; the texts' keys pass on as they came."""

        def pairs_only() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.array(batch.column(2)) == 0
                passed.append(batch.filter(pa.array(keys)))
                yield batch.filter(pa.array(~keys))

        passed: list[pa.RecordBatch] = []
        sums: dict[int, np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for block, own in sums.items():
                yield _row(0, block, 1, pack((own.view(np.uint32) + np.uint32(0x800)) & np.uint32(0xFFFFF000)), b"")  # 12 binary places do
            sums.clear()

        def add(numbers: np.ndarray, _: np.ndarray, blocks: list[int], ends: np.ndarray) -> None:
            pairs, of, counts = np.unique(numbers >> _U(TEXT_BITS), return_inverse=True, return_counts=True)
            log_p = shared.value.log_p(pairs, counts)
            for block, start, end in zip(blocks, np.r_[0, ends[:-1]], ends):
                own = sums.setdefault(block, np.zeros(1 << TEXT_BITS, np.float32))
                texts_ = (numbers[start:end] & _U((1 << TEXT_BITS) - 1)).astype(np.int64)
                own += np.bincount(texts_, log_p[of[start:end]], len(own))

        for found in _ranges(pairs_only()):
            add(*found)
            del found  # before the next range is unpacked
            if len(sums) > BLOCKS_AT_ONCE:
                yield from summed()
            while passed:
                yield passed.pop()
        yield from summed()
        yield from passed

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, 1):
            for start, end in zip(bounds[:-1], bounds[1:]):
                log_p, keys = np.zeros(1 << TEXT_BITS), np.empty(0, np.int64)
                for row in table.slice(start, end - start).to_pylist():
                    if row["n"]:
                        log_p += unpack(row["numbers"], 1 << TEXT_BITS).astype(np.uint32).view(np.float32)
                    else:
                        keys = np.frombuffer(row["numbers"], np.int64)
                        log_p[: len(keys)] += np.frombuffer(row["more"], np.float32)
                yield pa.record_batch([pa.array(keys), pa.array(log_p[: len(keys)])], ["text_key", "log_p"])

    scored = ranges.spread(texts.mapInArrow(send, PACKED)).mapInArrow(score, PACKED)
    return saved(by_group(scored.select("block", "n", "numbers", "more"), "block").mapInArrow(gather, "text_key long, log_p double"))
