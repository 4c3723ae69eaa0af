"""Draw the documents that look most like a target corpus, by importance resampling over hashed word runs.

An untrained pre-tokeniser splits each text, A-Z as a-z, into words with their offsets.  Every
run of up to ``longest`` neighbouring words is a feature and falls into a bucket by its CRC.
Bucket counts of the documents and of the target texts give each bucket a gain, the scaled
logarithm of how much likelier it is in the target.  A document's weight is the sum of its
features' gains.  Gumbel noise from a hash of its id turns the highest scores into a weighted
draw without replacement, the same one in every run.

Texts are split once and kept as bucket numbers, a third of their size, for both counting and
scoring.  Counts cover all texts whole; long texts are split a piece at a time.  A null or text without words has no features and weight 0.
Documents shorter than ``min_words`` are scored but never drawn.  Rows with equal ids are
each scored on their own text and share their noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from bazaarlytics.sources.sinks import saved

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
PIECE_CHARACTERS = 1 << 19
REMEMBERED = 1 << 18  # features whose buckets a task keeps at hand

_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_BREAK = re.compile(WORD_BREAK)


@dataclass(frozen=True)
class Features:
    """How texts become features: the longest run of words, and the number of buckets."""

    longest: int = 1
    buckets: int = 10_000

    @property
    def number(self) -> str:
        """The numpy type of a bucket's number."""
        return "<u2" if self.buckets <= 1 << 16 else "<u4"


class _Buckets(dict):
    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature.encode()) % self.buckets
        return bucket


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded size, cut between words."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + PIECE_CHARACTERS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def hashed_features(docs: DataFrame, features: Features = Features(), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Split every text once: id, n_words, and the buckets of its features as little-endian unsigned integers."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizers.Split(Regex(WORD_BREAK + "+"), behavior="removed")
        bucket = _Buckets(features.buckets)
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1):
                n_words, parts, before = 0, [], []
                for piece in _pieces((value.as_py() or "").translate(_LOWER)):
                    offsets = [span for _, span in split.pre_tokenize_str(piece)]
                    words = before + [piece[start:end] for start, end in offsets]
                    buckets = [bucket[word] for word in words[len(before) :]]
                    for size in range(2, features.longest + 1):
                        fresh = words[max(len(before) - size + 1, 0) :]  # runs that end in this piece
                        buckets += [bucket[" ".join(run)] for run in zip(*(fresh[k:] for k in range(size)))]
                    n_words += len(offsets)
                    parts.append(np.array(buckets, features.number).tobytes())
                    before = words[max(len(words) - features.longest + 1, 0) :]
                counts.append(n_words)
                found.append(b"".join(parts))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.binary())], [id_column, "n_words", "features"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text).cast("string")).mapInArrow(split_texts, f"`{id_column}` {kind}, n_words long, features binary")


def _numbers(column: pa.Array, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch in one array, and where each document's begin and end in it."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer((column.buffers()[2] or b"")[offsets[0] : offsets[-1]], features.number)
    return data, (offsets - offsets[0]) // np.dtype(features.number).itemsize


def bucket_counts(hashed: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_numbers(batch.column(0), features)[0], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(features.buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the source."""
    n = len(source)
    ratio = (target + 1.0) * (source.sum() + n) / ((source + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_weights(hashed: DataFrame, gains: np.ndarray, features: Features = Features()) -> DataFrame:
    """Add up each document's gains: its id, n_words, n_features and weight."""
    id_column = hashed.columns[0]
    shared = hashed.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data, bounds = _numbers(batch.column(2), features)
                weight = np.diff(np.r_[0, np.cumsum(shared.value[data])][bounds])
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(bounds)), pa.array(weight)], [id_column, "n_words", "n_features", "weight"])

    kind = hashed.schema[id_column].dataType.simpleString()
    return hashed.mapInArrow(weigh, f"`{id_column}` {kind}, n_words long, n_features long, weight long")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
    features: Features = Features(), id_column: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those most like the target likelier.

    Returns a row per document: the id, n_words, n_features, weight, score, and rank (from 1,
    highest score first, then smallest id; null if not drawn).
    """
    hashed = saved(hashed_features(docs, features, id_column, text))
    wanted = hashed_features(target.select(F.lit(0).alias("id"), text), features, "id", text)
    gains = bucket_gains(bucket_counts(hashed, features), bucket_counts(wanted, features))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = saved(importance_weights(hashed, gains, features).withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= min_words
    drawn = percent * scored.where(able).count() // 100

    # Row numbers of a sorted table hold the task and the place in it, so ranks need counts per task only.
    ordered = saved(scored.orderBy(able.desc(), F.desc("score"), id_column).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before")
    place = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(before, part == before.part).select(
        id_column, "n_words", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"),
    )
