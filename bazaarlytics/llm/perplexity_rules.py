"""Quality rules: reject documents by simple counts and by n-gram perplexity.

Two language models judge a text: ``word_order`` how its words follow each other, and the
model here how they are spelt.

The spelling model is an interpolated modified Kneser-Ney model of character 4-grams
inside words.  Characters are folded into 64 symbols, so the model has at most 64**4
entries however large the corpus is, and can be broadcast.  Spark counts the n-grams of
all documents; the model is kept as sorted n-gram codes with their log probabilities and
read by binary search.  A word's probability does not depend on its neighbours, so every
distinct word of a block is scored once.

A language's band is the median log perplexity of its documents plus and minus a multiple
of the spread (half the distance between the outer sixths).  Documents outside are rejected,
as are those with too few words or mostly repeated phrases.  The order of words has an upper
bound only, set by the spread above the median: near copies predict each other's words, and
which of them stays is not decided here.

A null or empty text has no words and fails the base rules.  Documents without a language
form one language of their own.  Rows with equal ids are judged each on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.word_order import word_log_p
from bazaarlytics.llm.words import TextBlock, Words, hashed_words, mix, text_blocks, windows
from bazaarlytics.sources.sinks import saved

ORDER = 4
SYMBOLS = 64
SYMBOL_CHARACTERS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND_WIDTH = 5.0  # spreads on either side of a language's median
ORDER_BAND_WIDTH = 4.0  # spreads above the median, for the order of words
MIN_SPREAD = 0.02  # of log perplexity, for languages whose documents hardly differ


def _symbol_table() -> np.ndarray:
    """Fold bytes into symbols: 0 is the word boundary, letters and marks stand for themselves."""
    table = np.full(256, 1, np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(2, 28)
    table[ord("A") : ord("Z") + 1] = 28 + np.arange(26) // 3
    table[ord("0") : ord("9") + 1] = 37
    for k, c in enumerate(".,!?'\"-:;()|"):
        table[ord(c)] = 38 + k
    table[0x80:0xC0] = 50 + np.arange(64) // 8
    table[0xC0:] = 58 + np.arange(64) // 11
    return table


_SYMBOL = _symbol_table()


@dataclass
class DistinctWords:
    """The distinct words of a block as n-gram codes, with where each word's codes begin."""

    codes: np.ndarray
    starts: np.ndarray
    of_word: np.ndarray  # for each word of the block, its number here
    counts: np.ndarray


def distinct_words(block: TextBlock, words: Words) -> DistinctWords:
    _, first, of_word, counts = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
    length = words.end[first] - words.start[first]
    room = length + ORDER  # boundaries before the word and one after it
    ends = np.cumsum(room)
    symbols = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
    at = np.repeat(ends - room + ORDER - 1 - (np.cumsum(length) - length), length) + np.arange(length.sum())
    source = np.repeat(words.start[first] - (np.cumsum(length) - length), length) + np.arange(length.sum())
    symbols[at] = _SYMBOL[block.data[source]]
    codes = np.zeros(len(symbols), np.uint32)
    for k in range(ORDER):
        codes[ORDER - 1 :] = codes[ORDER - 1 :] * SYMBOLS + symbols[k : len(symbols) - ORDER + 1 + k]
    keep = np.ones(len(symbols), bool)
    for k in range(ORDER - 1):
        keep[ends - room + k] = False
    return DistinctWords(codes[keep], np.cumsum(length + 1) - length - 1, of_word, counts)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.empty(0, int)
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of all n-grams of all texts: code, n.  Each task sends an n-gram once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words = hashed_words(block)
                if len(words.hash):
                    own = distinct_words(block, words)
                    n = np.repeat(own.counts, np.diff(np.r_[own.starts, len(own.codes)]))
                    more = _summed(own.codes, n)
                    codes, counts = _summed(np.r_[codes, more[0]], np.r_[counts, more[1]])
        yield pa.record_batch({"code": codes.astype(np.int64), "n": counts})

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class NgramModel:
    """Sorted n-gram codes per order with log probabilities, and back-off weights of contexts."""

    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back_off: list[np.ndarray]

    @classmethod
    def estimate(cls, codes: np.ndarray, counts: np.ndarray) -> "NgramModel":
        """Modified Kneser-Ney: raw counts at the highest order, numbers of left neighbours below."""
        order = np.argsort(codes)
        levels = [(codes[order].astype(np.int64), counts[order].astype(np.float64))]
        for n in range(ORDER - 1, 0, -1):
            levels.append(tuple(np.unique(levels[-1][0] % SYMBOLS**n, return_counts=True)))
        model = cls([], [], [], [])
        lower = np.full(1, 1 / SYMBOLS)
        lower_keys = np.zeros(1, np.int64)
        for n, (keys, count) in enumerate(reversed(levels), 1):
            kinds = [max(int((count == k).sum()), 1) for k in (1, 2, 3, 4)]
            y = kinds[0] / (kinds[0] + 2 * kinds[1])
            discount = np.clip([0, *(k - (k + 1) * y * kinds[k] / kinds[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.9, 2.9])
            cut = discount[np.minimum(count, 3).astype(int)]
            contexts, of = np.unique(keys // SYMBOLS, return_inverse=True)
            total = np.bincount(of, count)
            back_off = np.maximum(np.bincount(of, cut), 1e-9) / total
            below = lower[np.searchsorted(lower_keys, keys % SYMBOLS ** (n - 1))]
            lower, lower_keys = (count - cut) / total[of] + back_off[of] * below, keys
            model.keys.append(keys.astype(np.uint32))
            model.log_p.append(np.log(lower).astype(np.float32))
            model.contexts.append(contexts.astype(np.uint32))
            model.log_back_off.append(np.log(back_off).astype(np.float32))
        return model

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last symbol after the others."""
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        for n in range(ORDER, 0, -1):
            own = codes[left] % np.uint32(SYMBOLS**n) if n < 5 else codes[left]
            at, seen = _find(self.keys[n - 1], own)
            out[left[seen]] += self.log_p[n - 1][at[seen]]
            left, own = left[~seen], own[~seen]
            at, seen = _find(self.contexts[n - 1], own // np.uint32(SYMBOLS))
            out[left[seen]] += self.log_back_off[n - 1][at[seen]]
        out[left] -= np.log(SYMBOLS)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit_model(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count the n-grams of all documents and estimate the model, at most 64**4 entries."""
    counted = count_ngrams(docs, text).toArrow()
    return NgramModel.estimate(counted["code"].to_numpy(), counted["n"].to_numpy())


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])


def base_counts(block: TextBlock, words: Words) -> dict[str, np.ndarray]:
    """Counts of each text: words, their characters, symbols, repeated lines, words in repeated phrases."""
    characters = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)]
    in_words = np.r_[0, np.cumsum(characters[words.end] - characters[words.start])]
    symbols = np.isin(block.data, np.frombuffer(SYMBOL_CHARACTERS.encode(), np.uint8))

    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.r_[block.bounds[:-1][np.diff(block.bounds) > 0], breaks + 1])
    starts = starts[starts < len(block.data)].astype(np.int64)
    ends = np.r_[starts[1:], len(block.data)]
    ends = np.where(block.data[ends - 1] == 10, ends - 1, ends) if len(ends) else ends
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.bounds, starts, "right") - 1
    lines = mix(block.hashes(starts, ends) + mix(text.astype(np.uint64)))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False

    phrases, at = windows(words, 3)
    phrases = mix(phrases + mix(words.text[at].astype(np.uint64)))
    _, of, times = np.unique(phrases, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.hash), bool)
    twice = at[times[of] > 1]
    for k in range(3):
        repeated[twice + k] = True
    return {
        "n_words": words.counts,
        "word_chars": np.diff(in_words[words.bounds]),
        "n_symbols": _sums(symbols, block.bounds),
        "n_dup_lines": np.bincount(text[again], minlength=block.n_texts),
        "n_repeat_words": _sums(repeated, words.bounds),
    }


def measured(docs: DataFrame, model: NgramModel, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Each document's base counts, log perplexity per symbol (null without words) and text_key."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words = hashed_words(block)
                columns = base_counts(block, words)
                log_p = np.zeros(block.n_texts)
                scored = np.ones(block.n_texts)
                if len(words.hash):
                    own = distinct_words(block, words)
                    sums = np.add.reduceat(shared.value.score(own.codes), own.starts)
                    size = np.diff(np.r_[own.starts, len(own.codes)])
                    log_p = np.bincount(words.text, sums[own.of_word], block.n_texts)
                    scored = np.maximum(np.bincount(words.text, size[own.of_word], block.n_texts), 1)
                rows = batch.slice(block.first_row, block.n_texts)
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), *(pa.array(v.astype(np.int64)) for v in columns.values()),
                     pa.array(-log_p / scored, mask=columns["n_words"] == 0), rows.column(3)],
                    [id_column, "lang", *columns, "log_perplexity", "text_key"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"), F.xxhash64(F.col(text).cast("string")))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return rows.mapInArrow(measure, f"{id_column} {kind}, lang string, {counts}, log_perplexity double, text_key long")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Judge every document.

    Returns a row per document: its id, lang, base counts, log_perplexity, the bounds of its
    language's band, word_log_perplexity and its upper bound, base_failed, and kept (neither
    failed nor outside the bounds).
    """
    judged = measured(docs, fit_model(docs, text), id_column, text, lang)
    order = word_log_p(docs, text).groupBy("text_key").agg(F.min("log_p").alias("log_p"))  # copies read alike
    per_word = F.when(F.col("n_words") > 0, -F.col("log_p") / F.col("n_words")).alias("word_log_perplexity")
    found = saved(judged.join(order, "text_key", "left").select(*judged.drop("text_key").columns, per_word)).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    language = F.coalesce("lang", F.lit(""))
    quantiles = lambda c: F.percentile_approx(c, [1 / 6, 0.5, 5 / 6], 10_000)
    q, w = F.col("q"), F.col("w")
    spread = F.greatest((q[2] - q[0]) / 2, F.lit(MIN_SPREAD))
    bands = (
        found.where(~F.col("base_failed"))
        .groupBy(language.alias("band_lang"))
        .agg(quantiles("log_perplexity").alias("q"), quantiles("word_log_perplexity").alias("w"))
        .select(
            "band_lang", (q[1] - BAND_WIDTH * spread).alias("lower"), (q[1] + BAND_WIDTH * spread).alias("upper"),
            (w[1] + ORDER_BAND_WIDTH * F.greatest(w[2] - w[1], F.lit(MIN_SPREAD))).alias("word_upper"),
        )
    )
    bands = saved(bands)  # a row per language; as its size is known, no document is shuffled for the join
    inside = F.col("log_perplexity").between(F.col("lower"), F.col("upper")) & (F.col("word_log_perplexity") <= F.col("word_upper"))
    return found.join(bands, language == bands.band_lang, "left").drop("band_lang").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
