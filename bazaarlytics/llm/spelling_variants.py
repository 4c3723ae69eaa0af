"""Group spelling variants: words that differ by one letter, and the common form of each.

One edit changes a word's letter counts by two at most: a replaced letter takes one away and
adds another, an inserted letter adds one.  Words of each length are split by a k-d tree over
their letter counts, and a word visits only the boxes that one edit can reach: those of its own
length for replacements, those of the next length for insertions.  What it meets there is
compared by letter order.

A tree of all lengths deals the words to tasks.  It is fitted on a bounded sample, which
decides how evenly boxes fill, not what is found; boxes that turn out too full are split by
hash into cells that every visitor meets.  Each task builds a finer tree of its cell.  Each
pair meets once, and tasks send one row per word, not per pair.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, of at least MIN_LETTERS letters,
with A-Z as a-z.  A null text has none.  Rows with equal ids count each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.groups import by_group, whole_groups
from bazaarlytics.llm.sampling import bounded_sample
from bazaarlytics.sources.sinks import saved

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10  # how much more frequent a word's form is

SAMPLE_WORDS = 200_000
CELL_WORDS = 40_000  # of one cell, compared in one task
LEAF_WORDS = 48
PAIRS_AT_ONCE = 1 << 21

LETTERS = 64  # letters are folded into 64 classes, which only makes boxes a little wider
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LETTERS)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: word, n.  Words that occur less than MIN_COUNT times are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.record_batch([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                # Letters are those of Latin-1, so each is one byte and any other character a question mark.
                found.update(_WORD.findall((value.as_py() or "").encode("latin-1", "replace").translate(_LOWER)))
                if len(found) > 1 << 18:
                    yield counted()
                    found.clear()
        yield counted()

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


@dataclass
class Split:
    """An inner node: words with at most ``most`` letters of a class lie below it, the others above."""

    letter: int
    most: int
    below: "Split | int"
    above: "Split | int"


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each class of letters occurs in each row of a matrix of letters."""
    counts = np.zeros((len(words), LETTERS), np.uint8 if words.shape[1] < 256 else np.int64)
    rows = np.arange(len(words))
    for column in words.T:
        counts[rows, column % LETTERS] += 1
    return counts


def grow(counts: np.ndarray, room: int, leaves: list[np.ndarray], rows: np.ndarray | None = None) -> Split | int:
    """Split words into boxes of at most ``room``, unless all their letters are the same.

    Appends each leaf's rows to ``leaves`` and returns the tree, whose leaves are their numbers there.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    own = counts[rows]
    if len(rows) > room:
        # The most even split into words with at most 0, 1, 2 or 3 letters of a class, or half of the most there are.
        limits = np.r_[0, 1, 2, 3, int(own.max()) // 2]
        above = np.array([(own > most).sum(0) for most in limits])
        best, letter = np.unravel_index(np.minimum(above, len(rows) - above).argmax(), above.shape)
        if 0 < above[best, letter] < len(rows):
            over = own[:, letter] > limits[best]
            return Split(int(letter), int(limits[best]), grow(counts, room, leaves, rows[~over]), grow(counts, room, leaves, rows[over]))
    leaves.append(rows)
    return len(leaves) - 1


def reach(tree: Split | int, counts: np.ndarray, add: bool = True, lose: bool = True) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that words lie in or can reach by adding one letter and taking one away, where allowed."""
    n = len(counts)
    waiting = [(tree, np.arange(n), np.full(n, add), np.full(n, lose))]
    while waiting:
        node, rows, can_add, can_lose = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        own = counts[rows, node.letter]
        over = own > node.most
        up, down = (own == node.most) & can_add, (own == node.most + 1) & can_lose
        below, above = ~over | down, over | up
        waiting.append((node.below, rows[below], can_add[below], (can_lose & ~down)[below]))
        waiting.append((node.above, rows[above], (can_add & ~up)[above], can_lose[above]))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter replaced or inserted."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    stop = np.zeros((len(short), 1), bool)
    front = np.hstack([short == long[:, :-1], stop]).argmin(1)
    back = np.hstack([(short == long[:, 1:])[:, ::-1], stop]).argmin(1)
    return front + back >= size


def near_pairs(words: np.ndarray, others: np.ndarray, within: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two letter matrices, the second as long or one letter longer, that one edit makes equal.

    If both are the same words (``within``), each pair comes once.
    """
    if not len(words) or not len(others):
        return
    inserted = others.shape[1] - words.shape[1]
    leaves: list[np.ndarray] = []
    other_counts = letter_counts(others)
    tree = grow(other_counts, LEAF_WORDS, leaves)
    counts = other_counts if within else letter_counts(words)
    bits = np.uint64(1) << np.arange(LETTERS, dtype=np.uint64)
    odd, other_odd = (np.where(c & 1, bits, np.uint64(0)).sum(1, dtype=np.uint64) for c in (counts, other_counts))
    for leaf, rows in reach(tree, counts, lose=not inserted):
        members = leaves[leaf]
        for part in np.array_split(rows, len(rows) * len(members) // PAIRS_AT_ONCE + 1):
            a, b = np.nonzero(np.bitwise_count(odd[part][:, None] ^ other_odd[members]) <= 2 - inserted)
            a, b = part[a], members[b]
            if within:
                a, b = a[a < b], b[a < b]
            for at in np.array_split(np.arange(len(a)), len(a) * words.shape[1] // (8 * PAIRS_AT_ONCE) + 1):
                near = _one_edit(words[a[at]], others[b[at]])
                yield a[at[near]], b[at[near]]


def by_length(words: pa.Array) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Words as letter matrices: each length, the rows of its words, and their letters."""
    texts = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(text) for text in texts], np.int64)
    order = np.argsort(lengths, kind="stable")
    found = []
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            letters = np.frombuffer(b"".join([texts[k] for k in rows]), np.uint8).reshape(len(rows), -1)
            found.append((letters.shape[1], rows, letters))
    return found


@dataclass
class Deal:
    """How words are dealt to tasks: a tree for each length, and each leaf's cells."""

    trees: dict[int, Split | int]
    first_leaf: dict[int, int]
    cells: np.ndarray  # of each leaf

    @classmethod
    def fit(cls, words: DataFrame) -> "Deal":
        """Grow trees on at most SAMPLE_WORDS words, then count all words to see how many cells each leaf needs."""
        sizes = {row["length"]: row["count"] for row in words.groupBy(F.char_length("word").alias("length")).count().collect()}
        sample = bounded_sample(words.select("word"), "word", SAMPLE_WORDS).toArrow()["word"].combine_chunks()
        seen = {length: letters for length, _, letters in by_length(sample)}
        trees, first, n = {}, {}, 0
        for length, size in sizes.items():
            letters = seen.get(length, np.zeros((0, length), np.uint8))
            leaves: list[np.ndarray] = []
            trees[length] = grow(letter_counts(letters), max(CELL_WORDS * len(letters) // size, 8), leaves)
            first[length] = n
            n += len(leaves)
        deal = cls(trees, first, np.ones(n, np.int64))
        filled = words.select("word").mapInArrow(deal.fill, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
        deal.cells[filled["leaf"].to_numpy()] = filled["n"].to_numpy() // (2 * CELL_WORDS) + 1
        return deal

    def home(self, length: int, letters: np.ndarray) -> np.ndarray:
        """The leaf that each word lies in."""
        leaf = np.empty(len(letters), np.int64)
        for k, rows in reach(self.trees[length], letter_counts(letters), add=False, lose=False):
            leaf[rows] = self.first_leaf[length] + k
        return leaf

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(self.cells), np.int64)
        for batch in batches:
            for length, _, letters in by_length(batch.column(0)):
                total += np.bincount(self.home(length, letters), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["leaf", "n"])

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word (word, n) to its own cell and to all cells where one edit may lead: cell, visitor, word, n.

        Of two words of one length, the one in the earlier cell visits the other.
        """
        start = np.cumsum(self.cells) - self.cells
        for batch in batches:
            for length, rows, letters in by_length(batch.column(0)):
                home = self.home(length, letters)
                own = start[home] + letters.astype(np.int64) @ (np.arange(length) * 7919 + 1) % self.cells[home]
                counts = letter_counts(letters)
                sent = [(np.arange(len(rows)), own, False)]
                for target in (length, length + 1):
                    if target in self.trees:
                        for leaf, reached in reach(self.trees[target], counts, lose=target == length):
                            leaf += self.first_leaf[target]
                            for cell in range(start[leaf], start[leaf] + self.cells[leaf]):
                                visitors = reached[own[reached] < cell] if target == length else reached
                                sent.append((visitors, np.full(len(visitors), cell), True))
                at = rows[np.concatenate([k for k, _, _ in sent])]
                visitor = np.repeat([v for _, _, v in sent], [len(k) for k, _, _ in sent])
                yield pa.record_batch(
                    [pa.array(np.concatenate([cell for _, cell, _ in sent])), pa.array(visitor), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))],
                    ["cell", "visitor", "word", "n"],
                )


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each cell with each other and with its visitors: one row per word that has near ones."""
    for table, bounds in whole_groups(batches):
        for start, end in zip(bounds[:-1], bounds[1:]):
            cell = table.slice(start, end - start)
            # Sorted by n, then by code points, so that the first near word is the form.
            cell = cell.take(pc.sort_indices(cell, [("n", "descending"), ("word", "ascending")])).combine_chunks()
            visitor = cell["visitor"].to_numpy()
            word = cell["word"].combine_chunks()
            here, visiting = np.flatnonzero(~visitor), np.flatnonzero(visitor)
            ((_, order, letters),) = by_length(word.take(pa.array(here)))
            here = here[order]
            n_near = np.zeros(len(cell), np.int64)
            first = np.full(len(cell), len(cell))
            groups = [(here, letters, True)] + [(visiting[rows], guests, False) for _, rows, guests in by_length(word.take(pa.array(visiting)))]
            for rows, guests, within in groups:
                for a, b in near_pairs(guests, letters, within):
                    a, b = rows[a], here[b]
                    for one, other in ((a, b), (b, a)):
                        n_near += np.bincount(one, minlength=len(cell))
                        np.minimum.at(first, one, other)
            found = np.flatnonzero(n_near)
            near = pa.array(first[found])
            yield pa.record_batch([word.take(pa.array(found)), pa.array(n_near[found]), word.take(near), cell["n"].combine_chunks().take(near)], ["word", "n_near", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one: word, root.  Each pass doubles how far a word looks."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = saved(roots.join(further, "root", "left"))
        roots = found.select("word", F.coalesce("further", "root").alias("root"))
        if found.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Find each word's near words and common form, from a table of different words (word, n).

    Returns a row per word: word, form (the most frequent near word, the first in code-point order
    of equals, if at least FORM_RATIO times as frequent), root (the last of the chain of forms, the
    word itself if it has none), n, n_near and form_n.
    """
    words = saved(words.select("word", "n"))
    deal = Deal.fit(words)
    dealt = words.mapInArrow(deal.deal, "cell long, visitor boolean, word string, n long")
    met = by_group(dealt, "cell").mapInArrow(_meet, "word string, n_near long, near string, near_n long")
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    common = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    judged = saved(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near_n")).alias("form_n"),
        )
    )
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n",
    )
