"""BPE encoding by a walk over the trie of distinct words.

A text falls into pieces between ASCII white space, and a piece always has the same tokens,
so only distinct pieces are encoded.  Their words, in sorted order, are the leaves of a trie
met depth first; a stack holds the state of every prefix on the way down, and a shared
prefix is worked out once.  The state is the last token of the prefix's encoding.  It is the
one vocabulary entry ending there that may follow the last token of what precedes it, where
two tokens may be neighbours if byte-pair merging their characters gives just those two.

Works with tokenizer files of byte-level BPE with an end-of-word suffix whose pre-tokenizer
never joins text across white space.  Added tokens found in a text stand for themselves.  A
null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaarlytics.llm.words import TextBlock, hashed_words, text_blocks

BLOCK_BYTES = 1 << 21  # larger blocks repeat fewer pieces
MAX_KNOWN_PIECES = 1_500_000
MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_PAIRS = 500_000

ENDING = 3  # characters by which possible last tokens are looked up

LATIN_END = "\u0250"

# Byte-level vocabularies name a byte by its Latin-1 character, or the next one from U+0100 if that isn't visible.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + k for k, b in enumerate(_HIDDEN)}

_NEVER = 1 << 60


class WordTrie:
    """Encodes sorted words of one vocabulary, a state for each prefix."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocabulary, self.suffix = vocabulary, suffix
        self.lengths = self._lengths_by_ending("")
        self.final_lengths = self._lengths_by_ending(suffix)
        self.rank = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], k) for k, (a, b) in enumerate(merges)}
        self.allowed: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}

    def _lengths_by_ending(self, suffix: str) -> dict[str, list[int]]:
        """How long the tokens are that end in given characters, the suffix apart, longest first."""
        found: dict[str, set[int]] = {}
        for token in self.vocabulary:
            if token.endswith(suffix) and len(token) > len(suffix):
                token = token[: len(token) - len(suffix)]
                found.setdefault(token[-ENDING:], set()).add(len(token))
                for size in range(1, min(ENDING, len(token))):
                    found.setdefault(token[-size:], set())
        for ending, lengths in found.items():  # shorter tokens end a word whose ending is longer
            for size in range(1, len(ending)):
                if ending[-size:] + suffix in self.vocabulary:
                    lengths.add(size)
        return {ending: sorted(lengths, reverse=True) for ending, lengths in found.items()}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """What stands at a token's right (1) or left (0) edge while it is merged: token, from, until."""
        edge, until = [], _NEVER
        while token in self.parts:
            made = self.parts[token][2]
            edge.append((token, made, until))
            token, until = self.parts[token][side], made
        return [*edge, (token, -1, until)]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the characters of both tokens leaves the two tokens as they are."""
        key = (left, right)
        known = self.allowed.get(key)
        if known is None:
            known = True
            right_edge = self._edge(right, 0)
            for a, made_a, until_a in self._edge(left, 1):
                for b, made_b, until_b in right_edge:
                    rank = self.rank.get((a, b))
                    if rank is not None and made_a <= until_b and made_b < until_a and rank < until_a and rank <= until_b:
                        known = False
            if len(self.allowed) >= MAX_KNOWN_PAIRS:
                self.allowed.clear()
            self.allowed[key] = known
        return known

    def _last(self, word: str, end: int, states: list[tuple[int, int]], final: bool = False) -> tuple[int, int]:
        """The last token of the encoding of ``word[:end]``, and where it begins."""
        vocabulary, allowed = self.vocabulary, self.allowed
        lengths, suffix = (self.final_lengths, self.suffix) if final else (self.lengths, "")
        size = min(ENDING, end)
        while (fitting := lengths.get(word[end - size : end])) is None:
            size -= 1
        for length in fitting:
            start = end - length
            if start < 0:
                continue
            token = vocabulary.get(word[start:end] + suffix)
            if token is not None:
                if not start:
                    return token, 0
                before = states[start][0]
                fits = allowed.get((before, token))
                if fits or fits is None and self.may_follow(before, token):
                    return token, start
        raise ValueError(f"no encoding of {word[:end]!r}")

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each distinct word as 32-bit values; words met before are remembered."""
        distinct = set(words)
        out, states, before = self.encoded, [(-1, 0)], ""
        if len(out) + len(distinct) > MAX_KNOWN_WORDS:
            out.clear()
        for word in sorted(distinct.difference(out)):
            shared = 0
            limit = min(len(before), len(word) - 1, len(states) - 1)
            while shared < limit and before[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word)):
                states.append(self._last(word, end, states))
            token, start = self._last(word, len(word), states, final=True)
            ids = [token]
            while start:
                token, start = states[start]
                ids.append(token)
            out[word], before = array("I", ids[::-1]).tobytes(), word
        return out


class TextEncoder:
    """Encodes blocks of texts, remembering the pieces it has met."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.trie = WordTrie(model["vocab"], pairs, model["end_of_word_suffix"] or "")
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.plain_words = self._plain_cut(spec["pre_tokenizer"])
        self.names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self._forget()

    def _plain_cut(self, spec: dict) -> Callable[[str], list[str]] | None:
        """The pre-tokenizer's own pattern, for printable Latin text, which is normal once it is in lower case."""
        normalizer = self.tokenizer.normalizer
        if not normalizer or normalizer.normalize_str("A'B<É") != "a'b<é":
            return None
        match spec.get("pretokenizers"):
            case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True}, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}] if all(a[0] == "<" for a in self.added):
                return regex.compile(pattern).findall
        return None

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _words(self, piece: str) -> list[str | bytes]:
        """The words of a piece as the pre-tokenizer cuts them; the ids of added tokens."""
        if self.plain_words and piece.isprintable() and max(piece) < LATIN_END and "<" not in piece:
            words = self.plain_words(piece.lower())
            return words if piece.isascii() else [w.encode().decode("latin-1").translate(BYTE_NAMES) for w in words]
        if self.split_added and any(a in piece for a in self.added):
            parts = self.split_added.split(piece)
            return [w for k, p in enumerate(parts) if p for w in ([self.added[p]] if k % 2 else self._words(p))]
        text = self.tokenizer.normalizer.normalize_str(piece) if self.tokenizer.normalizer else piece
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        words = [self._words(p) for p in pieces]
        encoded = self.trie.encode([w for ws in words for w in ws if isinstance(w, str)])
        ids = [b"".join([encoded[w] if isinstance(w, str) else w for w in ws]) for ws in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        new = np.frombuffer(b"".join(ids), np.uint32)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, new])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the block's texts, one text after the other, and each text's bounds."""
        words = hashed_words(block)
        hashes, first, of = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MAX_KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            data = block.data.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())])
            at = np.searchsorted(self.known, hashes)
        at = at[of]
        sizes = self.sizes[at]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])] if len(at) else np.empty(0, np.uint32)
        return ids, ends[words.bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, added tokens included."""
        names = [self.names[i] for i in ids.tolist()]
        return self.tokenizer.decoder.decode(names) if self.tokenizer.decoder else " ".join(names)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """A worker's encoder; it is kept, with the pieces it knows, for the worker's later tasks."""
    return TextEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns a row per document: the id column, ids (unsigned 32-bit little-endian values in
    one binary) and decoded (the text those ids stand for).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    [batch.column(0).slice(block.first_row, block.n_texts), pa.array([i.astype("<u4").tobytes() for i in own], pa.binary()),
                     pa.array([encoder.decode(i) for i in own], pa.string())],
                    [id_column, "ids", "decoded"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"{id_column} {kind}, ids binary, decoded string")
