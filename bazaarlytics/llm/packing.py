"""Pack documents into fixed-length sequences of balanced attention cost.

A document's tokens end with one end token.  Documents longer than a sequence are cut into
full sequences and a rest.  Rests and short documents are packed a window at a time: the
window's tokens fix how many sequences it needs, and, longest first, each document goes to
the sequence of lowest estimated cost that still has room for it.  The cost of a piece is
its length plus a multiple of its length squared, as attention stays within a piece.  What
fits nowhere whole is cut into the gaps left over, so only a window's last sequence can end
in padding.

Each task packs the documents it reads, so texts are never shuffled, and a task that is run
again packs alike.  A null or empty text is packed as the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.trie_encoding import BLOCK_BYTES, text_encoder
from bazaarlytics.llm.words import text_blocks

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
WINDOW_TOKENS = 2_000_000
SQUARE_WEIGHT = 1 / 2048  # a full-length piece costs as much for its pairs as for its tokens

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS, square_weight: float = SQUARE_WEIGHT) -> list[Piece]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) per piece."""
    pieces, rests, used = [], [], 0
    for k, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((k, start, size, used, 0))
            used += 1
        if length % size:
            rests.append((length % size, k, length - length % size))
    rests.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in rests) // size)
    filled, cost = np.zeros(count, np.int64), np.zeros(count)

    def put(k: int, start: int, length: int, sequence: int) -> None:
        pieces.append((k, start, length, used + sequence, int(filled[sequence])))
        filled[sequence] += length
        cost[sequence] += length + square_weight * length**2

    left = []
    for length, k, start in rests:
        best = int(np.argmin(np.where(filled + length <= size, cost, np.inf)))
        if filled[best] + length <= size:
            put(k, start, length, best)
        else:
            left.append((length, k, start))
    gaps = iter(np.argsort(filled, kind="stable").tolist())
    gap = next(gaps, None)
    for length, k, start in left:
        while length:
            room = min(length, size - int(filled[gap]))
            if room:
                put(k, start, room, gap)
                start, length = start + room, length - room
            else:
                gap = next(gaps)
    return pieces


def pack(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
    size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Tokenise and pack all documents.

    Returns a row per piece: the id column, start (the document's tokens before it), length,
    ids (unsigned 32-bit little-endian values in one binary), doc_tokens, sequence_id and
    offset.  A sequence's pieces follow one another from offset 0.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        sequence = TaskContext.get().partitionId() << 36
        keys, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            column = pa.concat_arrays(keys)
            placed = pack_lengths([len(t) for t in tokens], size)
            for k in range(0, len(placed), 4096):
                of, start, length, number, offset = map(np.array, zip(*placed[k : k + 4096]))
                ids = [tokens[d][a : a + n].tobytes() for d, a, n in zip(of.tolist(), start.tolist(), length.tolist())]
                yield pa.record_batch(
                    [column.take(pa.array(of)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                     pa.array([len(tokens[d]) for d in of]), pa.array(number + sequence), pa.array(offset)],
                    [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            sequence += max(p[3] for p in placed) + 1

        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                keys.append(batch.column(0).slice(block.first_row, block.n_texts))
                tokens += [np.append(ids[a:b], end_token).astype("<u4") for a, b in zip(bounds[:-1], bounds[1:])]
                held += len(ids) + block.n_texts
                if held >= window_tokens:
                    yield from packed()
                    keys, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(
        place, f"{id_column} {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
