"""Pack tokenised documents into fixed-length training sequences, by harmonic classes.

A document of at most 1/k and more than 1/(k+1) of a sequence belongs to class k, and k
documents of that class share a sequence. Every task fills the sequences of its own documents
without asking another, in one pass and without a shuffle. The gaps that remain take the
documents of the shortest classes, whole where they fit; only documents longer than a
sequence, and what it takes to fill the last gaps, are cut.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import read
from adstar.llm.tokens import tokenizer

CAPACITY = 1024
SLACK = 8
"""Gaps of up to this many tokens are padded instead of filled."""
SETTLED_TOGETHER = 512
"""Sequences of a task whose gaps are filled together."""
END = 0
"""The id that ends every document."""


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc: object
    start: int
    tokens: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.tokens) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            self._replace(tokens=self.tokens[: 4 * length]),
            self._replace(tokens=self.tokens[4 * length :], start=self.start + length),
        )


class Packer:
    """The sequences that one task fills."""

    def __init__(self, task: int, capacity: int = CAPACITY, slack: int = SLACK, together: int = SETTLED_TOGETHER):
        self.next = task << 32
        self.capacity, self.slack, self.together = capacity, slack, together
        self.open: dict[int, list[Piece]] = {}
        self.gapped: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Take a document; give the pieces of every sequence that is now complete, with their places."""
        step = 4 * self.capacity
        last = (len(piece.tokens) - 1) // step * step
        for at in range(0, last, step):
            yield from self.placed([piece._replace(start=piece.start + at // 4, tokens=piece.tokens[at : at + step])])
        yield from self.classed(piece._replace(start=piece.start + last // 4, tokens=piece.tokens[last:]))
        if len(self.gapped) >= self.together:
            rows, left = self.settle()
            yield from rows
            for piece in left:
                yield from self.classed(piece)

    def classed(self, piece: Piece) -> Iterator[tuple]:
        """Put a piece into the open sequence of its class, which closes at its fixed number of pieces."""
        count = self.capacity // piece.length
        pieces = self.open.setdefault(count, [])
        pieces.append(piece)
        if len(pieces) == count:
            del self.open[count]
            if self.capacity - sum(p.length for p in pieces) <= self.slack:
                yield from self.placed(pieces)
            else:
                self.gapped.append((count, pieces))

    def placed(self, pieces: list[Piece]) -> list[tuple]:
        """The pieces of one complete sequence with its number and their offsets."""
        rows, offset = [], 0
        for p in pieces:
            rows.append((p.doc, p.start, p.length, p.tokens, p.doc_tokens, self.next, offset))
            offset += p.length
        self.next += 1
        return rows

    def settle(self) -> tuple[list[tuple], list[Piece]]:
        """Fill the gaps with the shortest documents; give the complete sequences and what is left over."""
        bins = sorted(self.gapped, key=lambda b: b[0])
        self.gapped = []
        gap = sum(self.capacity - sum(p.length for p in pieces) for _, pieces in bins)
        loose: list[Piece] = []
        tokens = 0
        while bins and tokens < gap:
            pieces = bins.pop()[1]
            loose += pieces
            own = sum(p.length for p in pieces)
            tokens += own
            gap -= self.capacity - own
        kept = [pieces for _, pieces in bins]
        gaps = sorted((self.capacity - sum(p.length for p in pieces), k) for k, pieces in enumerate(kept))

        def fill(at: int, piece: Piece) -> None:
            room, k = gaps.pop(at)
            kept[k].append(piece)
            if room - piece.length > self.slack:
                insort(gaps, (room - piece.length, k))

        left = []
        for piece in sorted(loose, key=lambda p: p.length, reverse=True):
            at = bisect_left(gaps, (piece.length, 0))
            if at < len(gaps):
                fill(at, piece)
            else:
                left.append(piece)
        while gaps and left:
            piece = left.pop()
            if piece.length > gaps[-1][0]:
                piece, rest = piece.cut(gaps[-1][0])
                left.append(rest)
            fill(len(gaps) - 1, piece)
        return [row for pieces in kept for row in self.placed(pieces)], left

    def rest(self) -> Iterator[tuple]:
        """Close what is open: full sequences, then one for each power of two in what remains."""
        self.gapped += self.open.items()
        self.open = {}
        rows, left = self.settle()
        yield from rows
        remaining = sum(p.length for p in left)
        while remaining:
            room = self.capacity if remaining >= self.capacity else 1 << (remaining.bit_length() - 1)
            remaining -= room
            pieces = []
            while room:
                piece = left.pop()
                if piece.length > room:
                    piece, more = piece.cut(room)
                    left.append(more)
                pieces.append(piece)
                room -= piece.length
            yield from self.placed(pieces)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, id_column: str = "doc_id"
) -> DataFrame:
    """One row per piece: the id, ``start`` (the document's ids before it), ``length``,
    ``tokens`` (its ids, little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every document ends with id 0, so a null or empty text is one piece of one id. Rows
    without id and repeated rows are packed like any other; other columns are dropped. The
    pieces of a sequence lie gapless from offset 0. A sequence holds ``capacity`` tokens but for
    gaps of up to eight; what a task has left at its end fills shorter ones, each a power of
    two long. Sequence ids are unique, not consecutive. A task packs alike when it is repeated,
    since it reads the same rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_dir)
        packer = Packer(TaskContext.get().partitionId(), capacity)
        kind = None

        def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found:
                ids, starts, lengths, tokens, totals, sequences, offsets = zip(*found, strict=True)
                longs = [pa.array(x, pa.int64()) for x in (starts, lengths)]
                more = [pa.array(x, pa.int64()) for x in (totals, sequences, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, kind), *longs, pa.array(tokens, pa.binary()), *more],
                    names=[id_column, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
                )

        for batch in batches:
            kind = batch.column(id_column).type
            found = []
            for doc, text in zip(batch.column(id_column).to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode(text, special=True), np.uint32(END)).astype("<u4").tobytes()
                found += packer.add(Piece(doc, 0, ids, len(ids) // 4))
                if len(found) > 5000:
                    yield from rows(found)
                    found = []
            yield from rows(found)
        yield from rows(list(packer.rest()))

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_column, "text").mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each piece with a checksum of its ids."""
    packed = pack_documents(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
