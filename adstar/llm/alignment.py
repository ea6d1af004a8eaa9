"""Align the tokens of two tokenizers over the same texts.

Positions where a token of both ends cut a text into groups; tokens of one group spell the
same bytes. All tokens of a batch of texts form two sorted lists of end positions. Merging
them is divided by binary searches along its diagonals into pieces of equal work, whatever the
lengths of the texts. Each piece gives its complete groups; what is open at its border is
joined to the next piece.

How often two token ids are linked across the corpus shows which id of one vocabulary stands
for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import join_sized, read, written
from adstar.llm.tokens import tokenizer
from adstar.llm.words import lists

PIECE = 1 << 16
"""Token ends merged in one piece."""
BATCH_BYTES = 4 << 20
"""Text that is aligned at once, unless a single text is longer."""


class PieceTokenizer:
    """Ids of a sentencepiece model and the bytes that each of them spells."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        self.spelled = [self._bytes(k) for k in range(n)]
        self.lengths = np.array(list(map(len, self.spelled)), np.int64)

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        if self.model.is_byte(token):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()


def diagonal(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of ``a`` are among the first ``steps`` elements of the merged lists; ``a`` goes first in ties."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        taken = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.minimum(steps - middle - 1, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(taken | (low >= high), high, middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """(tokens of a, tokens of b, their common ends), piece by piece, each closed by a common end.

    ``a`` and ``b`` are sorted without repeats and share their last element.
    """
    steps = np.append(np.arange(piece, len(a) + len(b), piece), len(a) + len(b))
    in_a = diagonal(a, b, steps)
    open_a = open_b = before_a = before_b = 0
    for end_a, end_b in zip(in_a.tolist(), (steps - in_a).tolist(), strict=True):
        # An end of a may lie just before the border and its partner in b behind it.
        mine = a[max(before_a - 1, 0) : end_a]
        cuts = np.intersect1d(mine, b[before_b:end_b], assume_unique=True)
        if len(cuts):
            close_a, close_b = np.searchsorted(a, cuts[-1], "right"), np.searchsorted(b, cuts[-1], "right")
            yield slice(open_a, close_a), slice(open_b, close_b), cuts
            open_a, open_b = close_a, close_b
        before_a, before_b = end_a, end_b


def linked_ids(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, id of a, id of b, links) of every pair of ids within a group.

    Repeats of an id are folded first, so a long group of few ids stays small.
    """
    a, times_a = np.unique((group_a << 32) + a, return_counts=True)
    b, times_b = np.unique((group_b << 32) + b, return_counts=True)
    first, last = np.searchsorted(b >> 32, a >> 32), np.searchsorted(b >> 32, a >> 32, "right")
    partners = last - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    return a[left] >> 32, a[left] & 0xFFFFFFFF, b[right] & 0xFFFFFFFF, times_a[left] * times_b[right]


class Speller:
    """Spells groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        numbers = [str(k).encode() for k in range(size)]
        self.parts = [mark + n for mark in (b";", b",", b"|") for n in numbers]
        self.size = size

    def spell(self, group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The numbers in order, each behind its mark: the ids of a group's a, then those of its b."""
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.size * (np.diff(group_a, prepend=-1) == 0)
        out[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + self.size * np.where(np.diff(group_b, prepend=-1) == 0, 1, 2)
        return list(map(self.parts.__getitem__, out.tolist()))


class Aligner:
    """Aligns batches of texts; one for each Python worker."""

    def __init__(self, folder: str, byte_name: str, piece_name: str, piece: int = PIECE):
        self.a, self.b = tokenizer(folder, byte_name), PieceTokenizer(f"{folder}/{piece_name}.model")
        self.speller = Speller(max(len(self.a.byte_lengths), len(self.b.lengths)))
        self.piece = piece

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for every text; none where they do not spell the text behind a space."""
        given = [t or "" for t in texts]
        none = np.empty(0, np.int64)
        a, b = [], []
        for text, ids in zip(given, self.b.model.encode(given, num_threads=1), strict=True):
            spelled = " " + text
            raw = spelled.encode()
            if not text or b"".join(map(self.b.spelled.__getitem__, ids)) != raw:
                a.append(none)
                b.append(none)
                continue
            a.append(self.a.encode(spelled).astype(np.int64))
            b.append(np.array(ids, np.int64))
            if self.a.byte_lengths[a[-1]].sum() != len(raw):
                a[-1] = b[-1] = none
        return a, b

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: tokens of both kinds, groups, links, a digest of the groups, id pairs and their links."""
        a, b = self.encode(texts)
        n = len(texts)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, n) for x in (a, b))
        all_a, all_b = np.concatenate(a), np.concatenate(b)
        n_groups = np.zeros(n, np.int64)
        digests = [hashlib.sha256() if k else None for k in n_a]
        begun = np.zeros(n, bool)
        pairs, times = [], []
        if len(all_a):
            ends_a, ends_b = self.a.byte_lengths[all_a].cumsum(), self.b.lengths[all_b].cumsum()
            with_tokens = np.flatnonzero(n_a)
            text_ends = ends_a[n_a.cumsum()[with_tokens] - 1]
            for at_a, at_b, cuts in common_ends(ends_a, ends_b, self.piece):
                group_a, group_b = np.searchsorted(cuts, ends_a[at_a]), np.searchsorted(cuts, ends_b[at_b])
                text = with_tokens[np.searchsorted(text_ends, cuts)]
                n_groups += np.bincount(text, minlength=n)
                group, one, other, linked = linked_ids(group_a, all_a[at_a], group_b, all_b[at_b])
                pairs.append(((text[group] * self.speller.size) + one) * self.speller.size + other)
                times.append(linked)
                spelled = self.speller.spell(group_a, all_a[at_a], group_b, all_b[at_b])
                own, sizes = np.unique(np.concatenate([text[group_a], text[group_b]]), return_counts=True)
                end = 0
                for t, size in zip(own.tolist(), sizes.tolist(), strict=True):
                    part = b"".join(spelled[end : end + size])
                    digests[t].update(part if begun[t] else part[1:])
                    begun[t] = True
                    end += size
        ids, links = self.by_text(pairs, times, n)
        return [
            (int(n_a[t]), int(n_b[t]), int(n_groups[t]), int(links[t].sum()), digests[t].hexdigest() if digests[t] else "", ids[t], links[t])
            for t in range(n)
        ]

    def by_text(self, pairs: list[np.ndarray], times: list[np.ndarray], n: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Distinct id pairs of every text as (a << 32) + b, and their links."""
        if not pairs:
            return [np.empty(0, np.int64)] * n, [np.empty(0, np.int64)] * n
        keys, times = np.concatenate(pairs), np.concatenate(times)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        links, keys = np.add.reduceat(times[order], first), keys[first]
        text, pair = np.divmod(keys, self.speller.size**2)
        one, other = np.divmod(pair, self.speller.size)
        borders = np.searchsorted(text, np.arange(1, n))
        return np.split((one << 32) + other, borders), np.split(links, borders)


@lru_cache(maxsize=2)
def aligner(folder: str, byte_name: str, piece_name: str) -> Aligner:
    return Aligner(folder, byte_name, piece_name)


def aligned_texts(docs: DataFrame, folder: str, byte_name: str, piece_name: str, id_column: str) -> DataFrame:
    """One row per document: its counts, digest, and distinct linked id pairs with their links."""
    names = ["_row", "_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(folder, byte_name, piece_name).align
        for batch in batches:
            start, texts = 0, batch.column("text").to_pylist()
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size < BATCH_BYTES):
                    size += len(texts[end] or "")
                    end += 1
                *counts, digests, pairs, times = zip(*align(texts[start:end]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_row").slice(start, end - start),
                        batch.column("_id").slice(start, end - start),
                        *(pa.array(c, pa.int64()) for c in counts),
                        pa.array(digests),
                        lists(pairs, pa.int64()),
                        lists(times, pa.int64()),
                    ],
                    names=names,
                )
                start = end

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"_row long, _id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"), "text")
    return rows.mapInArrow(scan, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link each id pair, and whether no other pair of its first id has more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    one = F.shiftright("pair", 32)
    highest = counts.groupBy(one.alias("one")).agg(F.max("documents").alias("highest"))
    joined = counts.withColumn("one", one).join(highest, "one")
    return written(joined.select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")), "counts")


def align_tokens(
    docs: DataFrame, tokenizer_dir: str, byte_name: str = "byte_bpe_50k", piece_name: str = "piece_bpe_32k", id_column: str = "doc_id"
) -> DataFrame:
    """One row per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of tokens in one group),
    ``n_best`` (links to the id that most documents link with the same first id), ``count_sum``
    (documents that hold the link's id pair, summed over links) and ``groups_sha256``.

    A null or empty text has no tokens, nor has one that either tokenizer does not spell
    exactly; their counts are 0 and the digest is empty. Repeated rows count as documents of
    their own, rows without id too. Other columns are dropped.
    """
    aligned = written(aligned_texts(docs, tokenizer_dir, byte_name, piece_name, id_column), "aligned")
    links = aligned.select("_row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    sums = (
        join_sized(links, pair_counts(aligned), "pair", "inner")
        .groupBy("_row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return (
        aligned.drop("pairs", "times")
        .join(sums, "_row", "left")
        .select(
            F.col("_id").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
            F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
        )
    )


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece vocabulary over all documents."""
    return align_tokens(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
