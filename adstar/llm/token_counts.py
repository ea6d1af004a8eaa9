"""Token counts of the sections of documents, from one encoding of each whole document.

A document's fields are joined and encoded once. The tokens' character spans, known from
the bytes they spell, are then joined with the sections' spans, so section counts add up to
the document's count, which separate encodings would not.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adstar.llm.tables import read
from adstar.llm.tokens import tokenizer
from adstar.llm.words import raw

RULES = ("first", "last", "most")
"""Which section gets a token that crosses a border: that of its first byte, that of its
last byte, or the one holding most of its bytes (the earliest of equals)."""


def section_starts(text: bytes) -> np.ndarray:
    """Byte positions at which lines start; a line's break belongs to the line it ends."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]]).astype(np.int64)


def attribute(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the tokens' byte lengths and the sections' first bytes."""
    ends = np.cumsum(lengths)
    first = np.searchsorted(starts, ends - lengths, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        for k in np.flatnonzero(first != last):
            edges = np.clip(np.append(starts[first[k] : last[k] + 1], ends[k]), ends[k] - lengths[k], ends[k])
            owner[k] = first[k] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(starts))


def count_section_tokens(
    docs: DataFrame, tokenizer_dir: str, fields: Sequence[str] = ("text",), rule: str = "first", id_column: str = "doc_id"
) -> DataFrame:
    """One row per section of every document, with its place and its number of tokens.

    A section is a line of a field; fields are joined by a line break, so no section spans
    two of them. Returns the id, ``field``, ``section`` (0 first in each field), ``start``
    and ``n_bytes`` (in the joined UTF-8 text), ``n_tokens`` and ``doc_tokens``. A null field
    counts as empty; an empty field is one section without bytes if it ends the document,
    else with its joining break. Other columns are dropped; rows without id and repeated
    rows are counted like any other.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    fields = list(fields)
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_dir)
        for batch in batches:
            columns = [raw(batch.column(f)) for f in fields]
            rows, names, places, starts, sizes, counts, totals = [], [], [], [], [], [], []
            for k, values in enumerate(zip(*columns, strict=True)):
                at, own = 0, []
                for i, value in enumerate(values):
                    part = (value or b"") + b"\n" * (i < len(fields) - 1)
                    own.append(section_starts(part) + at)
                    at += len(part)
                text = b"\n".join(v or b"" for v in values)
                ids = encoder.encode(text.decode())
                begins = np.concatenate(own)
                # Sections without bytes share their start with the next; tokens go to the last of them.
                rows.append(np.full(len(begins), k))
                names += [f for f, s in zip(fields, own, strict=True) for _ in s]
                places.append(np.concatenate([np.arange(len(s)) for s in own]))
                starts.append(begins)
                sizes.append(np.diff(np.append(begins, at)))
                counts.append(attribute(encoder.byte_lengths[ids], begins, rule))
                totals.append(np.full(len(begins), len(ids)))
            if rows:
                numbers = [pa.array(np.concatenate(x), pa.int64()) for x in (places, starts, sizes, counts, totals)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column).take(pa.array(np.concatenate(rows))), pa.array(names, pa.string()), *numbers],
                    names=[id_column, "field", "section", "start", "n_bytes", "n_tokens", "doc_tokens"],
                )

    schema = f"`{id_column}` {id_type}, field string, section long, start long, n_bytes long, n_tokens long, doc_tokens long"
    return docs.select(id_column, *(f for f in fields if f != id_column)).mapInArrow(count, schema)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, and of the document."""
    return count_section_tokens(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
