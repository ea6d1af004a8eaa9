"""Identity of an impression line: every column except the delivery date.

A line redelivered in a later file, or repeated within one, is the same line; two
rows that differ in any other column (case and white space included) are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstar import schemas


def line_columns() -> list[str]:
    """The columns that identify a line: the 103 feed columns and the client."""
    return [*schemas.IMPRESSION_COLUMNS, "client"]


def line_hash(without: Sequence[str] = ()) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a line (128 bits together), columns ``without`` left out.

    Grouping by the pair instead of the 104 columns moves a few bytes per row through
    a shuffle instead of the whole row. The hash function skips nulls, so which columns are
    null is hashed as well: null equals null, but a value never moves to another column.
    """
    cols = [F.col(c) for c in line_columns() if c not in without]
    cols.append(F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in cols)))
    return F.xxhash64(*cols), F.xxhash64(F.lit("adstar-line"), *cols)
