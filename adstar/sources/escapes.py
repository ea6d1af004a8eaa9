"""Text columns in CSV files: line breaks and backslashes written as a backslash and a letter.

Files without line breaks inside values can be split between tasks, and no text looks like
the ``\\N`` that stands for null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adstar import schemas

# Backslashes are escaped first and restored last, so no text is taken for a code.
_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and f.name not in schemas.DELIVERY_COLUMNS:
            c = F.col(f.name)
            for old, new in pairs:
                c = F.replace(c, F.lit(old), F.lit(new))
            out[f.name] = c
    return df.withColumns(out) if out else df


def escape_text(df: DataFrame) -> DataFrame:
    """Escape every string column but the delivery columns."""
    return _replaced(df, list(_ESCAPES))


def restore_text(df: DataFrame, options: Mapping[str, str] | None) -> DataFrame:
    """Undo ``escape_text`` where the reader's options say that the files were written with it."""
    if (options or {}).get("escapedText") != "true":
        return df
    return _replaced(df, [(code, plain) for plain, code in reversed(_ESCAPES)])
