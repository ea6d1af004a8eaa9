"""Join keys of the enrichment, as the feed defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating-system ids up to this value are exponents: the lookup lists 2^id.
OS_EXPONENT_MAX = 22


def os_match_key(os_id: str | Column) -> Column:
    """Lookup key of a fact operating-system id.

    Ids above 22 are kept, ids 0 to 22 map to 2^id, and negative ids (and null) give
    null, so they match nothing.
    """
    c = F.col(os_id) if isinstance(os_id, str) else os_id
    return (
        F.when(c > OS_EXPONENT_MAX, c)
        .when(c >= 0, F.pow(F.lit(2), c).cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )


def state_match_part(code: str | Column) -> Column:
    """Characters 4-5 of a ``CC-SS`` state code: the part the daily join matches on."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 4, 2)


def state_country_part(code: str | Column) -> Column:
    """Characters 1-2 of a state code, reported as ``region``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 1, 2)


def state_subdivision(code: str | Column) -> Column:
    """The code's text after its first hyphen (the whole subdivision), null without one."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(F.instr(c, "-") > 0, F.regexp_extract(c, r"(?s)^[^-]*-(.*)$", 1))
