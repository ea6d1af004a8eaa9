"""Declarative star-schema enrichment: left joins of a fact table to id-to-name lookups.

Each lookup is described as data (``Lookup``): which fact expression is the key, which
lookup expression it must equal, and which labels it contributes. ``star_join`` applies
any number of them in one pass over the fact table.

Semantics, shared by every enrichment job:

* every fact row is kept; a miss gives null labels;
* null never matches null;
* a lookup key listed k times yields k rows (lookups are never de-duplicated
  implicitly, so a duplicated key shows up as duplicated output rather than as an
  arbitrary choice of label);
* which snapshot a row is matched against is chosen by ``scope``: the rows of the
  fact row's own delivery (client and file_date), a single pre-selected snapshot, or
  the latest snapshot of the client that lists the key.

Physical plan: a lookup is broadcast only when its measured size (rows and label
bytes after pruning and filtering, computed in one small job over all lookups) is
under ``max_broadcast_bytes``. Larger lookups fall back to a shuffle join, where
adaptive execution splits skewed fact keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adstar.functions.keys import os_match_key, state_country_part, state_match_part, state_subdivision

Expr = Callable[[], Column]

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Scopes: which lookup snapshot a fact row is matched against.
SAME_DELIVERY = "delivery"  # the row's own client and file_date
SINGLE_SNAPSHOT = "single"  # both sides already narrowed to one client-day
LATEST_LISTING = "latest"  # the client's latest file_date that lists the key


def _c(name: str) -> Expr:
    return lambda: F.col(name)


@dataclass(frozen=True)
class Lookup:
    """How one lookup table labels the fact table."""

    table: str
    fact_key: tuple[Expr, ...]
    lookup_key: tuple[Expr, ...]
    labels: tuple[tuple[str, Expr], ...]


def simple_lookup(table: str, key: str, *labels: str, fact_key: str | None = None) -> Lookup:
    """A lookup whose key column equals a fact column, contributing plain label columns."""
    fk = fact_key or key
    return Lookup(
        table=table,
        fact_key=(_c(fk),),
        lookup_key=(_c(key),),
        labels=tuple((name, _c(name)) for name in labels),
    )


# The eleven lookups of the daily enrichment, in join order.
ADVERTISERS = simple_lookup("advertisers", "advertiser_id", "advertiser")
CAMPAIGNS = simple_lookup("campaigns", "campaign_id", "campaign")
ADS = simple_lookup("ads", "ad_id", "ad")
CREATIVES = simple_lookup("creatives", "rendering_id", "creative_id", "creative")
SITES = simple_lookup("sites", "site_id_dcm", "site_dcm")
PLACEMENTS = simple_lookup("placements", "placement_id", "placement")
STATES = Lookup(
    table="states",
    fact_key=(_c("state_region"),),
    lookup_key=(lambda: state_match_part("state_region"),),
    labels=(
        ("region", lambda: state_country_part("state_region")),
        ("state_region_full_name", _c("state_region_full_name")),
    ),
)
BROWSERS = simple_lookup("browsers", "browser_platform_id", "browser_platform")
OPERATING_SYSTEMS = Lookup(
    table="operating_systems",
    fact_key=(lambda: os_match_key("operating_system_id"),),
    lookup_key=(_c("operating_system_id"),),
    labels=(("operating_system", _c("operating_system")),),
)
MARKET_AREAS = simple_lookup("designated_market_areas", "designated_market_area_dma_id", "designated_market_area_dma")
CITIES = simple_lookup("cities", "city_id", "city")

# A corrected state join: country and the whole subdivision code must both match.
COUNTRY_AWARE_STATES = Lookup(
    table="states",
    fact_key=(_c("country_code"), _c("state_region")),
    lookup_key=(lambda: state_country_part("state_region"), lambda: state_subdivision("state_region")),
    labels=STATES.labels,
)

DAILY_LOOKUPS: tuple[Lookup, ...] = (
    ADVERTISERS,
    CAMPAIGNS,
    ADS,
    CREATIVES,
    SITES,
    PLACEMENTS,
    STATES,
    BROWSERS,
    OPERATING_SYSTEMS,
    MARKET_AREAS,
    CITIES,
)
COUNTRY_AWARE_LOOKUPS: tuple[Lookup, ...] = tuple(
    COUNTRY_AWARE_STATES if spec is STATES else spec for spec in DAILY_LOOKUPS
)


def _tag(spec: Lookup) -> str:
    return spec.table


def prepare_lookup(lookup: DataFrame, spec: Lookup, scope: str) -> DataFrame:
    """Narrow a lookup to its key, labels and (by scope) delivery columns.

    Rows with a null key are removed here: they can never match, and dropping them
    early keeps them out of the broadcast.
    """
    tag = _tag(spec)
    keys = [expr().alias(f"__k{i}_{tag}") for i, expr in enumerate(spec.lookup_key)]
    labels = [expr().alias(name) for name, expr in spec.labels]
    if scope == SINGLE_SNAPSHOT:
        prepared = lookup.select(*keys, *labels)
    else:
        prepared = lookup.select(
            F.col("client").alias(f"__client_{tag}"),
            F.col("file_date").alias(f"__date_{tag}"),
            *keys,
            *labels,
        )
    for i in range(len(spec.lookup_key)):
        prepared = prepared.filter(F.col(f"__k{i}_{tag}").isNotNull())
    if scope == LATEST_LISTING:
        keys_w = Window.partitionBy(f"__client_{tag}", *[f"__k{i}_{tag}" for i in range(len(spec.lookup_key))])
        prepared = prepared.withColumn("__latest", F.max(f"__date_{tag}").over(keys_w)).filter(
            F.col(f"__date_{tag}") == F.col("__latest")
        ).drop("__latest")
    return prepared


def measure(prepared: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Rows and estimated in-memory bytes of each prepared lookup, in a single job.

    The estimate counts 8 bytes per column plus row overhead and the UTF-8 length of
    every string, which bounds the size of the broadcast hash relation.
    """
    parts = []
    for name, df in prepared.items():
        fixed = 8 * len(df.columns) + 48
        strings = [
            F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
            for f in df.schema.fields
            if isinstance(f.dataType, StringType)
        ]
        width = F.lit(fixed)
        for s in strings:
            width = width + s
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).select(
                F.lit(name).alias("lookup"), "rows", "bytes"
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["lookup"]: (int(r["rows"]), int(r["bytes"])) for r in union.collect()}


def _composite(names: Iterable[str]) -> Column:
    """Several key columns as one value.

    Where client and file_date are folders, comparing them column by column invites dynamic
    partition pruning, which copies the joins so far into every further lookup's filter:
    planning time then doubles with each join. One value that also holds the id is left alone.
    """
    return F.struct(*(F.col(name).alias(f"k{i}") for i, name in enumerate(names)))


def star_join(
    fact: DataFrame,
    lookups: Mapping[str, DataFrame],
    specs: Sequence[Lookup] = DAILY_LOOKUPS,
    scope: str = SAME_DELIVERY,
    broadcast: str | bool | Mapping[str, str | bool] = "auto",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``fact`` to every lookup in ``specs`` and append their labels.

    ``lookups`` maps a table name to its stacked DataFrame (all deliveries, or the
    single snapshot when ``scope`` is ``SINGLE_SNAPSHOT``). ``broadcast`` is ``True``
    (always), ``False`` (never), ``"auto"`` (by measured size), or a mapping from
    lookup name to one of those (unlisted lookups are "auto").
    """
    prepared = {_tag(s): prepare_lookup(lookups[s.table], s, scope) for s in specs}
    choice = broadcast if isinstance(broadcast, Mapping) else {name: broadcast for name in prepared}
    choice = {name: choice.get(name, "auto") for name in prepared}
    auto = {name: df for name, df in prepared.items() if choice[name] == "auto"}
    sizes = measure(auto) if auto else {}
    use_broadcast = {
        name: (sizes[name][1] <= max_broadcast_bytes) if choice[name] == "auto" else bool(choice[name])
        for name in prepared
    }

    # All fact-side keys are added in one projection so the plan is analysed once, not
    # once per lookup.
    key_exprs = {
        f"__f{i}_{_tag(spec)}": expr() for spec in specs for i, expr in enumerate(spec.fact_key)
    }
    # Every join builds its whole output row anew, so the fact's own columns pass through all of
    # them as one value and are taken apart once, after the last.
    kept = [c for c in fact.columns if not c.startswith("__")]
    delivery = [c for c in kept if c in ("client", "file_date")]
    line = F.struct(*[c for c in kept if c not in delivery])
    out = fact.select(line.alias("__line"), *delivery, *[e.alias(n) for n, e in key_exprs.items()])
    for spec in specs:
        tag = _tag(spec)
        pairs = [(f"__f{i}_{tag}", f"__k{i}_{tag}") for i in range(len(spec.fact_key))]
        if scope == SINGLE_SNAPSHOT:
            cond = reduce(and_, [F.col(f) == F.col(k) for f, k in pairs])
        else:
            pairs.append(("client", f"__client_{tag}"))
            if scope == SAME_DELIVERY:
                pairs.append(("file_date", f"__date_{tag}"))
            cond = _composite(f for f, _ in pairs) == _composite(k for _, k in pairs)
        side = prepared[tag]
        side = F.broadcast(side) if use_broadcast[tag] else side
        out = out.join(side, cond, "left")
    own = [F.col(c) if c in delivery else F.col("__line").getField(c).alias(c) for c in kept]
    return out.select(*own, *[name for spec in specs for name, _ in spec.labels])
