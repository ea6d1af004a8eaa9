"""Find personal data by weak supervision, with DataFrame functions only.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Beyond
them, every stretch that looks like data is a candidate on which simple labelers vote: by
pattern, by word lists and by context. Expectation-maximisation estimates from the votes
alone how reliable each labeler is; the resulting soft labels train a span classifier on the
form of the candidates, which decides what is added.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import numbered, read, with_text

KINDS = ("email", "ip", "card", "phone", "secret")
"""In the order in which spans with one start are listed. The patterns find the first four."""

# Possessive quantifiers and the condition on the first character keep long runs linear.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?+[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A long word with a digit, an address, or a number with the separators people use.
_CANDIDATE = (
    r"(?<![A-Za-z0-9_])(?:[A-Za-z0-9._%+-]*+@[A-Za-z0-9.-]++"
    r"|(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{12,}+|\+?+\(?+[0-9](?:[ ().-]{0,2}+[0-9]){6,}+)"
)
_SPAN = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256
"""Matches placed together: adding to one long list would copy it for every match."""


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their places in code points."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def place(all_pieces: Column) -> Column:
        def block(done: Column, k: Column) -> Column:
            begin = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(_SPAN).alias("found"))
            return F.concat(done, F.array(F.aggregate(F.slice(all_pieces, k, F.lit(BLOCK)), begin, step)))

        nothing = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found")))
        return F.aggregate(F.sequence(F.lit(1), F.size(all_pieces), F.lit(BLOCK)), nothing, block)

    # Inside the lambda the pieces are found once, not once for each block.
    blocks = F.transform(F.array(pieces), place)[0]
    return F.filter(F.flatten(F.transform(blocks, lambda b: b["found"])), lambda s: s["value"].isNotNull())


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right; null without digits."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(number, F.length(number) - k, F.lit(1)).try_cast("int")
        return total + F.when(k % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each pattern; a match that fails its check is dropped and not tried again."""
    length = lambda s: F.length(digits(s["value"]))
    card = lambda s: F.when(length(s).between(12, 19), luhn(digits(s["value"]))).otherwise(False)
    checks: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
        "email": ("@", _EMAIL, lambda s: F.lit(True)),
        "ip": ("[0-9][.][0-9]", _IP, lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": ("[0-9][ -]?[0-9]", _CARD, card),
        "phone": (r"\+[0-9]", _PHONE, lambda s: length(s).between(9, 15)),
    }
    return {
        kind: F.when(text.rlike(hint), F.filter(matches(text, pattern), check)).otherwise(F.array().cast(_SPAN))
        for kind, (hint, pattern, check) in checks.items()
    }


def labelers(value: Column, before: Column) -> dict[str, Column]:
    """Votes on a candidate: 1 personal, -1 not, 0 no opinion. ``before``: the text just before it."""
    n = F.length(digits(value))
    ip = value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return {
        # patterns
        "address": vote(value.rlike(r"^[^@]+@[^@]+\.[A-Za-z]{2,}$") | ip, F.lit(False)),
        "number": vote(
            value.rlike(r"^[+(]") & n.between(9, 15) | n.between(12, 19) & luhn(digits(value)),
            value.rlike("^[0-9.() -]+$") & ((n < 9) | n.between(12, 19) & ~luhn(digits(value))) & ~ip,
        ),
        "random": vote(value.rlike("^(?:[0-9a-f]{32,}|[A-Z0-9]{16,})$") & value.rlike("[A-Za-z]"), value.rlike("^[A-Za-z_]+[0-9]{1,2}$")),
        # word lists: endings of mail domains, beginnings of issued keys, cards and dialled countries
        "known": vote(
            value.rlike(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$") | value.rlike("^(?:AKIA|ASIA|ghp_|sk_|xox)")
            | value.rlike("^(?:4|5[1-5]|3[47]|6011)[0-9 -]{12,}$") | value.rlike(r"^\+(?:1|3[0-9]|4[0-9])[ (]"),
            F.lit(False),
        ),
        # context
        "named": vote(
            F.lower(before).rlike(r"\b(?:e-?mail|mail|phone|tel|call|mobile|fax|card|token|key|secret|password|ip)\b[^a-z]{0,4}$"),
            F.lower(before).rlike(r"\b(?:version|release|section|page|chapter|isbn|issn|figure|table|no)\b[^a-z]{0,4}$"),
        ),
    }


def form(value: Column) -> dict[str, Column]:
    """What the span classifier sees of a candidate."""
    share = F.length(digits(value)) / F.length(value)
    return {
        "characters": F.when(value.contains("@"), "address").when(value.rlike("[a-z]") & value.rlike("[A-Z]"), "mixed")
        .when(value.rlike("[a-z]"), "lower").when(value.rlike("[A-Z]"), "upper").otherwise("digits"),
        "length": F.least(F.floor(F.length(value) / 4), F.lit(10)).cast("string"),
        "digits": F.floor(share * 4).cast("string"),
        "opening": F.when(value.rlike(r"^\+"), "plus").when(value.rlike(r"^\("), "bracket").when(value.rlike("^[0-9]"), "digit").otherwise("letter"),
    }


def candidates(text: Column) -> Column:
    return F.when(text.rlike("@|[0-9]"), matches(text, _CANDIDATE)).otherwise(F.array().cast(_SPAN))


def reliabilities(rows: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Expectation-maximisation over (votes, count): the share of personal data among the
    candidates, and for each labeler how often its votes are right. An abstention says
    nothing, and no labeler is taken to be worse than 60 % right: that fixes which of the
    two classes is which."""
    width = len(rows[0][0]) if rows else 0
    share, right = 0.5, [0.8] * width
    for _ in range(rounds):
        total = positive = 0.0
        votes_cast, votes_right = [1.0] * width, [0.8] * width
        for votes, count in rows:
            p = posterior(votes, share, right)
            total, positive = total + count, positive + count * p
            for k, vote in enumerate(votes):
                if vote:
                    votes_cast[k] += count
                    votes_right[k] += count * (p if vote > 0 else 1 - p)
        share = min(max(positive / total, 0.05), 0.95) if total else share
        right = [min(max(r / c, 0.6), 0.99) for r, c in zip(votes_right, votes_cast, strict=True)]
    return share, right


def posterior(votes: tuple[int, ...], share: float, right: list[float]) -> float:
    """Chance that a candidate with these votes is personal data."""
    odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right, strict=True))
    return 1 / (1 + math.exp(-odds))


def train(docs: DataFrame) -> dict[tuple[str, str], float]:
    """Log odds of personal data for every property of a candidate's form, and ("", "") for all.

    Every candidate of every document counts. What reaches the driver is one row for each
    combination of votes and form, of which there are a few thousand at most.
    """
    found = docs.select("text", F.explode(candidates(F.col("text"))).alias("c"))
    before = F.substring(F.col("text"), F.greatest(F.col("c.start") - 23, F.lit(1)), F.least(F.col("c.start"), F.lit(24)))
    found = found.select(F.col("c.value").alias("value"), before.alias("before"))
    votes, forms = labelers(F.col("value"), F.col("before")), form(F.col("value"))
    table = (
        found.select(F.array(*votes.values()).alias("votes"), F.array(*forms.values()).alias("form"))
        .groupBy("votes", "form").count().collect()
    )
    by_votes: dict[tuple, int] = defaultdict(int)
    for row in table:
        by_votes[tuple(row["votes"])] += row["count"]
    share, right = reliabilities(sorted(by_votes.items()))
    sums: dict[tuple[str, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
    for row in table:
        p = posterior(tuple(row["votes"]), share, right)
        for key in [("", ""), *zip(forms, row["form"], strict=True)]:
            sums[key][0] += row["count"] * p
            sums[key][1] += row["count"] * (1 - p)
    yes, no = sums[("", "")]
    base = math.log(yes / no)
    return {key: math.log(y / n) - (base if key[0] else 0) for key, (y, n) in sums.items()}


def is_personal(value: Column, weights: dict[tuple[str, str], float]) -> Column:
    """The classifier: the weights of a candidate's properties add up to more than 0."""
    score = F.lit(weights.get(("", ""), 0.0))
    for name, column in form(value).items():
        own = [F.lit(x) for (key, level), w in sorted(weights.items()) if key == name for x in (level, w)]
        if own:
            score = score + F.coalesce(F.try_element_at(F.create_map(*own), column), F.lit(0.0))
    return score > 0


def find_personal_data(docs: DataFrame, weights: dict[tuple[str, str], float] | None = None) -> DataFrame:
    """``docs`` with ``base`` (spans of the patterns) and ``spans`` (those and what the method adds).

    A span is (start, rank, kind, end) in code points, end exclusive, sorted by start and
    then by kind. An added span overlaps no base span. Null and empty texts have none. Rows
    are judged one by one, so repeated rows get equal results; columns of ``docs`` with the
    names of the results are replaced. ``weights`` default to training on ``docs``.
    """
    weights = train(docs) if weights is None else weights
    text = F.col("text")
    span = lambda kind: lambda s: F.struct(
        s["start"].alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), kind(s["value"])).cast("int").alias("rank"),
        kind(s["value"]).alias("kind"),
        s["end"].alias("end"),
    )
    found = docs.drop("base", "spans").withColumns({f"_{kind}": F.coalesce(c, F.array().cast(_SPAN)) for kind, c in base_spans(text).items()})
    own = [F.transform(f"_{kind}", span(lambda v, kind=kind: F.lit(kind))) for kind in KINDS[:4]]
    found = found.withColumn("base", F.array_sort(F.concat(*own))).withColumn("_more", F.coalesce(candidates(text), F.array().cast(_SPAN)))
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    # A bare number as long as a card's is none without the right check digit.
    number = lambda n: (F.length(n) < 12) | (F.length(n) < 20) & F.coalesce(luhn(n), F.lit(False))
    plausible = lambda v: v.rlike("[A-Za-z_@]") | v.rlike("^[+(]") & (F.length(digits(v)) < 16) | number(digits(v))
    kind = lambda v: (
        F.when(v.contains("@"), "email").when(v.rlike("[A-Za-z_]"), "secret").when(v.rlike(r"^[+(]|[().]"), "phone").otherwise("card")
    )
    added = F.transform(F.filter("_more", lambda s: plausible(s["value"]) & is_personal(s["value"], weights) & free(s)), span(kind))
    return found.withColumn("spans", F.array_sort(F.concat("base", added))).drop("_more", *(f"_{k}" for k in KINDS[:4]))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the patterns' matches."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def masked(docs: DataFrame, weights: dict[tuple[str, str], float] | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    A column ``n_chars`` follows the text; all others stay as they are, whatever their names.
    Null and empty texts stay, and repeated rows get equal results.
    """

    def block(done: Column, k: Column) -> Column:
        """Mask a block of spans in the part of the text that reaches to their last end."""
        own, begin = F.slice("spans", k, F.lit(BLOCK)), F.element_at(done, -1)["at"]

        def mask(part: Column) -> Column:
            def step(state: Column, s: Column) -> Column:
                gap = F.substr(part, state["at"] - begin + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
                mark = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
                return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

            return F.aggregate(own, F.struct(begin.alias("at"), F.lit("").alias("out")), step)

        last = F.array_max(F.transform(own, lambda s: s["end"]))
        return F.concat(done, F.transform(F.array(F.substr("text", begin + 1, F.greatest(last - begin, F.lit(0)))), mask))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substr("text", F.element_at(done, -1)["at"] + 1, F.length("text")))

    nothing = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("out")))
    clean = F.aggregate(F.sequence(F.lit(1), F.size("spans"), F.lit(BLOCK)), nothing, block, join)
    rows = numbered(docs)
    found = find_personal_data(rows, weights).withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
    return with_text(found.select(*rows.columns).toDF(*docs.columns), F.col("text"))
