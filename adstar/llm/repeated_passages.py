"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Every window of ``WINDOW`` words is known by one of the phrases in it, the one with the least
hash, wherever it stands. Phrases that occur once cannot belong to a repeated window. The
stretches around the others are brought together by phrase; each shard of them confirms
which passages recur, compiles these into an Aho-Corasick automaton over word numbers, and
streams all stretches through it to find every occurrence. The stretches of a very common
phrase are spread over several shards; what recurs among them is counted beforehand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from adstar.llm.tables import join_sized, read, written
from adstar.llm.words import MIX, lists, numbers, raw, scramble, words

WINDOW = 20
PHRASE_STEPS = (1, 2, 4)
PHRASE = 8
"""Words of a phrase, hashed by doubling: pairs, fours, eights."""
ONCE = "-"
SHARD_WORDS = 300_000
"""Words in the stretches from which one automaton is compiled."""
MOST_PLACES = 1_000
"""A phrase in more places has its stretches spread over several shards."""
ALL = -1
"""Part number of a phrase whose stretches are all together."""
MOST_PHRASES = 1_000_000
"""Recurring phrases, of eight bytes each, that are sent to every executor at most."""


def stretches(text_words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first window, last window) of every stretch of windows with one phrase in common."""
    n = len(text_words) - window + 1
    if n < 1:
        none = np.empty(0, np.int64)
        return none, none, none
    phrases = numbers(text_words)
    for step in PHRASE_STEPS:
        phrases = scramble(phrases[:-step] * MIX + phrases[step:])
    chosen = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1).argmin(1) + np.arange(n)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return phrases[chosen[first]].astype(np.int64), first, np.append(first[1:], n) - 1


def windows_of(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each batch of stretches: how often they occur, and where first."""
    for batch in batches:
        found: dict[tuple, tuple] = {}
        for phrase, part, stretch, ids, starts in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
            stretch_words = stretch.split(b" ")
            doc, start = min(zip(ids, starts, strict=True))
            for k in range(len(stretch_words) - window + 1):
                key, place = (phrase, part, b" ".join(stretch_words[k : k + window])), (doc, start + k)
                n, first = found.get(key, (0, place))
                found[key] = n + len(ids), min(first, place)
        names = ["phrase", "part", "passage", "n", "id", "start"]
        columns = list(zip(*((*key, n, *first) for key, (n, first) in found.items()), strict=True)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), batch.column("ids").type.value_type, pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


def recurring_ranges(groups: list[tuple[dict[bytes, list[tuple]], dict[bytes, tuple] | None]], window: int) -> Iterator[tuple]:
    """(id, start, end) of words that repeat an earlier window.

    Each group holds stretches of one phrase: their texts with all places, as (id, start). If
    these are only a part of its stretches, the passages that recur among all of them come
    with their first places.
    """
    # Each word becomes one letter, from U+10000 on to leave out the surrogates. Words that
    # come once, in one place, are all the same letter: no recurring passage has one.
    often = Counter(w for group, _ in groups for text, at in group.items() for w in text.split(b" ") * min(len(at), 2))
    for _, known in groups:
        often.update(w for passage in known or () for w in passage.split(b" ") * 2)
    number = {w: chr(0x10000 + k) for k, w in enumerate(w for w, n in often.items() if n > 1)}
    spell = lambda text: "".join([number.get(w, ONCE) for w in text.split(b" ")])
    spelled = []
    first: dict[str, tuple] = {}
    automaton = ahocorasick.Automaton()
    for group, known in groups:
        letters = [(spell(text), sorted(at)) for text, at in group.items()]
        spelled += letters
        if known is not None:
            for text, place in known.items():
                passage = spell(text)
                first[passage] = place
                automaton.add_word(passage, passage)
            continue
        if len(letters) == 1:  # all its windows recur together
            automaton.add_word(letters[0][0], letters[0][0])
            continue
        times: Counter = Counter()
        for text, at in letters:
            for k in range(len(text) - window + 1):
                times[text[k : k + window]] += len(at)
        for passage, n in times.items():
            if n > 1 and ONCE not in passage:
                automaton.add_word(passage, passage)
    if not len(automaton):
        return
    automaton.make_automaton()
    found = []
    for text, at in spelled:
        hits = [(end - len(passage) + 1, passage) for end, passage in automaton.iter(text)]
        if hits:
            found.append((at, hits))
            doc, start = at[0]
            for k, passage in hits:
                if passage not in first or (doc, start + k) < first[passage]:
                    first[passage] = (doc, start + k)
    for at, hits in found:
        # Only the first place of a stretch can hold the first of a passage.
        doc, start = at[0]
        yield from joined(doc, start, [(k, passage) for k, passage in hits if first[passage] != (doc, start + k)])
        spans = list(joined(None, 0, hits)) if len(at) > 1 else []
        for doc, start in at[1:]:
            for _, begin, end in spans:
                yield doc, start + begin, start + end


def joined(doc: object, start: int, hits: list[tuple[int, str]]) -> Iterator[tuple]:
    """The passages found in one stretch, as ranges of words; passages that touch become one."""
    begin = end = -1
    for k, passage in hits:
        if k > end:
            if end >= 0:
                yield doc, start + begin, start + end
            begin = k
        end = k + len(passage)
    if end >= 0:
        yield doc, start + begin, start + end


def repeated_ranges(docs: DataFrame, id_column: str, window: int, most_places: int) -> DataFrame:
    """(id, text_key, starts, ends): the word ranges to remove from each document that has any."""
    id_type = docs.schema[id_column].dataType.simpleString()
    id_arrow = to_arrow_type(docs.schema[id_column].dataType)
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_key"), "text").filter("id IS NOT NULL AND text != ''")
    # Of equal texts only the one with the smallest id is searched; the others go as a whole.
    firsts = written(rows.groupBy("text_key").agg(F.min("id").alias("id"), F.max("id").alias("last")), "texts")
    unique = join_sized(rows, firsts.select("text_key", "id"), ["text_key", "id"], "inner")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(words(t), window)[0] for t in raw(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(found, pa.int64())], names=["id", "phrases"])

    phrases = written(unique.select("id", "text").mapInArrow(find, f"id {id_type}, phrases array<long>"), "phrases")
    phrases = phrases.select("id", F.explode("phrases").alias("phrase"))
    recurring = written(phrases.groupBy("phrase").count().filter("count > 1"), "recurring")
    wanted = join_sized(phrases, recurring.select("phrase"), "phrase", "inner", MOST_PHRASES).groupBy("id").agg(F.collect_set("phrase").alias("phrases"))
    wanted = join_sized(unique.select("id", "text"), written(wanted, "wanted"), "id", "inner")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A stretch that many documents of the batch share is sent once, with all its places.
            places: dict[tuple[int, bytes], list[tuple]] = {}
            for doc, text, known in zip(batch.column("id").to_pylist(), raw(batch.column("text")), batch.column("phrases"), strict=True):
                text_words = words(text)
                own, first, last = stretches(text_words, window)
                for k in np.flatnonzero(np.isin(own, known.values.to_numpy())):
                    stretch = b" ".join(text_words[first[k] : last[k] + window])
                    places.setdefault((int(own[k]), stretch), []).append((doc, int(first[k])))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p for p, _ in places], pa.int64()),
                    pa.array([s for _, s in places], pa.binary()),
                    pa.array([[d for d, _ in at] for at in places.values()], pa.list_(batch.column("id").type)),
                    pa.array([[s for _, s in at] for at in places.values()], pa.list_(pa.int32())),
                ],
                names=["phrase", "stretch", "ids", "starts"],
            )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(k).to_pylist() for k in range(6)), strict=True)

        def ranges(shard: list) -> Iterator[pa.RecordBatch]:
            if found := list(recurring_ranges(shard, window)):
                ids, starts, ends = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, id_arrow), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                    names=["id", "start", "end"],
                )

        shard, size = [], 0
        for (_, part), own in groupby(rows(), itemgetter(0, 1)):
            group: dict[bytes, list[tuple]] = {}
            known: dict[bytes, tuple] = {}
            for _, _, stretch, ids, starts, confirmed in own:
                if confirmed:
                    known[stretch] = ids[0], starts[0]
                else:
                    group.setdefault(stretch, []).extend(zip(ids, starts, strict=True))
            if known or part == ALL and (len(group) > 1 or len(next(iter(group.values()))) > 1):
                shard.append((group, None if part == ALL else known))
                size += sum(s.count(b" ") + 1 for s in group)
            if size > SHARD_WORDS:
                yield from ranges(shard)
                shard, size = [], 0
        yield from ranges(shard)

    gathered = wanted.mapInArrow(collect, f"phrase long, stretch binary, ids array<{id_type}>, starts array<int>")
    common = recurring.filter(F.col("count") > most_places).select("phrase", F.ceil(F.col("count") / most_places).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64(F.col("ids")[0], F.col("starts")[0]), "parts"), F.lit(ALL)).cast("long")
    gathered = written(join_sized(gathered, common, "phrase").select("phrase", part.alias("part"), "stretch", "ids", "starts"), "stretches")
    everywhere = Window.partitionBy("passage")  # at most one row for each part
    passages = (
        gathered.filter(F.col("part") != ALL)
        .mapInArrow(lambda b: windows_of(b, window), f"phrase long, part long, passage binary, n long, id {id_type}, start int")
        .groupBy("phrase", "part", "passage")
        .agg(F.sum("n").alias("n"), F.min(F.struct("id", "start")).alias("first"))
        .select("phrase", "part", "passage", F.sum("n").over(everywhere).alias("n"), F.min("first").over(everywhere).alias("first"))
        .filter("n > 1")
        .select("phrase", "part", "passage", F.array("first.id"), F.array("first.start"), F.lit(True))
    )
    found = (
        gathered.withColumn("confirmed", F.lit(False))
        .union(passages)
        .repartition("phrase", "part")
        .sortWithinPartitions("phrase", "part")
        .mapInArrow(locate, f"id {id_type}, start long, end long")
        .join(firsts.select("id", "text_key"), "id")
    )
    copies = join_sized(rows.select("id", "text_key"), firsts.filter("id != last").select("text_key", F.col("id").alias("first")), "text_key", "inner")
    copies = copies.filter("id != first").select("id", F.lit(0).cast("long").alias("start"), F.lit(2**31 - 1).cast("long").alias("end"), "text_key")
    together = found.union(copies).groupBy("id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return together.mapInArrow(merge_ranges, f"id {id_type}, text_key long, starts array<long>, ends array<long>")


def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the ranges of each document and join those that touch."""
    for batch in batches:
        starts, ends = [], []
        for start, end in zip(*(batch.column(k) for k in ("starts", "ends")), strict=True):
            start, end = start.values.to_numpy(), end.values.to_numpy()
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            apart = start[1:] > end[:-1]
            starts.append(start[np.append(True, apart)])
            ends.append(end[np.append(apart, True)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), lists(starts, pa.int64()), lists(ends, pa.int64())],
            names=["id", "text_key", "starts", "ends"],
        )


def without_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", most_places: int = MOST_PLACES) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    A word goes if a window of ``window`` words over it also starts earlier: in a document
    with a smaller id, or further ahead in the same one. All windows are judged on the texts
    as they were given. Words are separated by ASCII white space and compared exactly. A
    null or empty text has no words. Ids should be unique; a row without id is returned
    whole, and rows that repeat both id and text count as one. Other columns are dropped.
    ``most_places`` decides how the work is spread, not what is found.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"window must be at least {2 * PHRASE} words")
    id_type = docs.schema[id_column].dataType.simpleString()
    ranges = written(repeated_ranges(docs, id_column, window, most_places), "ranges")
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_key"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("starts", "ends")]
            for text, starts, ends in zip(raw(batch.column("text")), *columns, strict=True):
                text_words = words(text)
                stay = np.ones(len(text_words), bool)
                for start, end in zip(starts, ends, strict=True) if starts and len(text_words) >= window else ():
                    stay[start:end] = False
                totals.append(len(stay))
                removed.append(len(stay) - int(stay.sum()))
                kept.append(b" ".join(text_words if not removed[-1] else [text_words[k] for k in np.flatnonzero(stay)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=[id_column, "n_words", "n_removed", "kept"],
            )

    return join_sized(rows, ranges, ["id", "text_key"]).select("id", "text", "starts", "ends").mapInArrow(
        remove, f"`{id_column}` {id_type}, n_words long, n_removed long, kept string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    rest = without_repeats(read(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
