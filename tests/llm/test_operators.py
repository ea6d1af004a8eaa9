"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstar.llm import (
    decontamination,
    extraction,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    recurrent,
    repeated_passages,
    sharding,
    token_counts,
)
from adstar.llm.tokens import tokenizer

SCHEMA = "doc_id long, text string, source string, n_chars long, shard string, spans string"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" + rng.choice(["", "", "", ".\n", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repetition, white space, nulls, a long word and a long text."""
    rng = random.Random(3)
    base = [prose(rng, rng.randrange(60, 200)) for _ in range(40)]
    passage = prose(rng, 45)
    texts = base + [base[0]] * 5 + [base[1] + " x", base[2].upper()]
    for text in base[3:9]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{t} {passage} {k}" for k, t in enumerate(base[10:15])]
    texts += [None, "", " \t\n ", "one", "two words", "again " * 90, "é ß 漢字 " * 12, "a" * 30_000, prose(rng, 9_000)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(k, texts[i], f"s{k % 3}" if k % 7 else None, None, "mine", None) for k, i in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_section_tokens_add_up(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    for rule in token_counts.RULES:
        found = token_counts.count_section_tokens(docs, folder, rule=rule).toPandas()
        sums = found.groupby("doc_id").agg({"n_tokens": "sum", "doc_tokens": "first", "n_bytes": "sum"})
        for k, text, *_ in rows:
            expected = len(tokenizer(folder).exact.encode(text or "", add_special_tokens=False).ids)
            assert tuple(sums.loc[k]) == (expected, expected, len((text or "").encode()))
    assert token_counts.count_section_tokens(empty, folder).count() == 0


def test_tokens_across_borders():
    lengths, starts = np.array([3, 4, 2]), np.array([0, 4])  # the second token has one byte before the border
    assert token_counts.attribute(lengths, starts, "first").tolist() == [2, 1]
    assert token_counts.attribute(lengths, starts, "last").tolist() == [1, 2]
    assert token_counts.attribute(lengths, starts, "most").tolist() == [1, 2]


def test_benchmark_windows(spark, docs, rows, empty):
    source = next(t for _, t, *_ in rows if t and 100 < len(words(t)) < 200)
    items = [(1, " ".join(words(source)[20:50])), (2, "two, WORDS!"), (3, None), (4, "..."), (1, " ".join(words(source)[20:50]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = split(text)
        for k in range(max(len(own) - 12, 1) if own else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(str(item))
    for block in (decontamination.BLOCK_BYTES, 100):  # in one pass, and in several
        found = decontamination.find_benchmark(docs, benchmark, block_bytes=block).toPandas().set_index("doc_id")
        for k, text, *_ in rows:
            own, hit, named = split(text), set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(own) - size + 1):
                    if tuple(own[at : at + size]) in windows:
                        hit |= set(range(at, at + size))
                        named |= windows[tuple(own[at : at + size])]
            assert found.n_words[k] == len(own)
            assert sum(b - a for a, b in found.spans[k]) == len(hit)
            assert list(found["items"][k]) == sorted(named)
    assert decontamination.find_benchmark(empty, benchmark).count() == 0


def test_quality_counts_and_boilerplate(spark, docs, rows, empty):
    found = quality.judge_documents(docs).toPandas().set_index("doc_id")
    for k, text, *_ in rows:
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(runs) < 500 else None
        assert (found.n_words[k], found.word_chars[k], found.n_dup_lines[k]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)),
        )
        if covered is not None:
            assert found.n_repeat_words[k] == len(covered)
    assert quality.judge_documents(empty).count() == 0
    # Made-up pages: a notice on every one, a page of nothing else, and many copies of one text.
    rng = random.Random(5)
    notice = "all rights reserved by the owner\nread our terms before you go on"
    pages = [(k, f"{prose(rng, 80)}\n{notice}", "h", 0) for k in range(20)] + [(90, "\n".join([notice] * 1 + ["x y " * 20]), "h", 0)]
    pages += [(100 + k, prose(random.Random(9), 80), "h", 0) for k in range(20)]
    limits = quality.Limits(line_documents=10, left_share=0.5, least_words=10, repeated_percent=100)
    kept = quality.without_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string, n_chars long"), limits=limits).toPandas()
    assert {*range(20), *range(100, 120)} <= set(kept.doc_id)
    assert not kept.text.str.contains("reserved").any()
    assert (kept.n_chars == kept.text.str.len()).all()


def test_boilerplate_counts_every_distinct_document(spark):
    # Made-up pages that share all words but one: each is a document of its own, copies are not.
    notice = "all rights reserved by the owner"
    page = lambda host, k: f"{notice}\n{' '.join(f'{host}{i}' for i in range(30))} own{chr(97 + k)}"
    pages = [(k, page("a", k), "a") for k in range(12)] + [(100 + k, page("b", k % 4), "b") for k in range(30)]
    limits = quality.Limits(line_documents=10, least_words=10)
    found = quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string"), limits=limits)
    removed = {r.doc_id: r.n_removed for r in found.collect()}
    assert removed == {k: 6 if source == "a" else 0 for k, _, source in pages}


def test_small_hosts_lose_their_common_footer(spark):
    # Made-up pages: a footer on all pages of a small host, and on a few of another one.
    footer = "read our terms before you go on"
    page = lambda k, footed: " ".join(f"{chr(97 + k)}{i}" for i in range(30)) + (f"\n{footer}" if footed else "")
    pages = [(k, page(k, True), "small") for k in range(8)] + [(100 + k, page(k, k < 7), "other") for k in range(20)]
    found = quality.judge_documents(
        spark.createDataFrame(pages, "doc_id long, text string, source string"), limits=quality.Limits(least_words=10)
    )
    assert {r.doc_id: r.n_removed for r in found.collect()} == {k: 7 if source == "small" else 0 for k, _, source in pages}


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    for size in (2, 5):
        found = near_duplicates.group_documents(docs, size=size).toPandas().set_index("doc_id")
        lower = {k: words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t, *_ in rows}
        sets = {k: {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set() for k, w in lower.items()}
        label = {k: k for k in sets}
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    old, new = max(label[a], label[b]), min(label[a], label[b])
                    label = {k: new if v == old else v for k, v in label.items()}
        assert found.component_id.to_dict() == label
        assert found.n_shingles.to_dict() == {k: len(s) for k, s in sets.items()}
    assert near_duplicates.group_documents(empty).count() == 0


@pytest.mark.parametrize("most_places", [repeated_passages.MOST_PLACES, 2])  # phrases together, and spread over shards
def test_repeated_passages_match_all_windows(docs, rows, empty, most_places):
    found = repeated_passages.without_repeats(docs, most_places=most_places).toPandas().set_index("doc_id")
    seen = set()
    for k, text, *_ in sorted(rows):
        own, gone = words(text), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        assert (found.n_words[k], found.n_removed[k]) == (len(own), len(gone))
        assert found.kept[k] == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_packing_gives_back_every_token(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    found = packing.pack_documents(docs, folder).toPandas().sort_values(["doc_id", "start"])
    for k, text, *_ in rows:
        own = found[found.doc_id == k]
        ids = np.frombuffer(b"".join(map(bytes, own.tokens)), "<u4").tolist()
        assert ids == [*tokenizer(folder).exact.encode(text or "", add_special_tokens=False).ids, packing.END]
    padding = 0
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        length = int(pieces.length.sum())
        assert length <= packing.CAPACITY
        padding += 0 if length & (length - 1) == 0 else packing.CAPACITY - length
    assert padding <= 0.01 * found.length.sum()
    assert packing.pack_documents(empty, folder).count() == 0


@pytest.mark.parametrize("lengths", [(600, 601), (1, 1024), (1, 400), (300, 1030), (1025, 5000)])
def test_packing_keeps_documents_whole(lengths):
    rng = random.Random(5)
    packer = packing.Packer(0, together=64)
    sizes = [rng.randint(*lengths) for _ in range(3000)]
    rows = []
    for k, size in enumerate(sizes):
        rows += packer.add(packing.Piece(k, 0, np.full(size, k, "<u4").tobytes(), size))
    rows += packer.rest()
    ends, filled, pieces = dict.fromkeys(range(len(sizes)), 0), {}, {}
    for doc, start, length, tokens, _, sequence, offset in sorted(rows, key=lambda r: (r[5], r[6])):
        assert offset == filled.get(sequence, 0) and set(np.frombuffer(tokens, "<u4")) == {doc}
        filled[sequence] = offset + length
    for doc, start, length, *_ in sorted(rows, key=lambda r: r[:2]):
        assert start == ends[doc] and length > 0
        ends[doc] += length
        pieces[doc] = pieces.get(doc, 0) + 1
    assert list(ends.values()) == sizes
    short = [n for n in filled.values() if n < packing.CAPACITY - packing.SLACK]
    assert len(short) <= 10 and all(n & (n - 1) == 0 for n in short)
    if lengths[0] < 400:  # some documents are short enough for the gaps of others
        whole = [pieces[k] == 1 for k, size in enumerate(sizes) if size <= packing.CAPACITY]
        assert sum(whole) >= 0.85 * len(whole)


def test_shards_hold_every_row_once(docs, rows, empty):
    found = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=20_000).toPandas()
    assert sorted(found.doc_id) == [k for k, *_ in rows]
    assert dict(zip(found.doc_id, found.text, strict=True)) == {k: t for k, t, *_ in rows}
    sizes = found.groupby("shard").size()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard").slot)
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_personal_data(spark, empty):
    # Addresses, numbers and keys are made up for this test.
    texts = [
        "é mail a.b@mail.example.com_c@d.example or x@y, from 10.0.0.255 and 1.2.3.456",
        "card 4111 1111 1111 1111, no card 4111 1111 1111 1112; call +1 (555) 010-9999 now",
        'token = "0123456789abcdef0123456789abcdef01234567" in Version 2.0 of 1999',
        "9" * 20_000, "a." * 20_000 + "@", None, "",
    ]
    docs = spark.createDataFrame([(k % 6, t, None, 1, "x", "y") for k, t in enumerate(texts * 3)], SCHEMA)
    rng = random.Random(2)
    known = [f'token = "{rng.randrange(16**40):040x}" and {rng.randrange(10**7, 10**8)} pages' for _ in range(50)]
    weights = personal_data.train(spark.createDataFrame([(t,) for t in known], "text string"))
    found = personal_data.find_personal_data(docs, weights).select(
        "text", personal_data.listed("base").alias("base"), personal_data.listed("spans").alias("all")
    ).distinct().toPandas()
    found = {r.text: r for r in found.itertuples()}
    assert found[texts[0]].base == "email:7:27,email:27:39,ip:53:63"
    assert found[texts[1]].base.split(",")[0] == "card:5:24" and "phone" in found[texts[1]].base
    assert found[texts[2]].base == "" and found[texts[2]].all == "secret:9:49"
    assert found[texts[1]].all.count("card") == 1  # the other number has a wrong check digit
    assert found[None].all == found[""].all == ""
    clean = {r.text for r in personal_data.masked(docs, weights).collect()}
    assert 'token = "<secret>" in Version 2.0 of 1999' in clean and {None, "", texts[3]} <= clean
    assert personal_data.find_personal_data(empty).count() == 0


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) '<p>no</p>'</script></head><body><header><h1>Site</h1></header>"
        "<nav class='menu'><a href=x>Home</a></nav><{0}><h1>A title</h1><p>First <b>b</b>old words &amp; more\n of   them.</p>"
        "<div class='ad box'>Buy this</div><p>Second<br>line.</{1}><section id=comments><p>I liked it a lot, really.</p></section>"
        "<footer>Notice of rights</footer></body></html>"
    )
    html = [page.format("article", "article"), page.format('div class="post"', "div"), None, "", "<p>", "plain text", "<a b='" * 500]
    pages = spark.createDataFrame([(k, h, "old") for k, h in enumerate(html)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    assert found[0] == found[1] == "A title First bold words & more of them. Second line."
    assert found[2] == found[3] == found[4] == "" and found[5] == "plain text"
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


def test_language_model(spark, empty):
    # Two made-up languages: a model that keeps state tells them apart, word counts cannot.
    rng = random.Random(1)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.randrange(30)}" for _ in range(60)) for k in range(2_000)] + [None, "unseen words here", ""]
    docs = spark.createDataFrame([(k, t, None, 1, "x", "y") for k, t in enumerate(texts)], SCHEMA).coalesce(2)
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 1).toPandas().set_index("doc_id")
    held_out = found[(found.index % 5 == 1) & (found.index < 2_000)]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
    assert found.n_tokens[2_000] == found.n_tokens[2_002] == 1 and found.n_known[2_001] == 1
    assert np.isfinite(found.score).all() and (found.score < 0).all()
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_language_model_learns_from_every_training_document(docs, rows, monkeypatch):
    learned, train = [], language_model.train_round

    def noted(own, *others):
        learned.extend(r.id for r in own.select("id").collect())
        return train(own, *others)

    monkeypatch.setattr(language_model, "train_round", noted)
    language_model.score_documents(docs, F.col("doc_id") % 5 != 1)
    assert sorted(learned) == [k for k, *_ in rows if k % 5 != 1]


def test_base_scores_equal_their_formula(docs, rows):
    found = language_model.score_documents(docs, F.col("doc_id") % 5 != 1).toPandas().set_index("doc_id")
    tokens = {k: [*re.findall(r"[^ \t-\r]+", (text or "").lower()), None] for k, text, *_ in rows}
    counts = Counter(t for k, own in tokens.items() if k % 5 != 1 for t in own)
    total = counts.total()
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert found.base_score[k] == pytest.approx(base, rel=1e-9)
        assert (found.n_tokens[k], found.n_known[k]) == (len(own), sum(counts[t] > 0 for t in own))
    assert (found.train_tokens == total).all()


def test_windows_hold_every_word_once_whatever_the_lengths():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 99, n) for n in (1, 5000, 3, 40, 1, 17, 200)]
    read = {d: [] for d in range(len(documents))}
    for before, after, owner, fresh in recurrent.windows(documents, 3, 16):
        for stream in range(before.shape[1]):
            for k in np.flatnonzero(owner[:, stream] >= 0):
                words = read[owner[k, stream]]
                assert fresh[k, stream] == (not words)
                assert before[k, stream] == (words[-1] if words else recurrent.START)
                words.append(after[k, stream])
    assert all(read[d] == own.tolist() for d, own in enumerate(documents))


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(0)
    documents = [rng.integers(0, 200, 40).astype(np.int32) for _ in range(20)]
    start = recurrent.initial(np.ones(recurrent.VOCABULARY + 1))
    trainer = recurrent.Trainer(start)
    for _ in range(15):
        trainer.learn(documents, width=10)
    assert recurrent.log_likelihoods(trainer.w, documents).sum() > 0.8 * recurrent.log_likelihoods(start, documents).sum()


def test_digest_of_no_items_is_that_of_an_empty_text(spark, data_dir):
    found = decontamination.benchmark_hits(spark, os.path.join(data_dir, "sf0.001"))
    assert found.filter("n_items = 0").first().items_sha256 == hashlib.sha256(b"").hexdigest()
