"""Corpus stages keep a user's own columns, and hold on texts with very many matches."""

import re
import time

from adstar.llm import decontamination, personal_data, quality, tables
from adstar.llm.tables import join_sized, varying_bytes

OWN = ["kept", "boilerplate", "spans", "items", "n_words", "row_key", "base", "line"]


def table(spark, texts):
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in OWN)
    return spark.createDataFrame([(k, t, "s", *(f"{c}{k}" for c in OWN)) for k, t in enumerate(texts)], schema)


def test_columns_named_like_results_stay(spark):
    # Texts and addresses are made up for the test.
    texts = [" ".join(f"w{k}x{j}" for j in range(80)) + f"\nmail someone{k}@example.org" for k in range(4)]
    texts.append(" ".join(f"b{j}" for j in range(60)))
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(1, texts[4])], "item_id long, text string")
    for stage, left in (
        (quality.without_boilerplate, {0, 1, 2, 3, 4}),
        (lambda d: decontamination.clean_documents(d, benchmark), {0, 1, 2, 3}),
        (personal_data.masked, {0, 1, 2, 3}),
    ):
        docs = stage(docs)
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", *OWN]
        assert {r["doc_id"] for r in rows} == left
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in OWN)
    assert {r["text"].split("\n")[1] for r in rows} == {"mail <email>"}


def test_short_footer_on_every_page_goes(spark):
    pages = [" ".join(f"w{k}x{j}" for j in range(60)) + "\nAll rights reserved" + ("\nSee also" if k < 8 else "") for k in range(20)]
    kept = [r["text"].split("\n")[1:] for r in quality.without_boilerplate(table(spark, pages)).collect()]
    assert len(kept) == 20 and sorted(map(len, kept)) == [0] * 12 + [1] * 8  # 8 of 20 is no majority


def test_many_numbers_in_one_text(spark):
    n = 1000
    text = " ".join(f"é +44 20 7946 {k:04}" for k in range(n))  # numbers reserved for fiction
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(docs, {}).first()["base"]
    assert text[2:18] == "+44 20 7946 0000"
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == "phone"] == [(19 * k + 2, 19 * k + 18) for k in range(n)]
    assert personal_data.masked(docs, {}).first()["text"] == re.sub(r"\+44 20 7946 \d{4}", "<phone>", text)


def test_large_benchmark_is_prepared_quickly():
    items = [(str(k), " ".join(f"w{(k * 7 + j * j) % 5000}" for j in range(300)).encode()) for k in range(1000)]
    begin = time.monotonic()
    known = decontamination.WindowSet(items, 13)
    assert time.monotonic() - begin < 10
    total, spans, found = known.search(b"x " + items[5][1] + b" y")
    assert (total, spans) == (302, [(1, 301)]) and "5" in found


def test_bytes_of_lists_and_texts(spark):
    df = spark.createDataFrame([(1, [1, 2, 3], "é"), (2, None, None), (3, [], "ab")], "id long, a array<long>, t string")
    assert varying_bytes(df) == 3 * 8 + 2 + 2
    assert varying_bytes(df.select("id")) == varying_bytes(df.limit(0)) == 0


def test_joins_give_the_same_with_and_without_broadcast(spark, monkeypatch):
    left = spark.createDataFrame([(k % 5, k) for k in range(20)], "id long, n long")
    right = spark.createDataFrame([(k, [k]) for k in range(3)], "id long, a array<long>")
    sent = sorted(join_sized(left, right, "id", "inner").collect())
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    assert sorted(join_sized(left, right, "id", "inner").collect()) == sent and len(sent) == 12
