"""Token alignment against a plain version that looks at every text on its own."""

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adstar.llm.alignment import Aligner, align_tokens, common_ends
from adstar.llm.tables import read

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_groups(texts):
    """Groups of every text as (ids of a, ids of b)."""
    exact = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    exact.encode_special_tokens = True
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as lines:
        spelled = {int(k): base64.b64decode(t) for t, k in map(bytes.split, lines)}
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    out = []
    for text in texts:
        raw = b" " + (text or "").encode()
        a = exact.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        bytes_a = [spelled[k] for k in a]
        pieces = [model.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            out.append([])
            continue
        groups, left, right, i, j = [], [], [], 0, 0
        end_a = end_b = 0
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                left.append(a[i])
                end_a += len(bytes_a[i])
                i += 1
            else:
                right.append(b[j])
                end_b += len(bytes_b[j])
                j += 1
            if end_a == end_b:
                groups.append((left, right))
                left, right = [], []
        out.append(groups)
    return out


def plain_rows(ids, texts):
    every = plain_groups(texts)
    documents = Counter(pair for groups in every for pair in {(x, y) for a, b in groups for x in a for y in b})
    highest = {}
    for (x, _), n in documents.items():
        highest[x] = max(highest.get(x, 0), n)
    rows = []
    for i, groups in zip(ids, every):
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append(
            (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
             sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links),
             hashlib.sha256(text.encode()).hexdigest() if groups else "")
        )
    return rows


TEXTS = [
    "The quick brown fox, 12345 times!", None, "", " ", "a", "  two  spaces\n\n\nand lines\t", "naïve café 東京タワー 🎉🎉 ≠",
    "<|endoftext|> and <s> are plain text </s><unk>", "a ▁ stands for a space here", "=" * 3001, "ab" * 700 + " end", " x​", "same", "same",
    "\x00 zero", "word " * 2000,
]


def test_equals_plain_alignment(spark):
    rows = [(k, t, "n", "p") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string, pairs string").repartition(3)
    assert sorted(map(tuple, align_tokens(docs, FOLDER).collect())) == plain_rows(range(len(TEXTS)), TEXTS)


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_pieces_join_to_the_same_groups(piece):
    whole = Aligner(FOLDER, "byte_bpe_50k", "piece_bpe_32k").align(TEXTS)
    cut = Aligner(FOLDER, "byte_bpe_50k", "piece_bpe_32k", piece).align(TEXTS)
    for one, other in zip(whole, cut, strict=True):
        assert one[:5] == other[:5] and all((x == y).all() for x, y in zip(one[5:], other[5:]))


def test_common_ends_of_random_lists():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2))
        found = list(common_ends(a, b, int(rng.integers(1, 20))))
        assert np.concatenate([c for *_, c in found]).tolist() == np.intersect1d(a, b).tolist()
        assert np.concatenate([a[s] for s, _, _ in found]).tolist() == a.tolist()
        assert np.concatenate([b[s] for _, s, _ in found]).tolist() == b.tolist()


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []


def test_documents_table(spark, odd):
    docs = read(spark, odd, "documents").limit(150)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), FOLDER).collect()
    assert sorted(map(tuple, found)) == sorted(plain_rows(*zip(*rows)))
