"""Token alignment against the tokenizer libraries and plain Python, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from shopledger.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _brute(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and the groups' digest of every text."""
    import sentencepiece
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    one.encode_special_tokens = True
    byte = alignment.byte_characters()
    spelled, links = [], []
    for text in texts:
        a = one.encode(f" {text or ''}", add_special_tokens=False).ids
        b = two.encode(text or "")
        sides = [
            [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in a],
            [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()) for i in b],
        ]
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
            spelled.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = []
        for side in sides:
            at, found = 0, {}
            for i, x in side:
                at += len(x)
                found[at] = i
            ends.append(found)
        common = sorted(ends[0].keys() & ends[1].keys())
        groups = []
        for start, stop in zip([0, *common], common):
            groups.append("|".join(",".join(str(i) for e, i in sorted(found.items()) if start < e <= stop) for found in ends))
        spelled.append((len(a), len(b), len(common), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append([(ends[0][e], ends[1][e]) for e in common])
    count = Counter(x for found in links for x in found)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n, n, sum(count[x] == best[x[1]] for x in found), sum(count[x] for x in found), digest) for (n_a, n_b, n, digest), found in zip(spelled, links)]


@pytest.mark.parametrize("share", [alignment.SHARE, 0.02])
def test_alignment_matches_plain_python(spark, monkeypatch, share):
    monkeypatch.setattr(alignment, "SHARE", share)
    monkeypatch.setattr(alignment, "CHUNK", 400)
    draw = random.Random(9)
    parts = ["the ", "token", "isation ", "naïve ", "日本語 ", "🙂", "<|endoftext|>", "</s>", "\n\n", "  ", "don't ", "12345 ", "\t", "ﬁ", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(120)]
    texts += [None, "", " ", "▁ is a space there", "same text", "same text", "word " * 3000, "\x00", "a" * 5000]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = alignment.align(docs, alignment.Tokenizers.from_files(*PATHS)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, found.collect())) == sorted((i // 2, *x) for i, x in enumerate(_brute(texts)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, alignment.Tokenizers.from_files(*PATHS)).count() == 0
    empty = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    rows = alignment.align(empty, alignment.Tokenizers.from_files(*PATHS)).collect()
    assert len(rows) == 2 and all((r.n_a, r.n_links, r.count_sum, r.n_best, r.groups_sha256) == (0, 0, 0, 0, "") for r in rows)
