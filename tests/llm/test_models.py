"""Classifiers and the language model on small texts made up for these tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopledger.llm import katz, languages, toxicity
from shopledger.sources.workspace import shared_root

NEUTRAL = "the river runs past green hills while people walk home after long days of work in town".split()


def _toxic_sample():
    draw, rows = random.Random(5), []
    for k in range(300):
        words = draw.choices(NEUTRAL, k=30)
        if k % 3 == 0:
            words[draw.randrange(30)] = draw.choice(["blockhead", "nitwit"])
        rows.append((" ".join(words) + ".", int(k % 3 == 0)))
    return pd.DataFrame(rows, columns=["text", "label"])


def test_toxicity_tells_insults_apart_even_with_gaps(spark):
    model = toxicity.fit(_toxic_sample())
    texts = ["what a nitwit he is", "what a n-i_t.w-i-t he is", "you b l o c k h e a d", "people walk home", "", None, "?! 123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    scores = [r[0] for r in docs.select(toxicity.toxicity(docs.text, model)).collect()]
    assert [s >= 0.5 for s in scores] == [True] * 3 + [False] * 4 and all(0 <= s <= 1 for s in scores)


def test_toxicity_finds_insults_with_a_letter_inserted():
    scorer = toxicity._Scorer(toxicity.fit(_toxic_sample()))
    spelled = [f"people say {w[:i]}{x}{w[i:]} at work" for w in ("blockhead", "nitwit") for i in range(1, len(w)) for x in "aqo"]
    assert (scorer.score(spelled) >= 0.5).mean() > 0.9
    assert (scorer.score([f"people say {w} at work" for w in [*NEUTRAL, "blanket", "knit", "witness"]]) < 0.5).all()


def test_toxicity_of_a_long_text_is_that_of_its_parts(monkeypatch):
    draw = random.Random(3)
    sentences = [" ".join(draw.choices(NEUTRAL, k=9)) + draw.choice(".!?") + draw.choice(" \n") for _ in range(400)]
    long = "".join([*sentences[:250], "what a nitwit he is. ", *sentences[250:]])
    scorer = toxicity._Scorer(toxicity.fit(_toxic_sample()))
    whole = scorer.score([long, "".join(sentences), "", "x" * 5000])
    monkeypatch.setattr(toxicity, "CHUNK", 1000)
    assert "".join(toxicity.parts(long)) == long and max(map(len, toxicity.parts(long))) <= 1000
    assert np.allclose(scorer.score([long, "".join(sentences), "", "x" * 5000]), whole)
    assert whole[0] >= 0.5 > whole[1]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_toxicity_without_both_labels(labels):
    model = toxicity.fit(pd.DataFrame({"text": ["some words"] * len(labels), "label": labels}))
    score = toxicity._Scorer(model).score(["some words", ""])
    assert np.allclose(score, float(np.mean(labels)) if labels else 0.0, atol=1e-5)


def test_languages_and_spans():
    sample = pd.DataFrame({
        "text": ["the cat and the dog sat there " * 5, "der Hund und die Katze sitzen dort " * 5, "кошка и собака сидят там " * 5],
        "label": ["en", "de", "ru"],
    })
    labeller = languages._Labeller(languages.fit(sample, switch=6.0))
    mixed = "the dog sat there and the cat sat there. der Hund und die Katze sitzen dort und dort und dort"
    found = labeller.label(mixed)
    assert [s["lang"] for s in found["spans"]] == ["en", "de"] and found["lang"] == "de" and 0.5 < found["score"] < 1
    assert labeller.label("там")["lang"] == "ru"
    assert [labeller.label(x)["lang"] for x in (None, "", "12 !?")] == ["und"] * 3


def test_best_path_matches_trying_every_labelling():
    from itertools import product

    draw = np.random.default_rng(4)
    for _ in range(30):
        scores = draw.normal(0, 2, (6, 3))
        worth = {p: sum(scores[i, x] for i, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:])) for p in product(range(3), repeat=6)}
        path = tuple(languages.best_path(scores, 1.5))
        assert math.isclose(worth[path], max(worth.values()))


def test_katz_probabilities_after_each_word_add_up_to_one(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("a b c d e f g".split(), weights=[30, 20, 9, 5, 3, 2, 1], k=draw.randrange(12))) for _ in range(80)]
    train = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    trained = katz.fit(train)
    words = sorted({w for t in texts for w in t.split()})
    asked = [(f"{v} {w}".strip(), v, w) for v in ["", *words] for w in [*words, "unseen"]]
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(asked)] + [(10**6 + k, v) for k, v in enumerate(["", *words])], "doc_id long, text string")
    score = {r.doc_id: r.score for r in katz.score(docs, trained).collect()}
    numbers = katz._Numbers(trained.model)
    pairs = {r.key: r.score for r in trained.corrections.collect()}

    def chance(v, w):
        now, before = (numbers[x.encode()] for x in (w, v))
        gain = pairs.get(before << katz.BITS | now, 0.0) if now >= 0 and before >= 0 else 0.0
        return 10 ** (numbers.word[now] + numbers.backoff[before] + gain)

    for v in ["", *words]:
        assert math.isclose(sum(chance(v, w) for w in ["", *words, "unseen"]), 1.0, rel_tol=1e-6), v
    for i, (_, v, w) in enumerate(asked[: len(words)]):
        assert math.isclose(score[i], math.log10(chance("", w) * chance(w, "")), rel_tol=1e-9)


def test_katz_keeps_every_pair_of_rare_words(spark):
    # Texts made up for this test: a long one makes every word of the short ones rare.
    short = ["red quokka eats melon", "red quokka eats melon", "red quokka naps", "the quokka eats the melon", "the end", None]
    texts = ["the " * 600_000] * 10 + short
    words = [katz.tokens((t or "").encode()) for t in texts]
    one = Counter(w for t in words for w in t)
    two = Counter(p for t in words for p in zip([katz.END, *t], t))
    total = sum(one.values())
    assert one[b"quokka"] < total * katz.SHARE
    kept, paired = (katz.discounts(Counter(n.values())) for n in (one, two))
    unknown = sum((1 - kept[min(n, 6)]) * n for n in one.values()) / total

    def alone(w):
        return kept[min(one[w], 6)] * one[w] / total if w in one else unknown

    def chance(v, w):
        after = {b: paired[min(n, 6)] * n / one[a] for (a, b), n in two.items() if a == v}
        scale = min(1.0, (1 - 1e-6) / max(1e-9, sum(after.values())))
        return after[w] * scale if w in after else alone(w) * (1 - scale * sum(after.values())) / (1 - sum(map(alone, after)))

    asked = [*short, "quokka unseen melon", "melon red the quokka", "eats naps eats melon"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    trained = katz.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = {r.doc_id: r for r in katz.score(docs, trained).collect()}
    score = {i: r.score for i, r in rows.items()}
    for i, text in enumerate(asked):
        found = katz.tokens((text or "").encode())
        assert rows[i].n_tokens == len(found) and rows[i].n_known == sum(w in one for w in found)
        base = sum(math.log10((one[w] + 0.5) / (total + 0.5 * (len(one) + 1))) for w in found)
        assert math.isclose(rows[i].base, base, rel_tol=1e-9)
        assert math.isclose(score[i], sum(math.log10(chance(v, w)) for v, w in zip([katz.END, *found], found)), rel_tol=1e-9), text


def test_katz_with_hardly_any_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(katz, "MOST_WORDS", 2)
    test_katz_keeps_every_pair_of_rare_words(spark)


def test_katz_keeps_only_the_tables_that_scoring_reads(spark):
    folder = shared_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    trained = katz.fit(spark.createDataFrame([("a b a b c",), ("b c",)], "text string"))
    assert {x.rsplit("-", 1)[0] for x in set(os.listdir(folder)) - before} == {"katz-pairs", "katz-tables"}
    assert katz.score(spark.createDataFrame([(1, "a b")], "doc_id int, text string"), trained).count() == 1


def test_tokens_of_many_texts_are_those_of_each():
    draw = random.Random(8)
    letters = [*map(chr, range(40)), *"aBcÄİ\x85\xa0", *" " * 20]
    texts = [None, b"", b" ", b"\xff A\xfe b", *("".join(draw.choices(letters, k=draw.randrange(30))).encode() for _ in range(500))]
    at, hashes, sizes = katz.all_tokens(pa.array(texts, pa.binary()))
    each = [katz.tokens(x) for x in texts]
    assert sizes.tolist() == [len(x) for x in each]
    assert (hashes[at] == katz.word_hashes([w for x in each for w in x])).all()
