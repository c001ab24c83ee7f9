"""Quality measures and limits, against counting in Python, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopledger.llm import quality


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_counts_match_python(spark):
    draw = random.Random(8)
    parts = ["a", "b", "é", "😀x", "c|", "##", " ", "z "]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", "\n", "\t ", "\r\n", "\x0b"]) for _ in range(draw.randrange(60))) for _ in range(150)]
    texts += [None, "", " \n", "one", "a b", "a b c", "a a a a", "x y z x y z", "same\nsame\n same", "word " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality.counts(F.col("text")).alias("c"))
    assert {r.id: tuple(r.c) for r in rows.collect()} == dict(enumerate(map(_counts, texts)))


def _corpus():
    """Two languages with words of different length; one document in eight is full of symbols."""
    draw, rows = random.Random(2), []
    for k in range(1200):
        lang, size = (("short", 3), ("long", 9))[k % 2]
        words = ["".join(draw.choices("abcdefghij", k=size + draw.choice([-1, 0, 0, 1]))) for _ in range(60)]
        if k % 8 == 3:
            words = [w + "$$" for w in words]
        rows.append((k, " ".join(words), lang, "web" if k % 10 else f"site{k}"))
    # Normal in one language, but not in the other.
    rows += [(5000, " ".join(["abcd efghi jkab"] + ["".join(draw.choices("abcdefghij", k=9)) for _ in range(60)]), "short", "web")]
    return rows + [(5001, None, None, None), (5001, None, None, None), (5002, "", "short", None), (5003, "ab " * 5, "new", "web")]


def test_limits_follow_language_and_source(spark):
    docs = spark.createDataFrame(_corpus(), "doc_id long, text string, lang string, source string").withColumn("kept", F.lit("extra"))
    judged = quality.judge(docs.repartition(7), F.col("n_words") >= 50)
    rows = judged.collect()
    assert len(rows) == 1205
    assert {r.doc_id for r in rows if r.kept} == {k for k in range(1200) if k % 8 != 3}
    again = quality.judge(docs.repartition(3), F.col("n_words") >= 50).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert quality.judge(docs.where("false"), F.col("n_words") >= 50).count() == 0


def test_sketches_merge_and_bound_quantiles(spark):
    values = spark.range(1, 1001).selectExpr("id % 3 as part", "id as n_words", "id * id as word_chars", "0L as n_symbols", "1L as n_lines", "0L as n_dup_lines", "0L as n_repeat_words")
    parts = quality.sketch(values, "part")
    whole = quality.sketch(values.withColumn("one", F.lit(1)), "one")
    merged = quality.merged(parts.withColumn("one", F.lit(1)), "one")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    bound = quality.limits(merged, "one").first().bounds["word_length"]
    expected = 500 + quality.REACH * 250 + quality.SLACK["word_length"]
    assert abs(bound.most / expected - 1) < 0.05
