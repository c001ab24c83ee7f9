"""Quality rules whose limits follow each language and source instead of fixed cutoffs.

Every document is measured (how long its words are, how many symbols it has, how much of
it repeats). The measures of a language and source are summed up in quantile sketches: a
count per bucket of values that differ by at most two per cent. Sketches of any sets of
documents merge by adding their counts, so partial ones are added up before the shuffle,
those of small sources fall back on their language's, and reruns agree exactly. Documents
far outside the usual range of their group are then found by a join with its limits.

Everything is a Spark expression; no Python runs on the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import stored

SPACE = "[\\x09-\\x0D ]+"
#: How far a measure may lie above the usual range, beyond a multiple of that range's width.
SLACK = {"word_length": 0.5, "symbol_share": 0.03, "repeated_share": 0.25, "repeated_lines": 0.35}
REACH = 6
#: Smallest value a sketch tells from zero, and the ratio between its buckets.
LEAST, STEP = 1e-4, 1.02
#: Documents that a group needs to have limits of its own.
GROUP = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur at least twice; ``words`` is an array.

    Runs are compared by 64-bit hashes.
    """

    def covered(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours.
        ordered = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def found(pairs: Column) -> Column:
            twice = F.filter(
                pairs,
                lambda x, k: F.coalesce(F.get(pairs, k - 1)["run"] == x["run"], F.lit(False))
                | F.coalesce(F.get(pairs, k + 1)["run"] == x["run"], F.lit(False)),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(ordered, found))

    def runs(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda x, at: F.xxhash64(x, F.get(hashes, at + 1), F.get(hashes, at + 2))
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(runs(hashes), covered))


def counts(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``.

    Words lie between ASCII white space; only lines with a word count. A null text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^\\x09-\\x0D ]"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("again"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), repeated_words(words).alias("again"))

    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
    found = F.struct(_let(words, of_words).alias("words"), _let(lines, of_lines).alias("lines"), symbols.alias("symbols"))
    return _let(
        found,
        lambda x: F.struct(
            x["words"]["n"].cast("long").alias("n_words"),
            x["words"]["chars"].cast("long").alias("word_chars"),
            x["symbols"].cast("long").alias("n_symbols"),
            x["lines"]["n"].cast("long").alias("n_lines"),
            x["lines"]["again"].cast("long").alias("n_dup_lines"),
            x["words"]["again"].cast("long").alias("n_repeat_words"),
        ),
    )


def measures() -> dict[str, Column]:
    """What the limits judge, from the columns of ``counts``; null without words."""
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "repeated_share": F.try_divide("n_repeat_words", "n_words"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
    }


def sketch(measured: DataFrame, *groups: str) -> DataFrame:
    """Quantile sketches of all measures: ``groups``, ``measure``, ``bucket``, ``n``."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures().items()])).alias("m")
    bucket = F.greatest(F.ceil(F.log(F.greatest("m.value", F.lit(LEAST)) / LEAST) / F.log(F.lit(STEP))), F.lit(0))
    return measured.select(*groups, values).where("m.value is not null").groupBy(*groups, "m.measure", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def merged(sketches: DataFrame, *groups: str) -> DataFrame:
    """One sketch per value of ``groups`` from finer ones."""
    return sketches.groupBy(*groups, "measure", "bucket").agg(F.sum("n").alias("n"))


def limits(sketches: DataFrame, *groups: str) -> DataFrame:
    """Lower and upper limit of every measure per group (``bounds``), and the group's ``size``."""
    order = Window.partitionBy(*groups, "measure")
    ranked = sketches.withColumns({"below": F.sum("n").over(order.orderBy("bucket")), "size": F.sum("n").over(order)})
    value = F.when(F.col("bucket") > 0, F.lit(LEAST) * F.pow(F.lit(STEP), F.col("bucket"))).otherwise(0.0)

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("below") >= share * F.col("size"), value))

    usual = ranked.groupBy(*groups, "measure").agg(
        F.first("size").alias("size"), quantile(0.25).alias("low"), quantile(0.5).alias("middle"), quantile(0.75).alias("high")
    )
    slack = F.element_at(F.create_map(*[F.lit(x) for pair in SLACK.items() for x in pair]), F.col("measure"))
    # Junk only ever raises these shares, so each limit is judged by the half of the group on the other side.
    bounds = F.struct(
        (F.col("middle") - REACH * (F.col("high") - F.col("middle")) - slack).alias("least"),
        (F.col("middle") + REACH * (F.col("middle") - F.col("low")) + slack).alias("most"),
    )
    return usual.groupBy(*groups).agg(F.max("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("measure", bounds))).alias("bounds"))


def group_limits(sketches: DataFrame) -> DataFrame:
    """Limits per ``lang`` and ``source``: their own, or those of the language or of all if they have few documents."""
    own = limits(sketches, "lang", "source")
    wider = limits(merged(sketches, "lang"), "lang").toDF("_lang", "lang_size", "lang_bounds")
    everything = limits(merged(sketches.withColumn("one", F.lit(1)), "one"), "one").toDF("one", "all_size", "all_bounds")
    joined = own.join(wider, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("one", F.lit(1)).join(everything, "one")
    chosen = F.when(F.col("size") >= GROUP, F.col("bounds")).when(F.col("lang_size") >= GROUP, F.col("lang_bounds")).otherwise(F.col("all_bounds"))
    return joined.select("lang", "source", chosen.alias("bounds"))


def judge(docs: DataFrame, passes: Column) -> DataFrame:
    """Measure ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) and decide which to keep.

    ``passes`` is a rule over the columns of ``counts`` that comes first; only documents
    that pass it shape the limits, and none that fails it is kept. Returns ``doc_id``, the
    counts, ``passed`` and ``kept``, one row per row of ``docs``.
    """
    measured = docs.select("doc_id", "lang", "source", counts(F.col("text")).alias("c")).select("doc_id", "lang", "source", "c.*")
    measured = stored(measured.withColumn("passed", passes), "quality-measures")
    bounds = group_limits(stored(sketch(measured.where("passed"), "lang", "source"), "quality-sketches"))
    bounds = bounds.toDF("_lang", "_source", "bounds")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, value in measures().items():
        bound = F.element_at("bounds", F.lit(name))
        # Only words may also be too short; less repetition or fewer symbols never hurt.
        inside = value <= bound["most"]
        usual &= inside & (value >= bound["least"]) if name == "word_length" else inside
    kept = F.col("passed") & F.coalesce(usual, F.lit(False))
    return measured.join(bounds, same, "left").withColumn("kept", kept).drop("_lang", "_source", "bounds", "lang", "source")
