"""Mixing sources in given proportions, cut into shards that each look like the whole.

Every source gets a target number of words: its weight's share of the total, but no
more than a multiple of what it holds; what a full source cannot take goes to the
others by weight. Its documents are put in random order and repeated as often as
allowed, and the mix takes them from the start up to the target, cut into blocks of
about equal size.

The blocks then go to output shards. Picking blocks at random would give each shard a
random total; instead the exact quotas are split down a binary tree. Each node deals
half of its blocks to either side, and how many come from each source is a draw from
the multivariate hypergeometric distribution, exactly as if the blocks themselves had
been shuffled. The tree only handles counts, one per source and shard. Each shard takes
its quota as the next blocks of a source, so no block is taken twice, and its own
documents are shuffled inside it.

All of it is DataFrame expressions, and every random choice is a hash, so a rerun
gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.random import uniform
from shopledger.llm.storage import stored
from shopledger.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, blocks of a shard, and documents of a source that are put in order together.
BLOCK_WORDS, SHARD_BLOCKS, ORDERED = 50_000, 64, 2_000
#: Levels of the splitting tree that grow in one task, and the greatest number of tasks as a power of two.
SPREAD, MOST_TASKS = 6, 12


def targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``words``.

    Sources in the order of their code points, null last, get ``weights`` in turn. The
    targets add up to ``share`` of all words, and none exceeds ``most`` times its
    source's words, as far as both are possible.
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = number_rows(sources.select("source", "words", "documents"), order, name="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight), "mix-sources")
    total, parts = ranked.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(1.0))).first()
    level, before = share * total / parts, -1.0
    while level > before:  # each round, more sources are full and the level of the others rises
        full = F.col("words") * most <= F.col("weight") * level
        taken, free = ranked.agg(F.sum(F.when(full, F.col("words") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (share * total - (taken or 0.0)) / free) if free else level
    return ranked.withColumn("target", F.least(F.col("words") * most, F.col("weight") * level))


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones, from a uniform ``u``.

    Walks the exact probabilities, leaving out tails below 1e-14.
    """
    n, k, m = (x.cast("double") for x in (total, marked, drawn))
    mean = m * k / F.greatest(n, F.lit(1.0))
    spread = F.ceil(8 * F.sqrt(F.greatest(mean * (1 - k / F.greatest(n, F.lit(1.0))), F.lit(0.0)))) + 8
    low = F.greatest(F.lit(0).cast("long"), marked + drawn - total, F.floor(mean) - spread)
    range_ = F.sequence(low, F.greatest(low, F.least(marked, drawn, F.ceil(mean) + spread)))

    def after(weight: Column, x: Column) -> Column:
        return weight * (k - x) * (m - x) / ((x + 1) * F.greatest(n - k - m + x + 1, F.lit(1.0)))

    whole = F.aggregate(
        range_, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
        lambda a, x: F.struct(after(a["w"], x).alias("w"), (a["sum"] + a["w"]).alias("sum")),
    )["sum"]
    return F.aggregate(
        range_, F.struct(F.lit(1.0).alias("w"), (u * whole).alias("left"), low.alias("x")),
        lambda a, x: F.struct(after(a["w"], x).alias("w"), (a["left"] - a["w"]).alias("left"), F.when(a["left"] > 0, x).otherwise(a["x"]).alias("x")),
    )["x"]


def shard_quotas(sources: DataFrame, depth: int, seed: int = 0) -> DataFrame:
    """Blocks of each source in each of ``2 ** depth`` shards: ``rank``, ``shard``, ``first``, ``quota``.

    ``sources`` has ``rank`` and ``blocks``. ``first`` counts the source's blocks in earlier shards.
    """
    nodes = sources.agg(F.sort_array(F.collect_list(F.struct("rank", "blocks"))).alias("s")).select(
        F.lit(0).cast("long").alias("node"), F.transform("s", lambda x: x["blocks"]).alias("quotas"), F.transform("s", lambda x: x["rank"]).alias("ranks")
    )
    for level in range(depth):
        if level and level % SPREAD == 0:
            # By now there are many nodes; each task goes on with its own.
            nodes = nodes.repartition(2 ** min(level, MOST_TASKS), "node")
        every = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        start = F.struct(every.alias("rest"), F.floor((every + F.pmod("node", F.lit(2))) / 2).alias("draws"), F.array().cast("array<long>").alias("out"))

        def deal(a: Column, q: Column) -> Column:
            got = hypergeometric(a["rest"], q, a["draws"], uniform(seed, "split", F.lit(level), F.col("node"), F.size(a["out"])))
            return F.struct((a["rest"] - q).alias("rest"), (a["draws"] - got).alias("draws"), F.concat(a["out"], F.array(got)).alias("out"))

        halves = nodes.withColumn("left", F.aggregate("quotas", start, deal)["out"])
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        sides = F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas"))))
        nodes = halves.select("ranks", sides.alias("side")).select("side.node", "side.quotas", "ranks")
    dealt = nodes.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("ranks", "quotas")).alias("x"))
    dealt = dealt.select(F.col("x.ranks").alias("rank"), "shard", F.col("x.quotas").alias("quota"))
    earlier = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("first", F.coalesce(F.sum("quota").over(earlier), F.lit(0)))


def document_key(*columns: str) -> Column:
    """Names a document by its content, so that repeated rows share their fate and no column must be unique."""
    return F.xxhash64(*columns)


def plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Which documents the mix takes, how often, and into which shards.

    ``docs`` has ``doc_id``, ``text`` and ``source``, each of which may be null. Returns
    one row per different document: ``key`` (see ``document_key``), ``size`` in words,
    ``source_size``, ``target`` and ``places``, an array with a ``shard`` and a ``place``
    in it for each time the document is taken, at most ``most`` times. Each source's
    total is within half a document of its target. Empty documents cost nothing and may
    be taken or not.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    read = docs.select(document_key("doc_id", "source", "text").alias("key"), "source", size.alias("size"))
    sized = stored(read.groupBy("key", "source").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("copies")), "mix-sizes")
    words = F.col("size") * F.col("copies")
    sources = targets(sized.groupBy("source").agg(F.sum(words).alias("words"), F.count("key").alias("documents")), weights, share, float(most))
    blocks = F.greatest(F.lit(1), F.round(F.col("target") / BLOCK_WORDS)).cast("long")
    sources = stored(sources.withColumns({"blocks": blocks, "runs": F.ceil(F.col("documents") / ORDERED)}), "mix-targets")
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    depth = max(0, -(-total // SHARD_BLOCKS) - 1).bit_length()

    # A random order of each source: runs of documents by hash, and an order inside each run.
    known = sources.select(F.col("source").alias("s"), "rank", F.col("words").alias("source_size"), "target", "blocks", "runs")
    drawn = uniform(seed, "order", "key")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("s"))).select(
        "key", "size", words.alias("words"), "rank", "source_size", "target", "blocks", drawn.alias("drawn"), F.floor(drawn * F.col("runs")).alias("run")
    )
    starts = placed.groupBy("rank", "run").agg(F.sum("words").alias("words")).select(
        "rank", "run",
        F.coalesce(F.sum("words").over(Window.partitionBy("rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
    )
    inside = F.sum("words").over(Window.partitionBy("rank", "run").orderBy("drawn", "key").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("start") + F.col("inside") - F.col("words") / 2
    rounds = F.array(*[F.lit(r) for r in range(most)])
    taken = (
        placed.withColumn("inside", inside).join(starts, ["rank", "run"])
        .withColumn("middles", F.filter(F.transform(rounds, lambda r: middle + r * F.col("source_size")), lambda x: x < F.col("target")))
        .select("key", "size", "source_size", "target", "rank", "blocks", "middles")
    )
    taken = stored(taken, "mix-taken")
    quotas = shard_quotas(sources.select("rank", "blocks"), depth, seed).where("quota > 0")
    shards = quotas.select("rank", "shard", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)).alias("block"))
    copies = taken.select("key", "rank", "blocks", "target", F.posexplode("middles").alias("round", "middle")).select(
        "key", "rank", "round", F.least(F.col("blocks") - 1, F.floor(F.col("middle") / F.col("target") * F.col("blocks"))).alias("block")
    )
    place = F.struct("shard", uniform(seed, "place", "key", "round").alias("place"))
    places = copies.join(shards, ["rank", "block"]).groupBy("key").agg(F.sort_array(F.collect_list(place)).alias("places"))
    empty = F.array().cast("array<struct<shard: long, place: double>>")
    return taken.join(places, "key", "left").select("key", "size", "source_size", "target", F.coalesce("places", empty).alias("places"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: the rows of ``docs`` that ``plan`` takes, with repeats, shard by shard.

    All columns are kept as they are. Each shard is one run of rows in random order.
    """
    kept = plan(docs, **options).where(F.size("places") > 0).select(F.col("key").alias("_mix_key"), "places")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), document_key("doc_id", "source", "text").alias("_mix_key"))
    placed = keyed.join(kept, "_mix_key").select("row", F.explode("places").alias("at"))
    return placed.repartition("at.shard").sortWithinPartitions("at.shard", "at.place").select("row.*")
