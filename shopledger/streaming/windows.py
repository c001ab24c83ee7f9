"""Tumbling-window revenue sums and the watermark's late-row rule, as plain DataFrame plans.

``window_sums`` works on a batch or a streaming frame. ``late_rows`` states in batch
which rows a watermarked stream drops: a row is late when its event time is more
than a threshold behind the latest event time of the rows received before it.
The running maximum is computed without a global sort: per day, per slot of the day
and, where that leaves a doubt, per instant of the slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "5 minutes"
WATERMARK = "10 minutes"


def window_sums(
    df: DataFrame,
    size: str = WINDOW,
    time_col: str = "event_time",
    key: str = "country",
    value: str = "value",
    with_count: bool = False,
) -> DataFrame:
    """Sum of ``value`` per tumbling window (aligned to the epoch) and ``key``.

    ``value_sum`` skips nulls and is null when every value is null; windows are
    start-inclusive and end-exclusive.
    """
    aggs = [F.sum(value).alias("value_sum")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("event_count"))
    g = df.groupBy(F.window(time_col, size).alias("window"), key).agg(*aggs)
    return g.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        key,
        *[a for a in ("value_sum", "event_count") if a in g.columns],
    )


def late_rows(
    ticks: DataFrame,
    lateness_seconds: int = 3600,
    slot_seconds: int = 1,
    time_col: str = "event_time",
    arrival_col: str = "received_at",
) -> DataFrame:
    """Rows whose event time is more than ``lateness_seconds`` behind every earlier arrival's maximum.

    "Earlier" means a strictly earlier ``arrival_col``. The latest event time before a
    slot of ``slot_seconds`` comes from running maxima over one row per day and per slot,
    which decides nearly every row. Only slots with rows that may be late by an event of
    the same slot are looked at instant by instant, so events are not shuffled.
    """
    day_us, slot_us, lateness = 86_400_000_000, slot_seconds * 1_000_000, F.lit(lateness_seconds * 1_000_000)
    at, event = F.unix_micros(arrival_col), F.unix_micros(time_col)
    t = ticks.withColumns({"_at": at, "_evt": event, "_slot": F.floor(at / F.lit(slot_us))})

    def before(window: Window) -> F.Column:
        return F.max("_top").over(window.rowsBetween(Window.unboundedPreceding, -1))

    slots = t.groupBy("_slot").agg(F.max("_evt").alias("_top"), F.min("_evt").alias("_low")).withColumn("_day", F.floor(F.col("_slot") * F.lit(slot_us) / F.lit(day_us)))
    days = slots.groupBy("_day").agg(F.max("_top").alias("_top")).select("_day", before(Window.orderBy("_day")).alias("_by_day"))
    slots = slots.withColumn("_by_slot", before(Window.partitionBy("_day").orderBy("_slot"))).join(days, "_day")
    slots = slots.select("_slot", "_top", "_low", F.greatest("_by_day", "_by_slot").alias("_before"))
    # An event can only be late by another one of its slot if that one is ahead of all earlier slots.
    mixed = slots.where((F.col("_low") < F.col("_top") - lateness) & (F.col("_top") > F.coalesce("_before", F.col("_low")))).select("_slot")
    instants = t.join(mixed, "_slot", "left_semi").groupBy("_slot", "_at").agg(F.max("_evt").alias("_top"))
    instants = instants.select("_at", before(Window.partitionBy("_slot").orderBy("_at")).alias("_by_instant"))
    behind = t.join(slots, "_slot").where(F.col("_evt") < F.greatest("_before", "_top") - lateness)
    late = F.col("_evt") < F.greatest("_before", "_by_instant") - lateness
    return behind.join(instants, "_at", "left").where(late).select(*ticks.columns)


def total_corrections(ticks: DataFrame, live: DataFrame) -> DataFrame:
    """Windows and countries with late or repeated events: the live total and the true one.

    ``live`` has ``window_start``, ``country`` and ``value_sum``. ``late_events`` counts
    distinct late events, ``extra_copies`` the repeats among the others, and ``true_sum``
    takes every event once.
    """

    def once(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ticks.columns).agg((F.count(F.lit(1)) - 1).alias("extra"))

    place = [F.window("event_time", WINDOW).alias("window"), "country"]
    every = once(ticks).groupBy(*place).agg(F.sum("value").alias("true_sum"), F.sum("extra").alias("extra"))
    # Repeats do not change which events are late, so only the late ones are brought together again.
    late = once(late_rows(ticks)).groupBy(*place).agg(F.count(F.lit(1)).alias("late_events"), F.sum("extra").alias("late_extra")).toDF("w", "c", "late_events", "late_extra")
    changed = every.join(late, (F.col("window") == F.col("w")) & F.col("country").eqNullSafe(F.col("c")), "left")
    changed = changed.where("late_events is not null or extra > 0").select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "country",
        F.coalesce("late_events", F.lit(0)).cast("long").alias("late_events"),
        (F.col("extra") - F.coalesce("late_extra", F.lit(0))).cast("long").alias("extra_copies"),
        "true_sum",
    )
    now = live.select(F.col("window_start").alias("s"), F.col("country").alias("c"), F.col("value_sum").alias("live_sum"))
    return changed.join(now, (F.col("window_start") == F.col("s")) & F.col("country").eqNullSafe(F.col("c")), "left").select(
        "window_start", "window_end", "country", "live_sum", "late_events", "extra_copies", "true_sum"
    )
