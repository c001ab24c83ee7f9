"""Structured Streaming jobs over revenue events.

* ``start_window_totals``: watermarked five-minute sums per country in update
  mode. Every micro-batch writes the groups it changed to its own folder
  (``batch_id=N``), overwriting that folder if the batch is re-run after a
  failure, so output is exactly once; ``latest_window_totals`` reads the newest
  value of each window and country.
* ``start_closed_window_totals``: the same sums in append mode; a row is written
  once, when the watermark passes its window's end, to a Parquet table.
* ``start_ingest``: appends arriving files to a Parquet table exactly once.

All of them read the landing folder with a declared schema and keep progress
and state in a checkpoint folder, so a stopped query restarts where it left off.
``run_replay`` feeds a stored table through any of them, one arrival slot per
micro-batch, optionally stopping and restarting midway.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopledger.sources.files import read_csv_stream
from shopledger.sources.schemas import REVENUE_TICKS
from shopledger.streaming.replay import deliver_slot, stage_by_arrival
from shopledger.streaming.store import TotalsStore
from shopledger.streaming.windows import WATERMARK, WINDOW, window_sums


def read_ticks_stream(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Revenue events arriving as Parquet or headed CSV files in ``source_dir``, with the declared schema."""
    if source_format == "csv":
        return read_csv_stream(spark, source_dir, REVENUE_TICKS)
    return spark.readStream.schema(REVENUE_TICKS).parquet(source_dir)


def windowed_totals(stream: DataFrame, dedupe: bool = False, with_count: bool = False) -> DataFrame:
    """Watermarked tumbling-window sums per country; optionally one row per event_id first."""
    s = stream.withWatermark("event_time", WATERMARK)
    if dedupe:
        s = s.dropDuplicates(["event_id", "event_time"])
    return window_sums(s, WINDOW, with_count=with_count)


def _start_with(spark: SparkSession, settings: dict[str, str], start: Callable[[], StreamingQuery]):
    """Start a query under temporary session settings (captured by the query at start).

    The session's own values are restored right after the query has started.
    """
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _settings(state_partitions: int | None, empty_batches: bool) -> dict[str, str]:
    """Settings of a watermarked query.

    By default Spark checks rows against the watermark of the batch before, so that only a
    batch without data in between makes the next one drop all rows behind it. A query with a
    single stateful step can check them against the newest watermark and needs no such batch.
    """
    on = "true" if empty_batches else "false"
    out = {"spark.sql.streaming.noDataMicroBatches.enabled": on, "spark.sql.streaming.statefulOperator.allowMultiple": on}
    if state_partitions is not None:
        out["spark.sql.shuffle.partitions"] = str(state_partitions)
    return out


def start_window_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | TotalsStore,
    checkpoint_dir: str,
    dedupe: bool = False,
    with_count: bool = False,
    state_partitions: int | None = None,
    source_format: str = "parquet",
    sink: str = "files",
) -> StreamingQuery:
    """Start the update-mode window totals.

    ``sink`` 'files' (default) writes each batch's changed groups durably under
    ``output_dir`` (a folder or its ``TotalsStore``); 'console' prints them; 'memory' keeps them in an in-memory
    table named by ``output_dir`` (for notebooks and tests, not durable).
    """
    stream = read_ticks_stream(spark, source_dir, source_format)
    totals = windowed_totals(stream, dedupe=dedupe, with_count=with_count)

    store = output_dir if isinstance(output_dir, TotalsStore) else TotalsStore(spark, output_dir)

    def start() -> StreamingQuery:
        writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        if sink == "console":
            return writer.format("console").option("truncate", "false").start()
        if sink == "memory":
            return writer.format("memory").queryName(output_dir).start()
        return writer.foreachBatch(store.write_batch).start()

    # Dropping repeats is a second stateful step.
    return _start_with(spark, _settings(state_partitions, empty_batches=dedupe), start)


def latest_window_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest emitted value of each (window, country) across all written batches and snapshots."""
    return TotalsStore(spark, output_dir).latest()


def start_closed_window_totals(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Start the append-mode totals: each window and country written once, when it closes."""
    totals = windowed_totals(read_ticks_stream(spark, source_dir))

    def start() -> StreamingQuery:
        return (
            totals.writeStream.outputMode("append")
            .format("parquet")
            .option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    # Append mode needs the batch that runs after the last data: it applies the
    # final watermark and writes the windows that it closes.
    return _start_with(spark, _settings(state_partitions, empty_batches=True), start)


def start_ingest(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append arriving event files to a Parquet table, exactly once across restarts."""
    return (
        read_ticks_stream(spark, source_dir)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def run_replay(
    spark: SparkSession,
    ticks: DataFrame,
    work_dir: str,
    start: Callable[[str], StreamingQuery],
    stop_after: int | None = None,
    slot_seconds: int = 3600,
    after_slot: Callable[[int], None] | None = None,
) -> bool:
    """Feed ``ticks`` to a streaming query one arrival slot per micro-batch.

    ``start(landing_dir)`` starts the query. With ``stop_after``, the query is
    stopped after that many slots and started again from its checkpoint for the
    rest, as after a planned or unplanned restart. ``after_slot`` is called with the number
    of slots read so far, while the query goes on. Returns whether there was anything
    to feed; without events no query starts and nothing is written.
    """
    staging = os.path.join(work_dir, "staging")
    landing = os.path.join(work_dir, "landing")
    slots = stage_by_arrival(ticks, staging, slot_seconds=slot_seconds)
    if not slots:
        return False
    deliver_slot(spark, staging, landing, slots[0])
    query = start(landing)
    try:
        query.processAllAvailable()
        for i, slot in enumerate(slots[1:], start=1):
            if stop_after is not None and i == stop_after:
                query.stop()
                deliver_slot(spark, staging, landing, slot)
                query = start(landing)
            else:
                deliver_slot(spark, staging, landing, slot)
            query.processAllAvailable()
            if after_slot is not None:
                after_slot(i + 1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return True
