"""Streaming window totals: watermark drops, update output, restarts, closed windows, dedup."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopledger.sources.schemas import REVENUE_TICKS
from shopledger.streaming import jobs as SJ
from shopledger.streaming.replay import deliver_slot, stage_by_arrival
from shopledger.streaming.store import TotalsStore
from shopledger.streaming.windows import late_rows, total_corrections, window_sums

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _key(row):
    return tuple((v is None, v) for v in row)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=_key)

# Three arrival batches of (minute offset, country, value); made-up events.
BATCHES = [
    [(0.0, "A", 1.0), (4 + 59 / 60, "A", 2.0), (5.0, "B", 4.0)],
    [(2.0, "A", 8.0), (22.0, "B", 16.0)],
    [(3.0, "A", 32.0), (11.0, "A", 64.0)],
]


def _rows(batch_no, batch, first_id):
    received = T0 + dt.timedelta(hours=batch_no)
    return [
        (first_id + i, T0 + dt.timedelta(minutes=m), received, c, v) for i, (m, c, v) in enumerate(batch)
    ]


def _feed(spark, landing, batch_no, rows):
    spark.createDataFrame(rows, REVENUE_TICKS).coalesce(1).write.mode("append").parquet(landing)


def _emissions(spark, out):
    """Rows written by each micro-batch that wrote any, in batch order."""
    df = spark.read.option("basePath", out).parquet(os.path.join(out, "batch=*"))
    by_batch = {}
    for r in df.collect():
        by_batch.setdefault(r.batch_id, []).append((r.window_start.strftime("%H:%M"), r.country, r.value_sum))
    return [sorted(by_batch[b]) for b in sorted(by_batch)]


def test_update_mode_emits_changed_groups_and_drops_late_rows(spark, scratch_dir):
    landing, out, cp = (os.path.join(scratch_dir, x) for x in ("landing", "out", "cp"))
    n = 0
    _feed(spark, landing, 0, _rows(0, BATCHES[0], n))
    q = SJ.start_window_totals(spark, landing, out, cp, state_partitions=2)
    try:
        q.processAllAvailable()
        for b in (1, 2):
            n += 10
            _feed(spark, landing, b, _rows(b, BATCHES[b], n))
            q.processAllAvailable()
    finally:
        q.stop()
    # After the second file the watermark is 12:12: the 12:03 row is dropped, the
    # 12:11 row is kept because its window ends at 12:15.
    assert _emissions(spark, out) == [
        [("12:00", "A", 3.0), ("12:05", "B", 4.0)],
        [("12:00", "A", 11.0), ("12:20", "B", 16.0)],
        [("12:10", "A", 64.0)],
    ]
    latest = sorted(
        (r.window_start.strftime("%H:%M"), r.country, r.value_sum) for r in SJ.latest_window_totals(spark, out).collect()
    )
    assert latest == [("12:00", "A", 11.0), ("12:05", "B", 4.0), ("12:10", "A", 64.0), ("12:20", "B", 16.0)]


def _ticks(spark, hours=6):
    # Made-up events: 20 per hour, one redelivered copy per hour, one event two days late.
    rows = []
    eid = 0
    for h in range(hours):
        for i in range(20):
            eid += 1
            t = dt.datetime(2024, 12, 3) + dt.timedelta(hours=h, minutes=3 * i)
            rows.append((eid, t, t + dt.timedelta(seconds=20), ["DE", "FR", None, "de"][i % 4], float(i) if i % 7 else None))
        rows.append(rows[-1])
    late_t = dt.datetime(2024, 12, 1, 8)
    rows.append((10_000, late_t, dt.datetime(2024, 12, 3, 4, 30), "DE", 99.0))
    return spark.createDataFrame(rows, REVENUE_TICKS)


def _expected_totals(ticks):
    kept = ticks.exceptAll(late_rows(ticks))
    return _sorted(window_sums(kept).collect())


def test_replay_with_restart_equals_the_batch_rule(spark, scratch_dir):
    ticks = _ticks(spark)
    results = []
    for stop_after in (None, 3):
        work = os.path.join(scratch_dir, f"run{stop_after}")
        out = os.path.join(work, "out")
        SJ.run_replay(
            spark,
            ticks,
            work,
            lambda src, out=out, work=work: SJ.start_window_totals(
                spark, src, out, os.path.join(work, "cp"), state_partitions=2
            ),
            stop_after=stop_after,
        )
        results.append(_sorted(SJ.latest_window_totals(spark, out).collect()))
    assert results[0] == results[1] == _expected_totals(ticks)
    assert late_rows(ticks).count() == 1


def test_totals_take_one_micro_batch_per_slot(spark, scratch_dir):
    ticks = _ticks(spark)
    out = os.path.join(scratch_dir, "out")
    SJ.run_replay(
        spark,
        ticks,
        scratch_dir,
        lambda src: SJ.start_window_totals(spark, src, out, os.path.join(scratch_dir, "cp"), state_partitions=2),
    )
    assert TotalsStore(spark, out).contents() == (None, -1, list(range(6)))
    assert _sorted(SJ.latest_window_totals(spark, out).collect()) == _expected_totals(ticks)


def test_closed_windows_are_written_once_when_the_watermark_passes(spark, scratch_dir):
    ticks = _ticks(spark)
    out = os.path.join(scratch_dir, "closed")
    SJ.run_replay(
        spark,
        ticks,
        scratch_dir,
        lambda src: SJ.start_closed_window_totals(spark, src, out, os.path.join(scratch_dir, "cp"), state_partitions=2),
    )
    got = _sorted(spark.read.parquet(out).select("window_start", "window_end", "country", "value_sum").collect())
    final_wm = ticks.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=10)
    want = [r for r in _expected_totals(ticks) if r[1] <= final_wm]
    assert got == want and len(got) > 0


def test_redelivered_events_count_once(spark, scratch_dir):
    ticks = _ticks(spark)
    out = os.path.join(scratch_dir, "dedup")
    SJ.run_replay(
        spark,
        ticks,
        scratch_dir,
        lambda src: SJ.start_window_totals(
            spark, src, out, os.path.join(scratch_dir, "cp"), dedupe=True, with_count=True, state_partitions=2
        ),
    )
    got = _sorted(SJ.latest_window_totals(spark, out).collect())
    distinct = ticks.distinct()
    want = _sorted(window_sums(distinct.exceptAll(late_rows(distinct)), with_count=True).collect())
    assert got == want


def test_ingest_survives_a_restart_without_loss_or_duplicates(spark, scratch_dir):
    ticks = _ticks(spark)
    out = os.path.join(scratch_dir, "events")
    SJ.run_replay(
        spark,
        ticks,
        scratch_dir,
        lambda src: SJ.start_ingest(spark, src, out, os.path.join(scratch_dir, "cp")),
        stop_after=2,
    )
    back = spark.read.schema(REVENUE_TICKS).parquet(out)
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0


def test_late_rows_match_brute_force(spark):
    ticks = _ticks(spark, hours=3)
    rows = sorted(ticks.collect(), key=lambda r: r.received_at)
    late = []
    for r in rows:
        earlier = [x.event_time for x in rows if x.received_at < r.received_at]
        if earlier and r.event_time < max(earlier) - dt.timedelta(hours=1):
            late.append(tuple(r))
    assert _sorted(late_rows(ticks, slot_seconds=600).collect()) == sorted(late, key=_key)


def test_csv_files_stream_like_parquet_files(spark, scratch_dir):
    from shopledger.sources.files import write_csv

    landing, out, cp = (os.path.join(scratch_dir, x) for x in ("csv", "out", "cp"))
    q = None
    try:
        for b, batch in enumerate(BATCHES):
            write_csv(spark.createDataFrame(_rows(b, batch, 10 * b), REVENUE_TICKS), landing, mode="append")
            if q is None:
                q = SJ.start_window_totals(spark, landing, out, cp, state_partitions=2, source_format="csv")
            q.processAllAvailable()
    finally:
        q.stop()
    assert _emissions(spark, out)[-1] == [("12:10", "A", 64.0)]


def test_memory_sink_shows_the_updates(spark, scratch_dir):
    landing, cp = (os.path.join(scratch_dir, x) for x in ("landing", "cp"))
    _feed(spark, landing, 0, _rows(0, BATCHES[0], 0))
    q = SJ.start_window_totals(spark, landing, "window_totals_view", cp, state_partitions=2, sink="memory")
    try:
        q.processAllAvailable()
        _feed(spark, landing, 1, _rows(1, BATCHES[1], 10))
        q.processAllAvailable()
    finally:
        q.stop()
    rows = spark.sql("SELECT window_start, country, value_sum FROM window_totals_view").collect()
    assert {(r.window_start.strftime("%H:%M"), r.country, r.value_sum) for r in rows} == {
        ("12:00", "A", 3.0),
        ("12:05", "B", 4.0),
        ("12:00", "A", 11.0),
        ("12:20", "B", 16.0),
    }


def _replayed(spark, ticks, work, after_slot=None):
    store = TotalsStore(spark, os.path.join(work, "totals"))
    SJ.run_replay(
        spark,
        ticks,
        work,
        lambda src: SJ.start_window_totals(spark, src, store, os.path.join(work, "cp"), state_partitions=2),
        after_slot=after_slot and (lambda slots: after_slot(store, slots)),
    )
    return store


def test_compaction_keeps_the_totals_while_the_stream_goes_on(spark, scratch_dir):
    ticks = _ticks(spark)
    seen = []

    def compact(store, slots):
        if slots in (2, 4):
            before = store.latest()
            rows = _sorted(before.collect())
            store.compact()
            # Neither a new reader nor one that started before notices.
            seen.append(rows == _sorted(store.latest().collect()) == _sorted(before.collect()))

    store = _replayed(spark, ticks, scratch_dir, compact)
    assert seen == [True, True]
    assert _sorted(store.latest().collect()) == _expected_totals(ticks)
    # A snapshot that stopped halfway has files but no mark; it is passed over and replaced.
    broken = os.path.join(store.folder, "snapshot=9-upto=99")
    os.makedirs(broken)
    store.latest().withColumn("batch_id", F.lit(99)).coalesce(1).write.parquet(os.path.join(scratch_dir, "part"))
    part = next(x for x in os.listdir(os.path.join(scratch_dir, "part")) if x.endswith(".parquet"))
    os.link(os.path.join(scratch_dir, "part", part), os.path.join(broken, part))
    assert _sorted(store.latest().collect()) == _expected_totals(ticks)
    store.compact()
    assert store.remove_replaced() == ["snapshot=9-upto=99"]  # another writer's folder stays
    assert _sorted(store.latest().collect()) == _expected_totals(ticks)
    names = sorted(os.listdir(store.folder))
    store.compact()
    assert sorted(os.listdir(store.folder)) == names and len(names) == 2
    assert spark.read.parquet(os.path.join(store.folder, store.contents()[0])).count() == len(_expected_totals(ticks))


def test_corrected_totals_count_every_event_once(spark, scratch_dir):
    ticks = _ticks(spark)
    store = _replayed(spark, ticks, scratch_dir)
    live = {(r.window_start, r.country): r.value_sum for r in store.latest().collect()}
    changes = total_corrections(ticks, store.latest()).collect()
    events = {r.event_id: r for r in ticks.collect()}
    late = {r.event_id for r in late_rows(ticks).collect()}
    store.correct(total_corrections(ticks, store.latest()))
    true = {(r.window_start, r.country): r.value_sum for r in window_sums(ticks.distinct()).collect()}
    assert {(r.window_start, r.country): r.value_sum for r in store.latest().collect()} == true
    assert sum(r.late_events for r in changes) == len(late) == 1
    assert sum(r.extra_copies for r in changes) == ticks.count() - len(events) == 6
    assert {(r.window_start, r.country): (r.live_sum, r.true_sum) for r in changes} == {
        k: (live.get(k), true[k]) for k in true if live.get(k) != true[k] or k in {(r.window_start, r.country) for r in changes}
    }
    names = sorted(os.listdir(store.folder))
    store.correct(total_corrections(ticks, store.latest()))
    assert sorted(os.listdir(store.folder)) == names


def test_late_by_an_event_of_the_same_second(spark):
    day = dt.datetime(2024, 12, 3)
    rows = [
        (1, day, day, "DE", 1.0),
        (2, day + dt.timedelta(hours=3), day + dt.timedelta(seconds=5, milliseconds=100), "DE", 1.0),
        (3, day, day + dt.timedelta(seconds=5, milliseconds=100), "DE", 1.0),  # not after event 2
        (4, day, day + dt.timedelta(seconds=5, milliseconds=200), "DE", 1.0),
    ]
    assert [r.event_id for r in late_rows(spark.createDataFrame(rows, REVENUE_TICKS)).collect()] == [4]


def test_a_slot_lands_as_one_file_however_many_the_table_has(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, start, start + dt.timedelta(minutes=20 * k), "DE", 1.0) for k in range(12)]
    ticks = spark.createDataFrame(rows, REVENUE_TICKS).repartition(6)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    slots = stage_by_arrival(ticks, staging)
    for k, slot in enumerate(slots, start=1):
        deliver_slot(spark, staging, landing, slot)
        assert len([x for x in os.listdir(landing) if x.endswith(".parquet")]) == k
        assert spark.read.parquet(landing).count() == 3 * k
    assert len(slots) == 4
