"""Streaming jobs over landing files built by the tests: restarts, replays,
resent and late messages.

All change messages and carrier lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import changes
from freightlens.streaming import change_log, fact_stream, live_reports
from freightlens.streaming.sources import change_stream
from tests import fixtures
from tests.test_changes import T0, _change


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def _run(start):
    query = start()
    query.awaitTermination()
    query.stop()


def _facts(df):
    return sorted((r["shipment_id"], r["delivery_status"]) for r in df.collect())


def test_fact_stream_survives_restart_and_late_changes(spark, tmp_path):
    root, landing, ckpt = str(tmp_path / "fact"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    snap = fixtures.shipments_df(spark)
    first = [_change(1, "update", 1, 10, status="Delayed"), _change(2, "delete", 2, 5)]
    second = [
        _change(3, "update", 1, 1, received=120, status="Returned"),  # older than change 1, arrives late
        _change(1, "update", 1, 10, received=130, status="Delayed"),  # resent
        _change(4, "insert", 50, 20, status="In Transit"),
        _change(5, "update", 2, 1, received=140),                     # older than the delete
    ]
    fact_stream.init_fact_table(snap, root)
    _land(spark, first, schemas.SHIPMENT_CHANGES, f"{landing}/a")
    _run(lambda: fact_stream.start_fact_stream(change_stream(spark, landing), root, ckpt))
    after_first = _facts(fact_stream.current_fact(spark, root))
    assert (1, "Delayed") in after_first and all(sid != 2 for sid, _ in after_first)
    _land(spark, second, schemas.SHIPMENT_CHANGES, f"{landing}/b")
    _run(lambda: fact_stream.start_fact_stream(change_stream(spark, landing), root, ckpt))
    everything = spark.createDataFrame(first + second, schemas.SHIPMENT_CHANGES)
    assert _facts(fact_stream.current_fact(spark, root)) == _facts(changes.apply_changes(snap, everything))
    # Replaying a batch rewrites its version from the same input: nothing changes.
    version = fact_stream.latest_version(spark, root)
    replay = fact_stream.apply_batch(spark, root, {})
    replay(spark.createDataFrame(second, schemas.SHIPMENT_CHANGES), version - 1)
    assert _facts(fact_stream.current_fact(spark, root)) == _facts(changes.apply_changes(snap, everything))


def test_dedupe_stream_keeps_first_arrival_and_counts_late(spark, tmp_path):
    out, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    first = [_change(1, "update", 1, 0), _change(2, "update", 2, 0, received=180), _change(2, "update", 2, 0,
                                                                                            received=240)]
    second = [_change(1, "update", 1, 0, received=300), _change(3, "delete", 3, 30)]
    _land(spark, first, schemas.SHIPMENT_CHANGES, f"{landing}/a")
    _run(lambda: change_log.start_dedupe_stream(change_stream(spark, landing), out, ckpt))
    _land(spark, second, schemas.SHIPMENT_CHANGES, f"{landing}/b")
    _run(lambda: change_log.start_dedupe_stream(change_stream(spark, landing), out, ckpt))
    got = {r["change_id"]: r["received_at"] for r in change_log.deduped_changes(spark, out).collect()}
    assert got == {1: T0, 2: T0 + dt.timedelta(minutes=180), 3: T0 + dt.timedelta(minutes=30)}
    volume = {(r["op"]): (r["changes"], r["late_changes"]) for r in change_log.change_volume_by_day(spark, out).collect()}
    assert volume == {"update": (2, 1), "delete": (1, 0)}


def test_hourly_counts_close_hours_and_drop_late_changes(spark, tmp_path):
    out, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    first = [_change(1, "update", 1, 5), _change(2, "update", 2, 10)]
    later = [_change(3, "update", 3, 300)]                  # moves the watermark past hour 08:00
    late = [_change(4, "update", 4, 20, received=400)]      # for hour 08:00, after it closed
    for i, rows in enumerate((first, later, late)):
        _land(spark, rows, schemas.SHIPMENT_CHANGES, f"{landing}/{i}")
        _run(lambda: change_log.start_hourly_stream(change_stream(spark, landing), out, ckpt))
    got = spark.read.parquet(out).filter(F.col("hour_start") == T0).collect()
    assert [(r["source"], r["changes"]) for r in got] == [("scanner", 2)]


def test_refolded_fact_still_refuses_older_changes(spark, tmp_path):
    old, new, landing = str(tmp_path / "old"), str(tmp_path / "new"), str(tmp_path / "landing")
    fact_stream.init_fact_table(fixtures.shipments_df(spark), old)
    newest = [_change(10, "update", 1, 60, status="Delayed"), _change(11, "delete", 2, 60)]
    _land(spark, newest, schemas.SHIPMENT_CHANGES, f"{landing}/a")
    _run(lambda: fact_stream.start_fact_stream(change_stream(spark, f"{landing}/a"), old, str(tmp_path / "c1")))
    before = _facts(fact_stream.current_fact(spark, old))
    fact_stream.refold(spark, old, new)
    assert _facts(fact_stream.current_fact(spark, new)) == before
    late = [_change(8, "update", 1, 5, received=90, status="Returned"), _change(9, "update", 2, 5, received=90)]
    _land(spark, late, schemas.SHIPMENT_CHANGES, f"{landing}/b")
    _run(lambda: fact_stream.start_fact_stream(change_stream(spark, f"{landing}/b"), new, str(tmp_path / "c2")))
    assert _facts(fact_stream.current_fact(spark, new)) == before


def test_hourly_counts_take_a_resent_message_once(spark, tmp_path):
    out, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    first = [_change(1, "update", 1, 5), _change(1, "update", 1, 5, received=9)]
    again = [_change(1, "update", 1, 5, received=30), _change(2, "update", 2, 40)]
    later = [_change(3, "update", 3, 600)]
    for i, rows in enumerate((first, again, later)):
        _land(spark, rows, schemas.SHIPMENT_CHANGES, f"{landing}/{i}")
        _run(lambda: change_log.start_hourly_stream(change_stream(spark, landing), out, ckpt))
    assert [r["changes"] for r in spark.read.parquet(out).filter(F.col("hour_start") == T0).collect()] == [2]


def test_backlog_follows_changes_without_reading_the_whole_fact(spark, tmp_path):
    root, landing, ckpt = str(tmp_path / "fact"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    backlog = {"backlog": live_reports.in_transit_backlog()}
    fact_stream.init_fact_table(fixtures.shipments_df(spark), root, backlog)
    batches = [
        [_change(1, "insert", 50, 10, status="In Transit"), _change(2, "delete", 1, 5)],
        [_change(3, "update", 50, 20, status="Delivered"), _change(4, "insert", 51, 20, status="In Transit")],
        [_change(5, "update", 50, 1, received=90, status="In Transit"), _change(2, "delete", 1, 5, received=95)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, rows, schemas.SHIPMENT_CHANGES, f"{landing}/{i}")
        _run(lambda: fact_stream.start_fact_stream(change_stream(spark, landing), root, ckpt, backlog))
        moving = fact_stream.current_fact(spark, root).filter("delivery_status = 'In Transit'")
        expected = moving.groupBy("warehouse_id").agg(F.count("*"), F.min("shipment_date")).collect()
        assert sorted(map(tuple, fact_stream.current_report(spark, root, "backlog").collect())) == sorted(map(tuple, expected))
    added, removed = fact_stream._difference(spark, root, 2)
    assert (sorted(r["shipment_id"] for r in added.collect()), [r["shipment_id"] for r in removed.collect()]) == ([50, 51], [50])


def test_differing_copies_in_later_batches_have_no_effect(spark, tmp_path):
    root, landing, ckpt = str(tmp_path / "fact"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    feed = [
        [_change(1, "update", 1, 10, status="Delayed")],
        [_change(1, "update", 1, 50, received=5, status="Returned"), _change(2, "insert", 60, 5)],
        [_change(1, "delete", 3, 50, received=90), _change(2, "insert", 61, 5, received=90)],
    ]
    snap, backlog = fixtures.shipments_df(spark), {"backlog": live_reports.in_transit_backlog()}
    fact_stream.init_fact_table(snap, root, backlog)
    for i, rows in enumerate(feed):
        _land(spark, rows, schemas.SHIPMENT_CHANGES, f"{landing}/{i}")
        _run(lambda: fact_stream.start_fact_stream(change_stream(spark, landing), root, ckpt, backlog))
        _run(lambda: change_log.start_dedupe_stream(change_stream(spark, landing), f"{root}-log", f"{ckpt}-log"))
    everything = spark.createDataFrame([r for rows in feed for r in rows], schemas.SHIPMENT_CHANGES)
    assert _facts(fact_stream.current_fact(spark, root)) == _facts(changes.apply_changes(snap, everything))
    log = change_log.deduped_changes(spark, f"{root}-log").orderBy("change_id").collect()
    assert [(r["change_id"], r["shipment_id"], r["op"]) for r in log] == [(1, 1, "update"), (2, 60, "insert")]


def test_fact_is_the_same_when_written_in_full_between_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fact_stream, "FULL_EVERY", 2)
    root, snap = str(tmp_path / "fact"), fixtures.shipments_df(spark)
    fact_stream.init_fact_table(snap, root)
    feed = [[_change(10 * i + k, "update", k, 7 * i % 5, status=s) for k in (1, 2, 70 + i)]
            for i, s in enumerate(["Delayed", "Returned", "In Transit", "Delivered", "Delayed"], 1)]
    apply = fact_stream.apply_batch(spark, root, {})
    for epoch, rows in enumerate(feed):
        apply(spark.createDataFrame(rows, schemas.SHIPMENT_CHANGES), epoch)
        so_far = spark.createDataFrame([r for rows in feed[: epoch + 1] for r in rows], schemas.SHIPMENT_CHANGES)
        assert _facts(fact_stream.current_fact(spark, root)) == _facts(changes.apply_changes(snap, so_far))


def test_late_changes_are_reported_per_hour(spark, tmp_path):
    out, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    # The hour begins at 08:00, so its counts close at 10:00.
    feed = [
        [_change(1, "update", 1, 0, received=120), _change(2, "update", 2, 59, received=61), _change(5, "update", 5, 60)],
        [_change(3, "update", 3, 59, received=62), _change(1, "update", 1, 0, received=500)],
        [_change(4, "update", 4, 1, received=300), _change(4, "update", 4, 1, received=301)],
    ]
    for i, rows in enumerate(feed):
        _land(spark, rows, schemas.SHIPMENT_CHANGES, f"{landing}/{i}")
        _run(lambda: change_log.start_dedupe_stream(change_stream(spark, landing), out, ckpt))
    got = [tuple(r) for r in change_log.late_change_alerts(spark, out).collect()]
    assert got == [("scanner", T0, 2, 2, T0 + dt.timedelta(minutes=301))]
