"""Alerts on overdue shipments: raised by the clock, corrected by late changes, never repeated.

The change messages are made up for the tests. Their shipments set out on
2026-03-30 with two planned days, so they are overdue from 2026-04-02 on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlens import schemas
from freightlens.operators import overdue
from freightlens.operators.changes import first_arrivals
from freightlens.streaming import overdue_alerts
from freightlens.streaming.sources import change_stream
from tests import fixtures
from tests.test_changes import T0, _change

DAY = 24 * 60
DUE = dt.datetime(2026, 4, 2)
STORED = "6,2026-03-31,,3,1,2.1,2.1,In Transit,900.00,100.00,50.00,50.00,50.00,"
STORED_DUE = dt.datetime(2026, 4, 4)  # 2.1 planned days count as three


def _overdue(spark, stored, feed):
    messages = first_arrivals(spark.createDataFrame(feed, schemas.SHIPMENT_CHANGES), overdue.STATE_COLUMNS)
    watched = overdue.watched_shipments(fixtures.shipments_df(spark, fixtures.shipment_rows("\n".join(stored))))
    now = F.lit(messages.agg(F.max("changed_at")).first()[0])
    return sorted(map(tuple, overdue.overdue_shipments(watched, messages, now).collect()))


def test_states_count_only_while_they_last(spark):
    feed = [
        _change(1, "insert", 50, 0, status="In Transit"),              # still on its way
        _change(2, "insert", 51, 0, status="In Transit"),
        _change(3, "update", 51, 16 * 60, status="Delivered"),         # delivered just when it would be overdue
        _change(4, "insert", 52, 3 * DAY, status="In Transit"),        # known only after its planned arrival
        _change(5, "delete", 52, 4 * DAY),
        _change(6, "insert", 53, 0, status="in transit"),              # another status
        _change(7, "update", 54, 10 * DAY, status="In Transit"),       # begins as the feed ends
    ]
    differing = STORED.replace("900.00", "901.00")
    stored = [STORED, STORED, *(row.replace("6,", "7,", 1) for row in (STORED, differing)), STORED.replace("6,", "8,", 1).replace("2.1,2.1", ",2.1")]
    assert _overdue(spark, stored, feed) == [
        (6, 3, STORED_DUE, True), (50, 1, DUE, True), (52, 1, T0 + dt.timedelta(days=3), False),
    ]


def test_alerts_follow_the_clock_and_late_changes(spark, tmp_path):
    root, landing, ckpt = str(tmp_path / "out"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    overdue_alerts.init_alerts(fixtures.shipments_df(spark), root)
    assert overdue_alerts.current_alerts(spark, root).count() == 0
    feed = [
        [_change(1, "insert", 50, 0, status="In Transit"), _change(2, "insert", 51, 5, status="In Transit")],
        [_change(3, "update", 1, 2 * DAY)],                                     # only moves the clock
        [_change(4, "update", 50, 60, received=3 * DAY), _change(5, "update", 51, DAY, status="In Transit")],
        [_change(6, "update", 51, 4 * DAY), _change(2, "insert", 51, 5, received=9 * DAY, status="Delivered")],
    ]
    reported = []
    for i, rows in enumerate(feed, 1):
        spark.createDataFrame(rows, schemas.SHIPMENT_CHANGES).coalesce(1).write.parquet(f"{landing}/{i}")
        query = overdue_alerts.start_alerts(change_stream(spark, landing), root, ckpt)
        query.awaitTermination()
        reported.append(sorted(map(tuple, overdue_alerts.raised_alerts(spark, root, i).collect())))
    assert reported == [
        [],
        [(50, 1, DUE, True, False), (51, 1, DUE, True, False)],
        [(50, 1, DUE, True, True)],                                             # withdrawn; the other is not repeated
        [(6, 3, STORED_DUE, True, False), (51, 1, DUE, False, False)],
    ]
    current = [(6, 3, STORED_DUE, True), (51, 1, DUE, False)]
    assert sorted(map(tuple, overdue_alerts.current_alerts(spark, root).collect())) == current
    # A batch that is replayed after a stop reports the same again.
    again = spark.createDataFrame([feed[-1][0]], schemas.SHIPMENT_CHANGES)
    overdue_alerts.apply_batch(spark, root)(again, 3)
    assert sorted(map(tuple, overdue_alerts.raised_alerts(spark, root, 4).collect())) == reported[-1]


def test_alerts_are_the_same_when_written_in_full_between_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overdue_alerts, "FULL_EVERY", 2)
    test_alerts_follow_the_clock_and_late_changes(spark, tmp_path)
