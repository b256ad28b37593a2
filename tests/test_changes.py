"""Merging the change feed: winners, idempotence, late and resent messages.

The change messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from freightlens import schemas
from freightlens.operators import changes
from tests import fixtures

T0 = dt.datetime(2026, 4, 1, 8, 0, 0)


def _change(cid, op, sid, minutes, received=0, status="Delivered", revenue="10.00"):
    at = T0 + dt.timedelta(minutes=minutes)
    image = [None] * 13 if op == "delete" else [
        dt.date(2026, 3, 30), None, 1, 1, D("2.0"), D("2.0"), status, D("1.00"), D(revenue), D("1.00"),
        D(revenue) - D("1.00"), D("10.00"), 1,
    ]
    return (cid, op, at, at + dt.timedelta(minutes=received), sid, *image, "scanner", None)


def _df(spark, rows):
    return spark.createDataFrame(rows, schemas.SHIPMENT_CHANGES)


def _fact(df):
    return sorted((r["shipment_id"], r["delivery_status"], r["freight_revenue_inr"]) for r in df.collect())


def test_latest_image_wins_deletes_remove_and_inserts_add(spark):
    snap = fixtures.shipments_df(spark)
    feed = _df(spark, [
        _change(10, "update", 1, 5, status="Delayed", revenue="20.00"),
        _change(11, "update", 1, 3, status="Returned"),          # older than 10: loses
        _change(12, "delete", 2, 1),
        _change(13, "insert", 100, 2, status="In Transit"),
        _change(14, "update", 101, 2),                          # unknown id: inserted
        _change(15, "update", 3, 7), _change(16, "update", 3, 7, status="Delayed"),  # same instant: id 16 wins
        _change(10, "update", 1, 5, received=600, status="Delayed", revenue="20.00"),  # resent
    ])
    got = {sid: (st, rev) for sid, st, rev in _fact(changes.apply_changes(snap, feed))}
    assert got[1] == ("Delayed", D("20.00"))
    assert 2 not in got
    assert got[3][0] == "Delayed"
    assert got[100][0] == "In Transit" and 101 in got
    assert got[4][0] == "Cancelled"


def test_repeated_snapshot_rows_stay_until_changed(spark):
    rows = fixtures.shipment_rows()
    snap = fixtures.shipments_df(spark, rows + [rows[0], rows[4]])
    feed = _df(spark, [_change(20, "update", 5, 1, status="Delayed")])
    got = [sid for sid, _, _ in _fact(changes.apply_changes(snap, feed))]
    assert got.count(1) == 2 and got.count(5) == 1


def test_versioned_merge_is_idempotent_and_late_changes_lose(spark, tmp_path):
    root = str(tmp_path / "fact")
    snap = fixtures.shipments_df(spark)
    changes.write_version(changes.versioned_snapshot(snap), root, 0)
    first = _df(spark, [_change(30, "update", 1, 10, status="Delayed"), _change(31, "delete", 2, 10)])
    changes.write_version(changes.merge_changes(changes.read_version(spark, root, 0), first), root, 1)
    v1 = _fact(changes.visible(changes.read_version(spark, root, 1)))
    # The same changes again leave the table unchanged.
    changes.write_version(changes.merge_changes(changes.read_version(spark, root, 1), first), root, 2)
    assert _fact(changes.visible(changes.read_version(spark, root, 2))) == v1
    # Older changes arriving late neither overwrite an image nor resurrect a delete.
    late = _df(spark, [_change(5, "update", 1, 1, status="Returned"), _change(6, "update", 2, 1)])
    changes.write_version(changes.merge_changes(changes.read_version(spark, root, 2), late), root, 3)
    v3 = {sid: st for sid, st, _ in _fact(changes.visible(changes.read_version(spark, root, 3)))}
    assert v3[1] == "Delayed" and 2 not in v3
    # The merged table equals merging everything at once.
    everything = first.unionByName(late)
    assert _fact(changes.visible(changes.read_version(spark, root, 3))) == _fact(
        changes.apply_changes(snap, everything))


def test_fact_as_of_bounds(spark):
    snap = fixtures.shipments_df(spark)
    feed = _df(spark, [_change(40, "update", 1, 10, status="Delayed"), _change(41, "delete", 2, 20)])
    before = changes.fact_as_of(snap, feed, "2026-04-01 07:00:00")
    assert _fact(before) == _fact(snap)
    middle = {sid: st for sid, st, _ in _fact(changes.fact_as_of(snap, feed, "2026-04-01 08:15:00"))}
    assert middle[1] == "Delayed" and 2 in middle
    assert _fact(changes.fact_as_of(snap, feed, "2027-01-01 00:00:00")) == _fact(changes.apply_changes(snap, feed))


def test_status_history_intervals(spark):
    feed = _df(spark, [
        _change(50, "insert", 9, 0, status="In Transit"),
        _change(52, "update", 9, 30, status="Delayed"),
        _change(51, "update", 9, 30, received=5, status="Delivered"),
        _change(53, "delete", 9, 60),
        _change(51, "update", 9, 30, received=90, status="Delivered"),
    ])
    got = [tuple(r) for r in changes.status_history(feed).orderBy("valid_from", "change_id").collect()]
    def t(m):
        return T0 + dt.timedelta(minutes=m)

    assert got == [
        (9, 50, "insert", "In Transit", t(0), t(30), False),
        (9, 51, "update", "Delivered", t(30), t(30), False),
        (9, 52, "update", "Delayed", t(30), t(60), False),
        (9, 53, "delete", None, t(60), None, False),
    ]


def test_dedupe_and_audit(spark):
    rows = fixtures.shipment_rows()
    conflicting = list(rows[1])
    conflicting[7] = "Delivered"
    snap = fixtures.shipments_df(spark, rows + [rows[0], tuple(conflicting), (None,) + rows[2][1:]])
    kept = sorted(r["shipment_id"] for r in changes.dedupe_shipments(snap).collect())
    assert kept == [1, 3, 4, 5, 6]
    bad = list(rows[0])
    bad[11] = D("49.00")
    audit = {r["shipment_id"]: r["rules"] for r in changes.stored_value_audit(
        fixtures.shipments_df(spark, [tuple(bad)] + rows[1:])).collect()}
    assert audit == {1: ["margin_mismatch", "profit_mismatch"]}
    overdue = list(rows[5])
    overdue[1] = dt.date(2026, 3, 20)
    audit = {r["shipment_id"]: r["rules"] for r in changes.stored_value_audit(
        fixtures.shipments_df(spark, rows[:5] + [tuple(overdue)])).collect()}
    assert audit == {6: ["overdue_in_transit"]}


def test_status_history_for_a_shipment_with_a_long_history(spark):
    # One shipment with many changes (several share an instant), beside a short one.
    rows = [_change(1000 + i, "update", 77, i // 3, status="In Transit") for i in range(600)]
    rows += [_change(5000, "insert", 78, 0), _change(5001, "delete", 78, 1)]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = changes.status_history(_df(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    order = sorted((r[2], r[0]) for r in rows if r[4] == 77)
    expected_next = {cid: (order[i + 1][0] if i + 1 < len(order) else None)
                     for i, (_, cid) in enumerate(order)}
    long = {r["change_id"]: r for r in got if r["shipment_id"] == 77}
    assert len(long) == 600
    for cid, r in long.items():
        assert r["valid_to"] == expected_next[cid], cid
    assert [cid for cid, r in long.items() if r["is_current"]] == [order[-1][1]]
    short = {r["change_id"]: (r["valid_to"], r["is_current"]) for r in got if r["shipment_id"] == 78}
    assert short == {5000: (T0 + dt.timedelta(minutes=1), False), 5001: (None, False)}


def test_versions_carry_over_between_runs(spark, tmp_path):
    root, snap = str(tmp_path / "fact"), fixtures.shipments_df(spark)
    newer = _df(spark, [_change(10, "update", 1, 60, status="Delayed"), _change(11, "delete", 2, 60)])
    older = _df(spark, [_change(8, "update", 1, 5, status="Returned"), _change(9, "update", 2, 5)])
    assert changes.apply_to_latest(spark, root, snap, newer) == 1
    first = sorted(map(str, changes.visible(changes.read_version(spark, root, 1)).collect()))
    assert changes.apply_to_latest(spark, root, snap, older) == 2
    assert sorted(map(str, changes.visible(changes.read_version(spark, root, 2)).collect())) == first


def test_later_copy_that_differs_has_no_effect_in_a_later_run(spark, tmp_path):
    root, snap = str(tmp_path / "fact"), fixtures.shipments_df(spark)
    changes.apply_to_latest(spark, root, snap, _df(spark, [_change(70, "update", 1, 10, status="Delayed")]))
    first = _fact(changes.visible(changes.read_version(spark, root, 1)))
    other = [_change(70, "update", 1, 50, received=60, status="Returned"), _change(70, "delete", 3, 50, received=60)]
    changes.apply_to_latest(spark, root, snap, _df(spark, other))
    assert _fact(changes.visible(changes.read_version(spark, root, 2))) == first


def test_copies_received_together_are_compared_in_table_order(spark):
    feed = _df(spark, [_change(80, "update", 9, 20), _change(80, "insert", 50, 20), _change(80, "insert", 10, 20)])
    # Equal received_at: the op comes before the shipment id.
    (kept,) = changes.first_arrivals(feed, ("shipment_id", "op")).collect()
    assert tuple(kept) == (80, 10, "insert")
    assert changes.copy_order(("op",)) == ["received_at", "op"]
