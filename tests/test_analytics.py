"""Approximate aggregates and learned analytics meet their stated error bounds.

Each result is checked against an exact, brute-force answer computed with
DuckDB over the same tables.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from freightlens import jobs
from tests.oracle import duck


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_transit_percentiles_within_rank_error(spark, folder):
    got = {r["warehouse_id"]: r for r in jobs.approx_transit_percentiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(
        "SELECT warehouse_id, list(actual_transit_days ORDER BY actual_transit_days) FROM shipments "
        "WHERE delivery_status IN ('Delivered', 'Delayed') AND actual_transit_days IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for wid, values in rows:
        n = len(values)
        assert got[wid]["n_rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[wid][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (wid, name, v)
            target = math.ceil(q * n)
            assert ranks[0] <= target + 0.01 * n and ranks[-1] >= target - 0.01 * n


def test_distinct_customers_within_five_percent(spark, folder):
    got = {r["month"]: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT strftime(shipment_date, '%Y-%m'), count(*), count(DISTINCT customer_id) FROM shipments "
        "WHERE customer_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, n, d in exact:
        assert got[month]["shipments"] == n
        assert abs(got[month]["distinct_customers"] - d) <= 0.05 * d


def test_heavy_customers(spark, folder):
    got = {r["customer_id"]: r["share"] for r in jobs.approx_heavy_customers(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT customer_id, count(*) / (SELECT count(*) FROM shipments WHERE customer_id IS NOT NULL) "
        "FROM shipments WHERE customer_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    for cid, share in exact.items():
        if share >= 0.01:
            assert cid in got
        if share < 0.009:
            assert cid not in got
    for cid, share in got.items():
        assert abs(share - exact[cid]) <= 0.001


def test_customer_clusters_are_a_fixed_point(spark, folder):
    got = {r["customer_id"]: r["cluster"] for r in jobs.customer_clusters(spark, folder).collect()}
    feats = duck(folder).execute(
        "SELECT customer_id, ln(1 + count(*)), ln(1 + coalesce(sum(freight_revenue_inr), 0)), "
        "count(*) FILTER (WHERE delivery_status = 'Delayed') / count(*), "
        "coalesce(avg(profit_margin_pct) / 100, 0) FROM shipments WHERE customer_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in feats}
    ids = [r[0] for r in feats]
    x = np.array([[float(v) for v in r[1:]] for r in feats])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = np.array([got[i] for i in ids])
    assert set(labels) == {0, 1, 2, 3}
    centres = np.array([z[labels == k].mean(axis=0) for k in range(4)])
    d = np.sqrt(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(ids)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    s_all = np.array(scores)
    order = s_all.argsort()
    ranks = np.empty(len(s_all))
    ranks[order] = np.arange(1, len(s_all) + 1)
    for v in np.unique(s_all):
        idx = s_all == v
        ranks[idx] = ranks[idx].mean()
    r_pos = ranks[np.array(labels, dtype=bool)].sum()
    return (r_pos - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["medium"])
def test_delay_risk_auc(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = jobs.delay_risk_model(spark, folder).collect()
    truth = duck(folder).execute(
        "SELECT shipment_id, delivery_status = 'Delayed' FROM shipments "
        "WHERE delivery_status IN ('Delivered', 'Delayed') AND shipment_date >= DATE '2026-01-01'"
    ).fetchall()
    assert len(got) == len(truth)
    labels_by_id = {}
    for sid, y in truth:
        labels_by_id.setdefault(sid, []).append(y)
    scores, labels = [], []
    for r in got:
        assert 0.0 <= r["delay_probability"] <= 1.0
        scores.append(r["delay_probability"])
        labels.append(labels_by_id[r["shipment_id"]].pop())
    assert _auc(scores, labels) >= 0.60


@pytest.mark.parametrize("scale", ["medium"])
def test_transit_time_mae(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {}
    for r in jobs.transit_time_model(spark, folder).collect():
        got.setdefault(r["shipment_id"], []).append(r["predicted_days"])
    con = duck(folder)
    base = con.execute(
        "SELECT avg(actual_transit_days) FROM shipments WHERE delivery_status IN ('Delivered', 'Delayed') "
        "AND actual_transit_days IS NOT NULL AND shipment_date < DATE '2026-01-01'"
    ).fetchone()[0]
    rows = con.execute(
        "SELECT shipment_id, actual_transit_days FROM shipments WHERE delivery_status IN ('Delivered', 'Delayed') "
        "AND actual_transit_days IS NOT NULL AND shipment_date >= DATE '2026-01-01'"
    ).fetchall()
    assert sum(len(v) for v in got.values()) == len(rows)
    err = model_err = 0.0
    for sid, actual in rows:
        err += abs(float(actual) - float(base))
        model_err += abs(float(actual) - got[sid].pop())
    assert model_err <= 0.8 * err


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_revenue_forecast_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["month"]: r["forecast_revenue"] for r in jobs.revenue_forecast(spark, folder).collect()}
    actual = dict(duck(folder).execute(
        "SELECT strftime(shipment_date, '%Y-%m'), sum(freight_revenue_inr) FROM shipments "
        "WHERE delivery_status IS NOT NULL AND delivery_status <> 'Cancelled' "
        "AND shipment_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY 1"
    ).fetchall())
    assert sorted(got) == ["2026-01", "2026-02", "2026-03"]
    mape = sum(abs(got[m] - float(actual[m])) / float(actual[m]) for m in got) / 3
    assert mape <= 0.15


def test_change_latency_percentiles_within_rank_error(spark, folder):
    got = {(r["source"], r["day"]): r for r in jobs.change_latency_by_source(spark, folder).collect()}
    rows = duck(folder).execute(
        "WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) rn "
        "FROM shipment_changes) WHERE rn = 1) "
        "SELECT source, CAST(changed_at AT TIME ZONE 'UTC' AS DATE), "
        "list((epoch_us(received_at) - epoch_us(changed_at)) / 60000000.0 ORDER BY 1) FROM f GROUP BY 1, 2"
    ).fetchall()
    assert set(got) == {(s, d) for s, d, _ in rows}
    for source, day, lags in rows:
        lags = sorted(lags)
        n = len(lags)
        r = got[(source, day)]
        assert r["changes"] == n and abs(r["max_latency_min"] - lags[-1]) < 1e-6
        for q, name in ((0.5, "p50_latency_min"), (0.9, "p90_latency_min")):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - r[name]) < 1e-6]
            target = math.ceil(q * n)
            assert ranks and ranks[0] <= target + 0.01 * n + 1 and ranks[-1] >= target - 0.01 * n - 1
