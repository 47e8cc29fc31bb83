"""Growth of issuers and securities that move together, against plain loops."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tickmeter.operators import peers
from tickmeter.operators.listing import issuer_growth


def test_issuers_of_one_symbol_stay_apart(spark):
    day = datetime.date(2020, 1, 1)
    closes = spark.createDataFrame([("A", day + datetime.timedelta(k), float(k)) for k in range(10)], "ticker string, date date, close double")
    rows = [("A", "old", "Delisted", "null", "2020-01-04"), ("A", "new", "Active", "2020-01-06", "null"),
            ("A", "new", "Active", "2020-01-06", "null"), (None, "none", "Active", None, None), ("B", "b", "Active", "2020-01-01", "null")]
    listing = spark.createDataFrame(rows, "symbol string, name string, status string, ipoDate string, delistingDate string")
    got = sorted((r.name, r.n_days, r.first_close, r.last_close, r.growth) for r in issuer_growth(listing, closes).collect())
    assert got == [("b", 0, None, None, None), ("new", 5, 5.0, 9.0, 9 / 5 - 1), ("new", 5, 5.0, 9.0, 9 / 5 - 1),
                   ("none", 0, None, None, None), ("old", 4, 0.0, 3.0, None)]


@pytest.mark.parametrize("block", [3, 256])
def test_peers_match_numpy(spark, monkeypatch, block):
    """Series with gaps, a copy, a constant growth and a short history."""
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", block)
    rng = np.random.default_rng(2)
    day, series = datetime.date(2020, 1, 1), {}
    market = rng.normal(0, 0.02, 200)
    for k in range(12):
        values = 50 * np.cumprod(1 + market * rng.uniform(-1, 1) + rng.normal(0, 0.01, 200))
        kept = np.flatnonzero(rng.random(200) < 0.97)[: 40 if k == 11 else 200]
        series[f"S{k:02d}"] = {int(d): float(values[d]) for d in kept}
    series["copy"] = dict(series["S03"])
    series["doubling"] = {d: 2.0**d for d in range(200)}
    series["flat"] = dict.fromkeys(range(200), 4.0)
    rows = [(s, day + datetime.timedelta(d), v) for s, own in series.items() for d, v in own.items()]
    growth = {}
    for s, own in series.items():
        days = sorted(own)
        growth[s] = {(b, a): own[b] / own[a] - 1 for a, b in zip(days, days[1:], strict=False)}
    want = []
    for a in sorted(series):
        found = []
        for b in series:
            both = sorted(set(growth[a]) & set(growth[b]))
            x, y = ([growth[s][d] for d in both] for s in (a, b))
            if a != b and len(both) >= 60 and np.ptp(x) > 0 and np.ptp(y) > 0:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), b, len(both)))
        want += [(a, k + 1, b, n, -r) for k, (r, b, n) in enumerate(sorted(found)[:5])]
    frame = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = [(r.symbol, r["rank"], r.peer, r.n_days, r.correlation) for r in peers.price_peers(frame, len(series)).orderBy("symbol", "rank").collect()]
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], atol=2e-9)
    assert peers.price_peers(frame.limit(0), 0).isEmpty()
