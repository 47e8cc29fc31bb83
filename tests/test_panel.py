"""The fundamentals panel doesn't look ahead, and explained variance is shared by its laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickmeter.operators import fundamentals as FU
from tickmeter.operators.panel import fundamentals_panel
from tickmeter.plans import fundamentals as plans
from tickmeter.sources import load_table


def test_later_bars_reports_and_restatements_change_nothing(spark, sf_dir):
    bars, financials, earnings = (load_table(spark, sf_dir, t) for t in ("price_bars", "financials", "earnings"))
    whole = {(r.symbol, r.quarter): r for r in plans.fundamentals_panel(spark, sf_dir).collect()}
    cut = "2015-06-30"
    restated = financials.withColumns({"retrieved_at": F.col("retrieved_at") + F.expr("INTERVAL 5 YEARS"), "value": F.lit("7")})
    early = fundamentals_panel(FU.closing_bars(bars, cut, by_symbol=True), financials.unionByName(restated),
                               earnings.where((F.col("reportedDate") < cut) | F.col("reportedDate").isNull())).collect()
    assert early and all(r == whole[r.symbol, r.quarter] for r in early)
    assert any(r.eps is not None for r in early)
    features = {r.symbol: r for r in FU.fundamentals_features(bars, financials, earnings, cut).collect()}
    last = {r.symbol: r for r in sorted(early, key=lambda r: r.quarter)}
    for symbol, r in last.items():
        for c in ("last_close", *[f"growth_{h}" for h in FU.HORIZONS]):
            assert r[c] == pytest.approx(features[symbol][c], rel=1e-9, abs=1e-12)


def _explained(rows, label, own):
    x = np.column_stack([np.ones(len(rows)), rows[:, own]])
    left = label - x @ np.linalg.lstsq(x, label, rcond=None)[0]
    return 1 - (left @ left) / ((label - label.mean()) ** 2).sum()


def test_shares_follow_their_laws(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 4))
    x[:, 1] += x[:, 0]
    label = x @ [1.0, 2.0, 0.0, -1.0] + rng.normal(size=80)
    rows = np.column_stack([x, x[:, 0] * -1e6, np.full(80, 3.0), label])
    names = ["a", "b", "c", "d", "copy", "constant"]
    frame = spark.createDataFrame([tuple(map(float, r)) for r in rows] + [(None, *[1.0] * 6)], [*names, "last_close"])
    got = {r.feature: r for r in FU.price_driver_shares(spark, frame, feature_cols=names).collect()}
    assert got["a"].n_rows == 80 and got["a"].r_squared == pytest.approx(_explained(rows, label, [0, 1, 2, 3]))
    assert sum(r.share for r in got.values()) == pytest.approx(got["a"].r_squared)
    assert got["a"].share == pytest.approx(got["copy"].share) and got["constant"].share == 0
    # Two features: the mean over both orders.
    two = {r.feature: r.share for r in FU.price_driver_shares(spark, frame, feature_cols=["a", "b"]).collect()}
    alone, other, both = (_explained(rows, label, own) for own in ([0], [1], [0, 1]))
    assert two["a"] == pytest.approx((alone + both - other) / 2)
    assert FU.price_driver_shares(spark, frame.limit(11), feature_cols=names).isEmpty()
    assert FU.price_driver_shares(spark, frame, label="constant", feature_cols=["a"]).isEmpty()
