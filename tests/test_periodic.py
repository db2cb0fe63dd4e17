"""The periodic replay equals one-off reports at its ticks (quantiles within their rank bound)."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from telemetron.operators.report import metric_report
from telemetron.plans import jobs
from telemetron.sources import tables

UTC = dt.timezone.utc
TICKS = [dt.datetime(2026, 3, 2, 0, 30, 10, tzinfo=UTC), dt.datetime(2026, 3, 2, 3, 0, tzinfo=UTC),
         dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)]
EXACT = ["count", "mean_rate", "m1_rate", "m5_rate", "m15_rate", "min", "max", "mean", "stddev"]
QUANTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p98": 0.98, "p99": 0.99, "p999": 0.999}


@pytest.fixture(scope="module")
def replay(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.periodic_reports(spark, folder).where(
        "timestamp in ('2026-03-02 00:30:10', '2026-03-02 03:00:00', '2026-03-02 06:00:00')").toPandas()
    return folder, rows


def test_ticks_equal_one_off_reports(spark, replay):
    folder, rows = replay
    updates = tables.metric_updates(spark, folder)
    raw = updates.dropDuplicates(["seq"]).toPandas()
    for tick in TICKS:
        naive = pd.Timestamp(tick).tz_convert("UTC").tz_localize(None)
        got = rows[rows["timestamp"] == naive].set_index(["name", "kind"]).sort_index()
        want = metric_report(updates, tick).toPandas().set_index(["name", "kind"]).sort_index()
        assert list(got.index) == list(want.index)
        assert (got["position"].to_numpy() == want["position"].to_numpy()).all()
        assert (got["gauge"].fillna("\0").to_numpy() == want["gauge"].fillna("\0").to_numpy()).all()
        for column in EXACT:
            a, b = got[column].to_numpy(dtype=float), want[column].to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=1e-9, atol=1e-12, equal_nan=True), column
        for (name, kind), row in got.iterrows():
            if kind not in ("histogram", "timer") or row["count"] == 0:
                continue
            scale = 1e6 if kind == "timer" else 1.0
            series = raw[(raw["name"] == name) & (raw["kind"] == kind) & (raw["ts"] < naive)]
            values = np.sort(series["value"].dropna().to_numpy(dtype=float) / scale)
            for label, q in QUANTILES.items():
                v = row[label]
                assert np.isclose(values, v, rtol=1e-12).any(), (name, label)
                below = (values < v - abs(v) * 1e-12).mean()
                at_most = (values <= v + abs(v) * 1e-12).mean()
                assert below <= q + 0.05 and at_most >= q - 0.05, (name, label, below, at_most)
    assert not math.isnan(rows["count"].sum())
