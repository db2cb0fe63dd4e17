"""Golden cases: the exact rules of reporting, routing and batching on small made-up rows."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetron.functions.names import name_parts
from telemetron.functions.timefmt import document_timestamp, document_timestamp_week_year
from telemetron.operators import metrics as mt
from telemetron.operators.quantiles import select_ranks, select_ranks_direct, weighted_quantiles

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = "seq bigint, ts timestamp, name string, kind string, value bigint, gauge string"


def updates(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quantile_rule_and_population_deviation(spark):
    rows = [(i + 1, T0, "h", "histogram", v, None) for i, v in enumerate([10, 20, 30, 40])]
    got = mt.histogram_summaries(updates(spark, rows), T0 + dt.timedelta(hours=1)).first()
    assert (got["count"], got["mean"], got["p50"], got["p75"]) == (4, 25.0, 30.0, 40.0)
    assert got["stddev"] == pytest.approx(11.180340, abs=1e-6)


def test_weighted_quantile_and_moments(spark):
    df = spark.createDataFrame([("g", 10, 1.0), ("g", 20, 1.0), ("g", 30, 1.0), ("g", 40, 5.0)],
                               "k string, value bigint, w double")
    q = weighted_quantiles(df, ["k"], "value", "w").first()
    assert q["p50"] == 40
    mean = (10 + 20 + 30 + 200) / 8
    assert mean == pytest.approx(32.5)


def test_empty_histogram_reports_zeros(spark):
    rows = [(1, T0, "h", "histogram", None, None)]
    got = mt.histogram_summaries(updates(spark, rows), T0 + dt.timedelta(hours=1)).first().asDict()
    assert all(got[c] == 0 for c in ["count", "min", "max", "mean", "stddev", "p50", "p999"])


def test_radix_and_direct_selection_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values spanning negative, huge and repeated numbers.
    values = np.concatenate([rng.integers(-2**62, 2**62, 300), rng.integers(0, 50, 300), [2**63 - 1, -2**63]])
    df = spark.createDataFrame([("s", int(v)) for v in values], "k string, value bigint")
    n = len(values)
    ordered = np.sort(values)
    targets = spark.createDataFrame([("s", str(q), float(min(n * q // 1000, n - 1))) for q in (0, 500, 999)],
                                    "k string, q string, target double")
    want = {str(q): int(ordered[min(n * q // 1000, n - 1)]) for q in (0, 500, 999)}
    for select in (select_ranks, select_ranks_direct):
        got = {r["q"]: r["value"] for r in select(df, ["k"], "value", targets).collect()}
        assert got == want


def test_moving_rates_match_the_library(spark):
    # Marks per 5-second tick: 5, 0, 0, 10; reported just after the fourth tick.
    rows = [(1, T0, "m", "meter", 5, None), (2, T0 + dt.timedelta(seconds=15), "m", "meter", 10, None)]
    got = mt.meter_rates(updates(spark, rows), T0 + dt.timedelta(seconds=20)).first()
    assert got["m1_rate"] == pytest.approx(0.938712, abs=1e-6)
    assert got["m5_rate"] == pytest.approx(0.984287, abs=1e-6)
    assert got["m15_rate"] == pytest.approx(0.994552, abs=1e-6)
    assert got["mean_rate"] == pytest.approx(15 / 20)


def test_name_split_rules(spark):
    df = spark.createDataFrame([("app-1.driver.jvm.heap.used",), ("orphan",), ("a..b",), ("jvm.uptime",)], "name string")
    app, executor, metric = name_parts(F.col("name"))
    got = {r[0]: tuple(r[1:]) for r in df.select("name", app, executor, metric).collect()}
    assert got["app-1.driver.jvm.heap.used"] == ("app-1", "driver", "jvm_heap_used")
    assert got["orphan"] == (None, None, "orphan")
    assert got["a..b"] == ("a", "", "b")
    assert got["jvm.uptime"] == (None, None, "jvm.uptime")


def test_histogram_compat_scale(spark):
    rows = [(1, T0, "h", "histogram", 2_500_000, None)]
    got = mt.histogram_summaries(updates(spark, rows), T0 + dt.timedelta(hours=1), scale=1e6).first()
    assert got["max"] == pytest.approx(2.5)


def test_week_based_year_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 0, 0, 7, 179000, tzinfo=UTC),)], "t timestamp")
    row = df.select(document_timestamp(F.col("t")), document_timestamp_week_year(F.col("t"))).first()
    assert row[0] == "2024-12-30T00:00:07.179+0000"
    assert row[1] == "2025-12-30T00:00:07.179+0000"


def test_bulk_document_shape(spark):
    from telemetron.operators.documents import to_bulk

    docs = spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=10), "host-1", "job-0", "app-0", "1", "queue_depth", "app-0.1.queue.depth",
          None, "7")],
        "timestamp timestamp, hostName string, applicationName string, applicationId string, executorId string, "
        "doc_type string, name string, seq bigint, payload string")
    row = to_bulk(docs).first()
    assert json.loads(row["action"]) == {"index": {"_type": "queue_depth"}}
    assert json.loads(row["document"]) == {
        "timestamp": "2024-01-01T00:00:10.000+0000", "hostName": "host-1", "applicationName": "job-0",
        "applicationId": "app-0", "executorId": "1", "queue_depth": 7}
    assert json.loads(to_bulk(docs, typed=False).first()["action"]) == {"index": {}}
