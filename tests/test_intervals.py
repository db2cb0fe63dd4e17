"""Intervals against minutes and readings, compared with plain loops over all pairs."""

import json
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from telemetron.operators.intervals import executor_utilisation, job_gauge_peaks, time_in_buckets
from telemetron.plans import jobs
from telemetron.sources import tables


def _ms(time):
    return None if time is None else round(time.timestamp() * 1000)


def _utilisation(docs):
    """Busy and living time of every executor's minutes, millisecond ranges cut one by one."""
    added, removed, tasks, ends = {}, defaultdict(list), defaultdict(list), defaultdict(int)
    for doc in sorted(docs, key=lambda d: d["seq"]):
        key, body, at = (doc["applicationId"], doc["executorId"]), json.loads(doc["payload"]), _ms(doc["timestamp"])
        ends[key[0]] = max(ends[key[0]], at or 0)
        if doc["name"] == "executorAdded":
            added[key] = (min(at, added.get(key, (at,))[0]), body["Executor Info"].get("Total Cores"))
        elif doc["name"] == "executorRemoved":
            removed[key].append(at)
        elif doc["name"] == "taskEnd":
            tasks[key].append((body["Task Info"]["Launch Time"], body["Task Info"]["Finish Time"]))
    found = {}
    for key, (born, cores) in added.items():
        gone = max(removed[key], default=ends[key[0]])
        for minute in range(born // 60_000, (gone - 1) // 60_000 + 1):
            low, high = max(born, minute * 60_000), min(gone, (minute + 1) * 60_000)
            if low < high:
                busy = sum(max(0, min(high, b) - max(low, a)) for a, b in tasks[key])
                found[*key, minute] = (cores, high - low, busy, busy / (cores * (high - low)) if cores else None)
    return found


def _rows(frame):
    return {(r["applicationId"], r["executorId"], _ms(r["minute"]) // 60_000): tuple(r)[3:] for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_utilisation_matches_loops(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = _utilisation(jobs.event_documents(spark, path).collect())
    assert _rows(jobs.executor_utilisation(spark, path)) == want and want


def test_utilisation_of_odd_executors(spark):
    """Events made up for the test: no cores, tasks beyond the life, a second registration, no end."""
    def event(app, executor, name, seq, at, **body):
        return app, executor, name, seq, datetime.fromtimestamp(at, timezone.utc), json.dumps(body)

    def task(start, end):
        return {"Task Info": {"Launch Time": start * 1000, "Finish Time": end * 1000}}

    docs = [event("a", "1", "executorAdded", 1, 30, **{"Executor Info": {"Total Cores": 4}}),
            event("a", "1", "executorAdded", 5, 90, **{"Executor Info": {"Total Cores": 2}}),
            event("a", "1", "taskEnd", 6, 100, **task(10, 100)), event("a", "1", "taskEnd", 7, 100, **task(40, 200)),
            event("a", "1", "executorRemoved", 8, 240), event("a", "2", "executorAdded", 2, 0, **{"Executor Info": {}}),
            event("a", "9", "taskEnd", 3, 50, **task(1, 50)), event("b", "1", "executorAdded", 1, 60, **{"Executor Info": {"Total Cores": 0}})]
    frame = spark.createDataFrame(docs, "applicationId string, executorId string, name string, seq long, timestamp timestamp, payload string")
    got = _rows(executor_utilisation(frame))
    assert got == _utilisation([dict(zip(frame.columns, d)) for d in docs])
    assert sum(busy for (app, executor, _), (_, _, busy, _) in got.items() if (app, executor) == ("a", "1")) == 70_000 + 160_000
    assert executor_utilisation(frame.limit(0)).collect() == []


def test_buckets_share_all_of_an_interval(spark):
    rows = spark.createDataFrame([(0, 10), (9, 31), (5, 5), (7, 3), (None, 4), (10, 20)], "a long, b long")
    got = sorted((r["a"], r["bucket"], r["shared"]) for r in time_in_buckets(rows, "a", "b", 10, "shared").collect())
    assert got == [(0, 0, 10), (9, 0, 1), (9, 10, 10), (9, 20, 10), (9, 30, 1), (10, 10, 10)]


NUMBER = re.compile(r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*", re.ASCII)


def _peaks(outcomes, updates):
    """Every job against every reading."""
    readings = {u["seq"]: u for u in updates if u["kind"] == "gauge" and u["gauge"] and NUMBER.fullmatch(u["gauge"])}
    by_app, found = defaultdict(list), {}
    for update in readings.values():
        if update["name"].count(".") >= 2:
            by_app[update["name"].split(".")[0]].append((update["name"], update["ts"], float(update["gauge"])))
    for job in outcomes:
        own = defaultdict(list)
        for name, at, value in by_app[job["applicationId"]]:
            if job["submitted_at"] and job["submitted_at"] <= at and (job["completed_at"] is None or at <= job["completed_at"]):
                own[name].append((value, at))
        for name, values in own.items():
            peak = max(v for v, _ in values)
            found[job["applicationId"], job["job_id"], name] = (
                name.split(".")[1], len(values), peak, pytest.approx(sum(v for v, _ in values) / len(values)),
                min(at for v, at in values if v == peak))
    return found


def _peak_rows(frame):
    return {(r["applicationId"], r["job_id"], r["name"]): tuple(r)[3:] for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gauge_peaks_match_loops(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = _peaks(jobs.job_outcomes(spark, path).collect(), tables.metric_updates(spark, path).collect())
    assert _peak_rows(jobs.job_gauge_peaks(spark, path)) == want and want


def test_gauge_peaks_at_bucket_borders(spark):
    """Jobs that start and end on, before and after a reading at a minute's border."""
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    times = [start + timedelta(microseconds=m) for m in (0, 1, 59_999_999, 60_000_000, 60_000_001, 119_999_999, 120_000_000, 200_000_000)]
    updates = [(i, at, f"App.{i % 2}.x.y", "gauge", text) for i, (at, text) in enumerate(zip(times, ["5", "-1e1", "7.5", "NaN", "7.5", "3", " 2 ", "\"9\""]))]
    updates += updates[:3] + [(90, times[0], "app.1.x", "gauge", "99"), (91, times[0], "orphan", "gauge", "99"), (92, times[1], "App.1.x.y", "counter", "1")]
    spans = [(a, b) for a in (*times, None) for b in (*times, None)]
    outcomes = [("App", i, a, b) for i, (a, b) in enumerate(spans)]
    readings = spark.createDataFrame(updates, "seq long, ts timestamp, name string, kind string, gauge string")
    frame = spark.createDataFrame(outcomes, "applicationId string, job_id long, submitted_at timestamp, completed_at timestamp")
    want = _peaks(frame.collect(), readings.collect())
    assert _peak_rows(job_gauge_peaks(frame, readings)) == want
    assert job_gauge_peaks(frame, readings.limit(0)).collect() == []
