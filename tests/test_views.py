"""Overviews of stages, applications, hosts and minutes against plain loops."""

import json
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from telemetron.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Event documents in order, with their parsed payload."""
    rows = jobs.event_documents(spark, folder).collect()
    return [(r, json.loads(r["payload"])) for r in sorted(rows, key=lambda r: r["seq"])]


def _ms(time):
    return None if time is None else round(time.timestamp() * 1000)


def _minus(a, b):
    return None if a is None or b is None else _ms(a) - _ms(b)


def test_stage_durations(spark, folder, docs):
    first = defaultdict(dict)
    for row, body in docs:
        if row["name"] in ("stageSubmitted", "stageCompleted"):
            info = body["Stage Info"]
            first[row["applicationId"], info["Stage ID"], info["Stage Attempt ID"]].setdefault(row["name"], (row["timestamp"], info))
    want = {}
    for key, found in first.items():
        (start, sent), (end, done) = (found.get(name, (None, None)) for name in ("stageSubmitted", "stageCompleted"))
        late = (sent is not None and sent.get("Submission Time") is None) or (done is not None and done.get("Completion Time") is None)
        want[key] = (start, end, _minus(end, start), (done or sent).get("Number of Tasks"), late)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.stage_durations(spark, folder).collect()} == want


def test_application_summaries(spark, folder, docs):
    want = {}
    for app in {row["applicationId"] for row, _ in docs}:
        own = [(row, body) for row, body in docs if row["applicationId"] == app]
        start, end = (next((row["timestamp"] for row, _ in own if row["name"] == name), None) for name in ("applicationStart", "applicationEnd"))
        tasks = [body for row, body in own if row["name"] == "taskEnd"]
        metrics = [task.get("Task Metrics") or {} for task in tasks]

        def total(*path):
            found = 0
            for value in metrics:
                for member in path:
                    value = (value or {}).get(member)
                found += value or 0
            return found

        want[app] = (
            own[0][0]["applicationName"], start, end, _minus(end, start),
            len({row["executorId"] for row, _ in own if row["name"] == "executorAdded"}),
            len({body["Job ID"] for row, body in own if row["name"] == "jobStart"}),
            len({body["Job ID"] for row, body in own if row["name"] == "jobEnd" and body["Job Result"]["Result"] != "JobSucceeded"}),
            len(tasks), sum(task["Task End Reason"]["Reason"] != "Success" for task in tasks),
            total("Executor Run Time"), total("JVM GC Time"), total("Disk Bytes Spilled"), total("Input Metrics", "Bytes Read"),
            total("Shuffle Read Metrics", "Remote Bytes Read") + total("Shuffle Read Metrics", "Local Bytes Read"),
            total("Shuffle Write Metrics", "Shuffle Bytes Written"))
    assert {r["applicationId"]: tuple(r)[1:] for r in jobs.application_summaries(spark, folder).collect()} == want


def test_slow_hosts(spark, folder, docs):
    tasks = [(row["hostName"], (row["applicationId"], body["Stage ID"], body["Stage Attempt ID"]), body["Task End Reason"]["Reason"] == "Success",
              body["Task Info"]["Finish Time"] - body["Task Info"]["Launch Time"]) for row, body in docs if row["name"] == "taskEnd"]
    times = defaultdict(list)
    for _, stage, good, ms in tasks:
        if good:
            times[stage].append(ms)
    want = {}
    for host in {task[0] for task in tasks}:
        own = [task for task in tasks if task[0] == host]
        ratios = [ms / np.mean(times[stage]) for _, stage, good, ms in own if good and any(times[stage])]
        want[host] = (len({stage[0] for _, stage, _, _ in own}), len(own), sum(not good for _, _, good, _ in own),
                      pytest.approx(np.mean(ratios)) if ratios else None)
    assert {r["hostName"]: tuple(r)[1:] for r in jobs.slow_hosts(spark, folder).collect()} == want


def test_rollup_by_minute(spark, folder):
    rows = sorted(jobs.read_metric_csv(spark, folder).collect(), key=lambda r: (r["timestamp"], r["line_no"]))
    last, want = defaultdict(int), {}
    minutes = defaultdict(list)
    for row in rows:
        minutes[row["name"], row["timestamp"].replace(second=0)].append(row)
    for (name, minute), own in sorted(minutes.items(), key=lambda item: item[0][1]):
        increase, gauges = None, [None] * 4
        if own[0]["kind"] == "gauge":
            values = []
            for row in own:
                try:
                    values += [v for v in [float(row["gauge"])] if math.isfinite(v)]
                except (TypeError, ValueError):
                    pass
            if values:
                gauges = [min(values), max(values), pytest.approx(np.mean(values)), values[-1]]
        else:
            increase, last[name] = own[-1]["count"] - last[name], own[-1]["count"]
        want[name, minute] = (own[0]["kind"], len(own), increase, *gauges)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.metric_rollup_by_minute(spark, folder).collect()} == want
