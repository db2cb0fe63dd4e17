"""Costs, stragglers, idle time and the state of failed tasks' executors against plain loops."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import mean

import pytest

from telemetron.operators.costs import application_run_trend
from telemetron.operators.intervals import uncovered_time
from telemetron.plans import jobs

_WORK = {"input": [("Input Metrics", "Bytes Read")],
         "shuffled": [("Shuffle Read Metrics", "Remote Bytes Read"), ("Shuffle Read Metrics", "Local Bytes Read")]}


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


def _work(task, *paths):
    metrics = task.get("Task Metrics") or {}
    return sum((metrics.get(group) or {}).get(member) or 0 for group, member in paths)


def test_stage_task_skew(spark, folder, docs):
    stages = defaultdict(list)
    for row, task in docs:
        info = task.get("Task Info") or {}
        if row["name"] == "taskEnd" and task["Task End Reason"]["Reason"] == "Success" and None not in (info.get("Finish Time"), info.get("Launch Time")):
            stages[row["applicationId"], task["Stage ID"], task["Stage Attempt ID"]].append(
                (info["Finish Time"] - info["Launch Time"], -row["seq"], info["Task ID"], row["hostName"], _work(task, *_WORK["input"], *_WORK["shuffled"])))
    want = {}
    for stage, tasks in stages.items():
        ms, _, task, host, size = max(tasks)
        usual, data = (sorted(t[k] for t in tasks)[len(tasks) // 2] for k in (0, 4))
        want[stage] = (len(tasks), usual, data, task, host, ms, size, ms / usual if usual else None, size / data if data else None)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.stage_task_skew(spark, folder).collect()} == want


def test_sql_query_costs(spark, folder):
    apps = {r["log_id"]: r["applicationId"] for r in jobs.build_app_context(spark, folder).collect()}
    events = [(apps[r["log_id"]], r["event_type"].rsplit(".", 1)[-1], json.loads(r["payload"]))
              for r in sorted(jobs.read_event_log(spark, folder).collect(), key=lambda r: r["seq"])]
    starts, ends, of_stage, of_job, sums = {}, {}, {}, defaultdict(set), defaultdict(lambda: [0] * 8)
    for app, kind, event in events:
        query = (event.get("Properties") or {}).get("spark.sql.execution.id")
        if kind == "SparkListenerSQLExecutionStart":
            starts.setdefault((app, event["executionId"]), event)
        elif kind.endswith("SQLExecutionEnd"):
            ends.setdefault((app, event["executionId"]), event)
        elif kind == "SparkListenerJobStart":
            of_job[app, query].add(event["Job ID"])
        elif kind == "SparkListenerStageSubmitted":
            of_stage.setdefault((app, event["Stage Info"]["Stage ID"], event["Stage Info"]["Stage Attempt ID"]), query)
    for app, kind, event in events:
        if kind == "SparkListenerTaskEnd":
            metrics = event.get("Task Metrics") or {}
            found = [1, event["Task End Reason"]["Reason"] != "Success", *(metrics.get(m) or 0 for m in ("Executor Run Time", "JVM GC Time", "Disk Bytes Spilled")),
                     _work(event, *_WORK["input"]), _work(event, *_WORK["shuffled"]), _work(event, ("Shuffle Write Metrics", "Shuffle Bytes Written"))]
            key = app, of_stage.get((app, event["Stage ID"], event["Stage Attempt ID"]))
            sums[key] = [a + b for a, b in zip(sums[key], found)]
    want = {}
    for (app, number), start in starts.items():
        end = ends.get((app, number), {}).get("time")
        want[app, number] = (start["description"], start["time"], end, None if end is None else end - start["time"],
                             len(of_job[app, str(number)]), *sums[app, str(number)])
    got = {tuple(r)[:2]: (r[2], _ms(r[3]), _ms(r[4]), *tuple(r)[5:]) for r in jobs.sql_query_costs(spark, folder).collect()}
    assert want and got == want


def test_application_time_split(spark, folder, docs):
    """Every instant at which anything starts or ends parts an application's life; each part is looked at by itself."""
    runs = defaultdict(list)
    for r in jobs.job_outcomes(spark, folder).collect():
        runs[r["applicationId"]].append((_ms(r["submitted_at"]), _ms(r["completed_at"])))
    want = {}
    for app in {row["applicationId"] for row, _ in docs}:
        own = [(row, body) for row, body in docs if row["applicationId"] == app]
        born = next((_ms(row["timestamp"]) for row, _ in own if row["name"] == "applicationStart"), None)
        if born is None:
            continue
        gone = max(_ms(row["timestamp"]) for row, _ in own if row["timestamp"])
        tasks = [(body["Task Info"]["Launch Time"], body["Task Info"]["Finish Time"]) for row, body in own if row["name"] == "taskEnd"]
        waits = [(a, gone if b is None else b) for a, b in runs[app] if a is not None]
        changes = sorted({born, gone} | {t for span in tasks + waits for t in span if born < t < gone})
        parts = {"busy": 0, "waiting": 0, "driver": 0}
        longest, since = (0, None), None
        for a, b in zip(changes, changes[1:]):
            state = "busy" if any(x <= a and b <= y for x, y in tasks) else "waiting" if any(x <= a and b <= y for x, y in waits) else "driver"
            parts[state] += b - a
            since = None if state != "driver" else a if since is None else since
            if since is not None and b - since > longest[0]:
                longest = b - since, since
        want[app] = (born, gone - born, *parts.values(), *longest)
    got = {r[0]: (_ms(r[1]), *tuple(r)[2:7], _ms(r[7])) for r in jobs.application_time_split(spark, folder).collect()}
    assert got == want
    assert all(sum(row[2:5]) == row[1] for row in got.values())


def test_gaps_between_intervals(spark):
    """Nested, touching, repeated and empty intervals; groups do not mix."""
    spans = [("a", 0, 10), ("a", 2, 3), ("a", 10, 12), ("a", 15, 15), ("a", 20, 30), ("a", 20, 22), ("b", 5, 6), ("b", 5_000_000, 5_000_001)]
    rows = spark.createDataFrame(spans, "g string, s long, e long")
    assert sorted(map(tuple, uncovered_time(rows, ["g"], "s", "e").collect())) == [
        ("a", 12, 15), ("a", 15, 20), ("b", 6, 5_000_000)]


def test_task_failure_context(spark, folder, docs):
    gauges = defaultdict(dict)
    for r in spark.read.parquet(os.path.join(folder, "metric_updates.parquet")).where("kind = 'gauge'").collect():
        parts = r["name"].split(".", 2)
        if len(parts) == 3:
            gauges[parts[0], parts[1]].setdefault(r["name"], set()).add((r["ts"], r["seq"], r["gauge"]))
    want = set()
    for row, body in docs:
        if row["name"] != "taskEnd" or body["Task End Reason"]["Reason"] == "Success":
            continue
        head = (row["applicationId"], row["seq"], row["executorId"], row["timestamp"], body["Task End Reason"]["Reason"])
        found = set()
        for name, readings in gauges[row["applicationId"], row["executorId"]].items():
            before = [r for r in readings if row["timestamp"] and r[0] <= row["timestamp"]]
            if before:
                at, _, value = max(before, key=lambda r: r[:2])
                found.add((*head, name, at, value, (row["timestamp"] - at).total_seconds()))
        want |= found or {(*head, None, None, None, None)}
    rows = [tuple(r) for r in jobs.task_failure_context(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_application_run_trend(spark):
    """Rows made up for the test: two names, one of them null, a tie in time and an unfinished run."""
    day = datetime(2026, 3, 1, tzinfo=timezone.utc)
    runs = [("n", "c", 2, 300, 0), ("n", "a", 0, 100, 0), ("n", "b", 0, 200, 40), ("n", "open", 1, None, 9),
            (None, "x", 0, 0, 5), (None, "y", 1, 50, 10)]
    rows = spark.createDataFrame([(n, a, day + timedelta(days=d), ms, work) for n, a, d, ms, work in runs],
                                 "applicationName string, applicationId string, started_at timestamp, duration_ms long, run_ms long")
    got = {r["applicationId"]: (r["run"], r["usual_duration_ms"], r["slowdown"], r["usual_run_ms"], r["work_growth"])
           for r in application_run_trend(rows).collect()}
    assert got == {"a": (1, None, None, None, None), "b": (2, 100, 2, 0, None), "c": (3, 150, 2, 20, 0),
                   "x": (1, None, None, None, None), "y": (2, 0, None, 5, 2)}


def test_hourly_reports_equal_reports_of_each_hour(spark, folder):
    """Each hour's rows are those of a report that sees nothing but the hour's updates."""
    from telemetron.operators.report import metric_report, report_over_window

    updates = spark.read.parquet(os.path.join(folder, "metric_updates.parquet"))
    got = defaultdict(dict)
    for row in jobs.report_over_window(spark, folder).collect():
        got[row["window_start"]][row["name"], row["kind"]] = tuple(row)[1:]
    hours = {r["ts"].replace(minute=0, second=0, microsecond=0) for r in updates.select("ts").distinct().collect()}
    assert set(got) == hours
    for start in sorted(hours)[:2]:
        end = start + timedelta(hours=1)
        first, last = (t.astimezone(timezone.utc) for t in (start, end))
        want = {(r["name"], r["kind"]): tuple(r) for r in metric_report(updates.where((updates.ts >= first) & (updates.ts < last)), last).collect()}
        one = {(r["name"], r["kind"]): tuple(r)[1:] for r in report_over_window(updates, first, last).collect()}
        assert set(got[start]) == set(want) == set(one)
        for key, row in want.items():
            for other in (got[start][key], one[key]):
                assert other[:6] == row[:6]
                assert other[6:] == tuple(None if v is None else pytest.approx(v, rel=1e-9) for v in row[6:])
    totals = [sum(row[5] or 0 for rows in got.values() for (_, kind), row in rows.items() if kind == k) for k in ("counter", "timer")]
    whole = jobs.metric_report(spark, folder).groupBy("kind").sum("count").collect()
    assert totals == [next((r[1] for r in whole if r["kind"] == k), 0) for k in ("counter", "timer")]


def test_report_under_own_settings(spark, folder):
    """Other settings change the time member, rates and timer durations, and nothing else."""
    def bodies(rows):
        found = {}
        for row in rows.collect():
            lines = row["body"].splitlines()
            assert len(lines) == 2 * row["docs"]
            for action, line in zip(lines[::2], lines[1::2]):
                found[row["applicationId"], row["executorId"], json.loads(action)["index"]["_type"]] = row["endpoint"], json.loads(line)
        return found

    plain, own = bodies(jobs.configured_report_to_bulk_files(spark, folder)), bodies(jobs.telemetry_report_to_bulk_files(spark, folder))
    assert len(plain) == len(own) and {e for e, _ in plain.values()} == {"spark/_bulk"} and {e for e, _ in own.values()} == {"telemetry/_bulk"}
    for (app, executor, key), (_, document) in plain.items():
        other = own[app, executor, "timestamp" if key == "metric_timestamp" else key][1]
        assert other["reportedAt"] == document["timestamp"]
        value, scaled = document[key], other["timestamp" if key == "metric_timestamp" else key]
        if isinstance(value, dict) and len(value) > 12:  # timers have rates and durations
            for name, number in value.items():
                factor = 1 if name == "count" else 60 if "rate" in name else 1000
                assert scaled[name] == pytest.approx(number * factor, rel=1e-9)
        elif isinstance(value, dict) and any("rate" in name for name in value):
            assert all(scaled[n] == pytest.approx(v * (60 if "rate" in n else 1), rel=1e-9) for n, v in value.items())
        else:
            assert scaled == value


def test_report_window_needs_both_ends(spark, folder):
    with pytest.raises(ValueError):
        jobs.report_over_window(spark, folder, start="2026-03-02T00:00:00Z")
