"""Jobs without reference SQL, checked against brute-force versions and round trips (sf0.001)."""

import glob
import json
import os
import tempfile
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from telemetron.operators.documents import _walk
from telemetron.plans import jobs
from telemetron.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_properties_removed_only_where_documented(spark, folder):
    raw = {(r["log_id"], r["seq"]): r for r in jobs.select_events(spark, folder).collect()}
    for row in jobs.drop_event_properties(spark, folder).collect():
        before = json.loads(raw[(row["log_id"], row["seq"])]["payload"])
        after = json.loads(row["payload"])
        if row["event_type"] in ("SparkListenerJobStart", "SparkListenerStageSubmitted"):
            before.pop("Properties", None)
        assert after == before


def _reference_batches(docs, max_docs=1000, max_age_ms=30000):
    """Row-by-row cutting, exactly as the rules read."""
    out = {}
    by_app = {}
    for d in docs:
        by_app.setdefault(d["applicationId"], []).append(d)
    for app, rows in by_app.items():
        rows.sort(key=lambda d: d["seq"])
        latest, batch, size, opened = None, 0, 0, None
        for d in rows:
            ts = d["timestamp"]
            if ts is not None:
                ms = ts.timestamp() * 1000
                latest = ms if latest is None else max(latest, ms)
            if size == 0:
                opened = latest
            out[(app, d["seq"])] = (batch, size)
            size += 1
            late = opened is not None and latest is not None and latest > opened + max_age_ms
            if size == max_docs or late or d["name"] == "applicationEnd":
                batch, size = batch + 1, 0
    return out


def test_batches_match_row_by_row_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = jobs.event_documents(spark, folder).select("applicationId", "seq", "name", "timestamp").collect()
    want = _reference_batches(docs)
    got = {(r["applicationId"], r["seq"]): (r["batch"], r["position"]) for r in jobs.assign_batches(spark, folder).collect()}
    assert got == want
    want = _reference_batches(docs, max_docs=1002)
    got = {(r["applicationId"], r["seq"]): (r["batch"], r["position"])
           for r in jobs.assign_batches_compat(spark, folder).collect()}
    assert got == want


def test_bulk_lines_round_trip_to_documents(spark, folder):
    docs = {(r["doc_type"], r["name"], r["applicationId"], r["seq"]): r
            for r in jobs.all_documents(spark, folder).collect()}
    bulk = jobs.to_bulk(spark, folder).collect()
    assert len(bulk) == len(docs)
    for row in bulk:
        doc = docs[(row["doc_type"], row["name"], row["applicationId"], row["seq"])]
        body = json.loads(row["document"])
        key = row["name"] if row["doc_type"] == "spark_event" else row["doc_type"]
        assert body[key] == (json.loads(doc["payload"]) if doc["payload"] is not None else None)
        for field in ("hostName", "applicationName", "applicationId", "executorId"):
            assert body[field] == doc[field]
        action = json.loads(row["action"])
        assert action == ({"index": {}} if row["doc_type"] == "spark_event" else {"index": {"_type": row["doc_type"]}})


def test_bulk_files_hold_every_event_document_once(spark, folder):
    out = tempfile.mkdtemp(prefix="bulk-test-")
    statuses = jobs.event_log_to_bulk_files(spark, folder, out=out).collect()
    seen = Counter()
    for row in statuses:
        assert row["status"] == "written"
        (path,) = glob.glob(f"{out}/endpoint={quote(row['endpoint'], safe='')}/batch_id={row['batch_id']}/part-*")
        with open(path, encoding="utf-8") as handle:
            body = handle.read()
        assert body == row["body"]
        lines = body.splitlines()
        assert len(lines) == 2 * row["docs"]
        for action, document in zip(lines[::2], lines[1::2]):
            assert json.loads(action) == {"index": {}}
            doc = json.loads(document)
            seen[(doc["applicationId"], json.dumps(doc, sort_keys=True))] += 1
    docs = jobs.event_documents(spark, folder).count()
    assert sum(seen.values()) == docs and max(seen.values()) == 1
    assert len({r["batch_id"] for r in statuses}) == len(statuses)


def test_field_mappings_match_a_direct_walk(spark, folder):
    counts = Counter()
    for row in jobs.to_bulk(spark, folder).select("doc_type", "document").collect():
        found = set()
        _walk("", json.loads(row["document"]), found)
        for path, kind in found:
            counts[(row["doc_type"], path, kind)] += 1
    got = {(r["doc_type"], r["path"], r["index_type"]): r["docs"] for r in jobs.field_mappings(spark, folder).collect()}
    assert got == dict(counts)
    assert all(kind == "date" for (_, path, kind) in got if path == "timestamp")


def test_sketched_quantiles_stay_within_rank_bound(spark, folder):
    raw = tables.metric_updates(spark, folder).dropDuplicates(["seq"]).where(
        "kind in ('histogram', 'timer') and value is not null and ts < '2026-03-02 06:00:00'").toPandas()
    for row in jobs.sampled_histogram_quantiles(spark, folder).collect():
        scale = 1e6 if row["kind"] == "timer" else 1.0
        values = np.sort(raw[(raw["name"] == row["name"]) & (raw["kind"] == row["kind"])]["value"].to_numpy() / scale)
        assert row["count"] == len(values)
        for label, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = row[label]
            assert np.isclose(values, v, rtol=1e-12).any()
            assert (values < v * (1 - 1e-12)).mean() <= q + 0.01 and (values <= v * (1 + 1e-12)).mean() >= q - 0.01


def test_index_write_appends_and_keeps_rows(spark, folder):
    out = tempfile.mkdtemp(prefix="index-test-") + "/index"
    first = jobs.event_log_to_index(spark, folder, out=out).count()
    total = jobs.metric_csv_to_index(spark, folder, out=out).count()
    assert total == first + jobs.csv_documents(spark, folder).count()


def test_metric_payloads_carry_report_values(spark, folder):
    from telemetron.operators.documents import PAYLOAD_KEYS

    report = {r["name"]: r for r in jobs.metric_report(spark, folder).collect()}
    docs = jobs.metric_documents(spark, folder).collect()
    assert len(docs) == len(report)
    expected_keys = {
        "histogram": ["count", "min", "max", "mean", "stddev", "p50", "p75", "p95", "p98", "p99", "p999"],
        "meter": ["count", "mean_rate", "m1_rate", "m5_rate", "m15_rate"],
        "timer": ["count", "min", "max", "mean", "stddev", "p50", "p75", "p95", "p98", "p99", "p999",
                  "mean_rate", "m1_rate", "m5_rate", "m15_rate"]}
    for doc in docs:
        row = report[doc["name"]]
        payload = json.loads(doc["payload"])
        if row["kind"] == "gauge":
            text = row["gauge"]
            try:
                want = json.loads(text) if text is not None else None
            except ValueError:
                want = text
            assert payload == want
        elif row["kind"] == "counter":
            assert payload == row["count"]
        else:
            assert list(payload) == [PAYLOAD_KEYS[c] for c in expected_keys[row["kind"]]]
            for column in expected_keys[row["kind"]]:
                assert payload[PAYLOAD_KEYS[column]] == pytest.approx(row[column], rel=1e-12)
        assert doc["doc_type"].endswith(row["name"].split(".", 2)[-1].replace(".", "_")) or "." not in row["name"]


def test_metric_bulk_bodies_follow_report_order(spark, folder):
    report = jobs.metric_report(spark, folder).collect()
    out = tempfile.mkdtemp(prefix="metric-bulk-")
    batches = jobs.metric_updates_report_to_bulk_files(spark, folder, out=out).collect()
    assert sum(b["docs"] for b in batches) == len(report)
    position = {r["name"]: r["position"] for r in report}
    by_key = {}
    for doc in jobs.metric_documents(spark, folder).collect():
        by_key.setdefault((doc["applicationId"], doc["executorId"], doc["doc_type"]), []).append(position[doc["name"]])
    for batch in batches:
        lines = batch["body"].splitlines()
        names = []
        for action, document in zip(lines[::2], lines[1::2]):
            kind_key = json.loads(action)["index"]["_type"]
            doc = json.loads(document)
            assert kind_key in doc
            names.append((doc["applicationId"], doc["executorId"], kind_key))
        assert len(names) == batch["docs"]
        # Keys shared by colliding names are ambiguous; every other document must follow
        # the report's position order within its process.
        ordered = [by_key[k][0] for k in names if len(by_key[k]) == 1]
        assert ordered == sorted(ordered)
