"""The on-disk readers on telemetry a real Spark job wrote (event logs and CSV metrics sink)."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from telemetron.operators import events as ev
from telemetron.sources import event_log as el


@pytest.fixture(scope="module")
def real_telemetry():
    root = tempfile.mkdtemp(prefix="real-telemetry-")
    logs, csv = os.path.join(root, "logs"), os.path.join(root, "csv")
    os.makedirs(logs)
    os.makedirs(csv)
    script = os.path.join(os.path.dirname(__file__), "make_real_telemetry.py")
    subprocess.run([sys.executable, script, logs, csv], check=True, timeout=300,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    return logs, csv


def test_event_log_files_read_back(spark, real_telemetry):
    logs, _ = real_telemetry
    lines = el.read_event_log_files(spark, logs)
    events = el.parsed_events(lines)
    types = {r["event_type"] for r in events.select("event_type").distinct().collect()}
    assert {"SparkListenerApplicationStart", "SparkListenerJobStart", "SparkListenerTaskEnd",
            "SparkListenerApplicationEnd"} <= types
    assert el.event_log_rejects(lines).count() == 0
    seqs = [r["seq"] for r in events.orderBy("seq").select("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))
    context = ev.build_app_context(events).where("executorId = 'driver'").first()
    assert context["applicationId"].startswith("local-") and context["hostName"]
    docs = ev.event_documents(events, ev.build_app_context(events))
    assert docs.where(F.col("timestamp").isNull()).count() == 0
