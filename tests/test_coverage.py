"""Readers and their quarantine together account for every input line exactly once."""

import os
from collections import Counter

import pytest

from telemetron.sources import event_log as el
from telemetron.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_lines_are_events_or_rejects(spark, data_root, folder):
    lines = tables.event_log_lines(spark, os.path.join(data_root, folder))
    events = Counter((r["log_id"], r["seq"]) for r in el.read_event_log(lines).select("log_id", "seq").collect())
    rejects = Counter((r["log_id"], r["seq"]) for r in el.event_log_rejects(lines).select("log_id", "seq").collect())
    assert not set(events) & set(rejects)
    assert max(list(events.values()) + list(rejects.values())) == 1
    assert sum(events.values()) + sum(rejects.values()) == lines.count()
