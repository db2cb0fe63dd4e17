"""Bulk bodies written to files and read back."""

import json
import os
import tempfile
from collections import Counter

from telemetron.plans import jobs


def _key(row):
    payload = None if row["payload"] is None else json.loads(row["payload"])
    name = row["name"] if row["doc_type"] == "spark_event" else row["doc_type"]
    return (*(row[c] for c in ("timestamp", "hostName", "applicationName", "applicationId", "executorId", "doc_type", "date")),
            name, json.dumps(payload, sort_keys=True))


def test_restored_table_equals_the_written_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    bodies = tempfile.mkdtemp(prefix="bodies-") + "/archive"
    jobs.write_bulk_files(spark, folder, out=bodies)
    restored = jobs.restore_index(spark, bodies)
    assert restored.where("seq is not null").isEmpty()
    assert Counter(map(_key, restored.collect())) == Counter(map(_key, jobs.write_index(spark, folder).collect()))
