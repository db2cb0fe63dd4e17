"""What keeps jobs within memory and disk on large tables."""

import os
import tempfile

import pyarrow.parquet as pq
from telemetron.operators.updates import counted_updates


def test_updates_are_not_sorted_before_they_are_shuffled(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="scale-test-"), "updates")
    spark.range(20).selectExpr("id div 2 as seq", "timestamp_seconds(id div 2) as ts", "'a.1.b' as name",
                               "'gauge' as kind", "1L as value", "'x' as gauge").write.parquet(path)
    counted = counted_updates(spark.read.parquet(path))
    assert sorted(r["seq"] for r in counted.collect()) == list(range(10))
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("REPARTITION_BY_COL"):]
    assert "Aggregate" not in below
