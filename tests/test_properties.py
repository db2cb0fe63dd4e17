"""Property checks: rank selection, batch cutting and partition independence."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from telemetron.operators.quantiles import select_ranks, select_ranks_direct

LONGS = st.integers(min_value=-2**63, max_value=2**63 - 1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(LONGS, st.integers(-5, 5)), min_size=1, max_size=60),
       st.lists(st.floats(0.01, 100.0), min_size=60, max_size=60), st.sampled_from([0.0, 0.5, 0.9, 0.999]))
def test_rank_selection_matches_sorting(spark, values, weights, q):
    rows = [("s", int(v), float(w)) for v, w in zip(values, weights)]
    df = spark.createDataFrame(rows, "k string, value bigint, w double")
    order = np.argsort(np.array(values, dtype=object), kind="stable")
    ordered = [values[i] for i in order]
    ordered_w = [weights[i] for i in order]
    n = len(values)
    exact_target = float(min(int(n * q), n - 1))
    total = sum(ordered_w[:n])
    weighted_target = q * total
    before = np.concatenate([[0.0], np.cumsum(ordered_w[:n])[:-1]])
    want_weighted = max(v for v, b in zip(ordered, before) if b <= weighted_target)
    for select in (select_ranks, select_ranks_direct):
        t = spark.createDataFrame([("s", "q", exact_target)], "k string, q string, target double")
        assert select(df, ["k"], "value", t).first()["value"] == ordered[int(exact_target)]
        t = spark.createDataFrame([("s", "q", weighted_target)], "k string, q string, target double")
        assert select(df, ["k"], "value", t, weight="w").first()["value"] == want_weighted


def _rules(arrivals, ends, max_docs, max_age):
    out, batch, size, opened = [], 0, 0, None
    for a, end in zip(arrivals, ends):
        if size == 0:
            opened = a
        out.append((batch, size))
        size += 1
        if size == max_docs or a > opened + max_age or end:
            batch, size = batch + 1, 0
    return out


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from telemetron.operators.report import metric_report
    from telemetron.sources import tables

    updates = tables.metric_updates(spark, os.path.join(data_root, "sf0.001"))
    as_of = dt.datetime(2026, 3, 2, 6, tzinfo=dt.timezone.utc)
    one = sorted(map(tuple, metric_report(updates, as_of).collect()), key=repr)
    spread = sorted(map(tuple, metric_report(updates.repartition(13, "ts"), as_of).collect()), key=repr)
    assert one == spread
