"""Inputs that ordinary clusters produce now and then; all rows here are made up for the test."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from telemetron.functions.timefmt import document_timestamp, document_timestamp_week_year, utc_date
from telemetron.operators.events import build_app_context
from telemetron.functions.jsontext import json_value_or_string
from telemetron.operators.metrics import value_distribution
from telemetron.plans import jobs
from telemetron.sources.event_log import parsed_events


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    moments = [0, 1_772_409_599_999_999, 1_772_409_600_000_000, 1_741_501_800_123_456, 1_735_689_599_999_000, -1, None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = F.timestamp_micros("us")
        rows = spark.createDataFrame([(m,) for m in moments], "us long").select(
            "us", document_timestamp(ts).alias("text"), utc_date(ts).cast("string").alias("date"),
            document_timestamp_week_year(ts).alias("week")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for row in rows:
        if row["us"] is None:
            assert row["text"] is row["date"] is row["week"] is None
            continue
        moment = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=row["us"])
        text = moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}+0000"
        saturday = moment + timedelta(days=(5 - moment.weekday()) % 7)
        assert (row["text"], row["date"], row["week"]) == (text, text[:10], f"{saturday.year}{text[4:]}")


def test_local_mode_log_has_one_driver(spark):
    events = [{"Event": "SparkListenerApplicationStart", "App ID": "local-1", "App Name": "x"},
              {"Event": "SparkListenerExecutorAdded", "Executor ID": "driver", "Executor Info": {"Host": "h"}},
              {"Event": "SparkListenerExecutorAdded", "Executor ID": "1", "Executor Info": {"Host": "h"}}]
    lines = spark.createDataFrame([("eventlog_v2_local-1/events_1_local-1.zstd", i, json.dumps(e))
                                   for i, e in enumerate(events)], "path string, line_no long, line string")
    context = build_app_context(parsed_events(lines)).collect()
    assert sorted(r["executorId"] for r in context) == ["1", "driver"]


def test_decayed_summary_of_a_series_idle_for_a_week(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [("idle", v, start + timedelta(seconds=v)) for v in range(1, 4)] + [("live", 7, start + timedelta(days=7))]
    values = spark.createDataFrame(rows, "name string, value long, ts timestamp")
    found = {r["name"]: r for r in value_distribution(values, ["name"], decay=0.015).collect()}
    assert 2 < found["idle"]["mean"] < 2.1 and found["idle"]["count"] == 3 and found["live"]["mean"] == 7


def test_gauge_text_stays_on_one_line(spark):
    texts = ['{\n "a": 1,\r\n "b": "x\\ny"}', "up\u2028down\nand [on]", "NaN", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", json_value_or_string(F.col("t")).alias("json")).orderBy("i").collect()
    assert all("\n" not in r["json"] for r in found)
    assert [json.loads(r["json"]) for r in found] == [{"a": 1, "b": "x\ny"}, texts[1], "NaN", None]


def test_an_event_that_repeats_a_key_is_read(spark):
    lines = spark.createDataFrame([("eventlog_v2_a/events_1_a.zstd", 0, '{"Event":"X","a":1,"a":2}')],
                                  "path string, line_no long, line string")
    assert parsed_events(lines).count() == 1


def test_jobs_keep_bad_lines(spark, tmp_path):
    lines = ["t,count", "1772409600,5", "1772409610,x", "1772409620,6,7", "17724096"]
    spark.createDataFrame([("a.1.x.csv", i, line) for i, line in enumerate(lines)],
                          "file_name string, line_no long, line string").write.parquet(str(tmp_path / "metric_csv.parquet"))
    spark.createDataFrame([("a", "1", "h", "n", 1, datetime(2026, 3, 2))],
                          "application_id string, executor_id string, host_name string, application_name string, "
                          "cores int, registered_at timestamp").write.parquet(str(tmp_path / "executor_inventory.parquet"))
    documents = jobs.metric_csv_to_index(spark, str(tmp_path), str(tmp_path / "index"), str(tmp_path / "rejects")).collect()
    assert [(r["seq"], r["payload"], r["hostName"]) for r in documents] == [(1, "5", "h")]
    bad = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert {r["line_no"]: r["reason"] for r in bad} == {2: "unparseable", 3: "field_count", 4: "field_count"}
