"""Application context on small made-up event logs."""

import json

from telemetron.operators import events as ev
from telemetron.sources import event_log as el


def _line(event, **fields):
    return json.dumps({"Event": "SparkListener" + event, **fields})


def test_context_and_fallbacks(spark):
    # Made-up logs: "a" has the usual header, "b" never logged its start and ends cut off.
    rows = [
        ("eventlog_v2_a/events_1_a", 0, _line("LogStart", **{"Spark Version": "4.1.2"})),
        ("eventlog_v2_a/events_1_a", 1, _line("BlockManagerAdded", Timestamp=1000,
                                              **{"Block Manager ID": {"Executor ID": "driver", "Host": "d"}})),
        ("eventlog_v2_a/events_1_a", 2, _line("EnvironmentUpdate", **{"Spark Properties": [["spark.driver.host", "d"]]})),
        ("eventlog_v2_a/events_1_a", 3, _line("ApplicationStart", Timestamp=2000, **{"App ID": "app-a", "App Name": "A"})),
        ("eventlog_v2_a/events_2_a", 0, _line("ExecutorAdded", Timestamp=3000, **{"Executor ID": "1",
                                              "Executor Info": {"Host": "h1"}})),
        ("eventlog_v2_a/events_2_a", 1, _line("StageSubmitted", **{"Stage Info": {"Stage ID": 0}})),
        ("eventlog_v2_b/events_1_b", 0, _line("JobStart", **{"Job ID": 0, "Submission Time": 5000,
                                                             "Properties": {"a.b": "c"}})),
        ("eventlog_v2_b/events_1_b", 1, '{"Event":"SparkListenerJobEnd","Job ID":0,"Compl'),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    events = el.parsed_events(lines)
    context = {(r["log_id"], r["executorId"]): r for r in ev.build_app_context(events).collect()}
    assert context[("a", "driver")]["applicationId"] == "app-a"
    assert context[("a", "driver")]["hostName"] == "d"
    assert context[("a", "1")]["hostName"] == "h1"
    assert (context[("b", "driver")]["applicationId"], context[("b", "driver")]["applicationName"]) == ("b", "")
    docs = {(r["applicationId"], r["seq"]): r for r in ev.event_documents(events, ev.build_app_context(events)).collect()}
    # Logged before its application started, the block manager still carries the identity.
    assert docs[("app-a", 2)]["applicationName"] == "A"
    # The stage without its own time takes the latest earlier event time of its log.
    assert docs[("app-a", 6)]["timestamp"].timestamp() * 1000 == 3000
    assert "Properties" not in json.loads(docs[("b", 1)]["payload"])
    rejects = el.event_log_rejects(lines).collect()
    assert [(r["log_id"], r["seq"]) for r in rejects] == [("b", 2)]
