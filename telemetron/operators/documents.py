"""Uniform index documents and their bulk-request rendering.

A document is five envelope fields -- ``timestamp, hostName, applicationName,
applicationId, executorId`` -- plus one member whose key is data: the flattened metric
name for metrics, the event label for events.  Documents stay long (one row each) until
they are rendered as text; a column per metric would not scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.jsontext import json_string, json_value_or_string
from telemetron.functions.names import ENVELOPE_FIELDS, document_key, name_parts
from telemetron.functions.timefmt import document_timestamp, utc_date
from telemetron.operators.events import DOCUMENT_COLUMNS, EVENT_DOC_TYPE
from telemetron.operators.joins import join_checked
from telemetron.session import ensure_python_workers_import

#: Report columns and the JSON keys they are written under, in the reporter's order.
PAYLOAD_KEYS = {
    "count": "count", "min": "min", "max": "max", "mean": "mean", "stddev": "stddev",
    "p50": "median", "p75": "75th percentile", "p95": "95th percentile", "p98": "98th percentile",
    "p99": "99th percentile", "p999": "999th percentile",
    "mean_rate": "mean rate", "m1_rate": "1-minute rate", "m5_rate": "5-minute rate", "m15_rate": "15-minute rate",
}
_HISTOGRAM = ("count", "min", "max", "mean", "stddev", "p50", "p75", "p95", "p98", "p99", "p999")
_METER = ("count", "mean_rate", "m1_rate", "m5_rate", "m15_rate")
_TIMER = _HISTOGRAM + _METER[1:]
INDEX_COLUMNS = DOCUMENT_COLUMNS + ("date",)


def _object(columns) -> Column:
    return F.to_json(F.struct(*[F.col(c).alias(PAYLOAD_KEYS[c]) for c in columns]))


def metric_payload() -> Column:
    """JSON text of a report or snapshot row's value, by kind.

    Gauges: the reading if it is valid JSON, other text as a JSON string, null as null.
    Counters: the count.  Others: an object of the kind's non-null statistics.
    """
    kind = F.col("kind")
    return (F.when(kind == "gauge", json_value_or_string(F.col("gauge")))
            .when(kind == "counter", F.col("count").cast("string"))
            .when(kind == "histogram", _object(_HISTOGRAM))
            .when(kind == "meter", _object(_METER))
            .when(kind == "timer", _object(_TIMER)))


def metric_documents(report: DataFrame, names: DataFrame, seq: Column | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents of report (or snapshot) rows.

    ``names`` is :func:`telemetron.operators.context.metrics_with_host` output; the join is
    on the raw name, one small row per series.  ``seq`` defaults to null (a report row is
    not a delivered event).  ``keep`` names report columns to carry along.
    """
    context = names.select("name", "hostName", "applicationName", "applicationId", "executorId", "metric")
    joined = report.join(context, "name", "left")
    app, executor, metric = name_parts(F.col("name"))
    return joined.select(
        F.col("timestamp"), "hostName", "applicationName",
        F.coalesce(F.col("applicationId"), app).alias("applicationId"),
        F.coalesce(F.col("executorId"), executor).alias("executorId"),
        document_key(F.coalesce(F.col("metric"), metric)).alias("doc_type"), "name",
        (seq if seq is not None else F.lit(None)).cast("bigint").alias("seq"),
        metric_payload().alias("payload"), *keep)


def metric_documents_with_hosts(report: DataFrame, hosts: DataFrame, seq: Column | None = None,
                                keep: tuple[str, ...] = (), timestamp_field: str = "timestamp") -> DataFrame:
    """:func:`metric_documents` joining the resolved inventory directly on the name's ids.

    ``timestamp_field`` is the time member that ``to_bulk`` will write, which no metric may take.

    Works for streams too (a stream-static join): ``hosts`` is ``executor_hosts`` output.
    """
    app, executor, metric = name_parts(F.col("name"))
    context = hosts.select(F.col("application_id").alias("applicationId"), F.col("executor_id").alias("executorId"),
                           F.col("host_name").alias("hostName"), F.col("application_name").alias("applicationName"))
    with_ids = report.withColumns({"applicationId": app, "executorId": executor, "metric": metric})
    joined = join_checked(with_ids, context, ["applicationId", "executorId"])
    return joined.select(
        F.col("timestamp"), "hostName", "applicationName", "applicationId", "executorId",
        document_key(F.col("metric"), timestamp_field).alias("doc_type"), "name",
        (seq if seq is not None else F.lit(None)).cast("bigint").alias("seq"),
        metric_payload().alias("payload"), *keep)


def to_bulk(docs: DataFrame, typed: bool = True, keep: tuple[str, ...] = (),
            timestamp_field: str = "timestamp") -> DataFrame:
    """Action line and document line of every document.

    Metric actions name the document type (``{"index":{"_type":...}}``) unless ``typed`` is
    false; event actions never do, their type being in the request path.  The document is
    the envelope -- nulls written as null -- plus the payload under the metric key or label.
    ``keep`` names document columns to carry along (for batching); ``timestamp_field``
    renames the envelope's time member.
    """
    is_event = F.col("doc_type") == EVENT_DOC_TYPE
    typed_action = F.to_json(F.struct(F.struct(F.col("doc_type").alias("_type")).alias("index")))
    action = F.when(is_event | F.lit(not typed), F.lit('{"index":{}}')).otherwise(typed_action)
    envelope = F.to_json(F.struct(document_timestamp(F.col("timestamp")).alias(timestamp_field),
                                  *[F.col(c) for c in ENVELOPE_FIELDS[1:]]), {"ignoreNullFields": "false"})
    key = F.when(is_event, F.col("name")).otherwise(F.col("doc_type"))
    document = F.concat(F.expr("substring(_env, 1, length(_env) - 1)"), F.lit(","), json_string(key), F.lit(":"),
                        F.coalesce(F.col("payload"), F.lit("null")), F.lit("}"))
    return (docs.withColumn("_env", envelope)
            .select("doc_type", "name", "applicationId", "seq", action.alias("action"), document.alias("document"),
                    *keep))


def with_date(docs: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of ``timestamp`` (null for a null timestamp)."""
    return docs.withColumn("date", utc_date(F.col("timestamp")))


def document_volume_by_day(index: DataFrame) -> DataFrame:
    """Documents per UTC day, application and document type, for capacity planning."""
    return index.groupBy("date", "applicationId", "doc_type").agg(F.count(F.lit(1)).alias("docs"))


def _index_type(value) -> str | None:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "long"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "keyword"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return None


def _walk(prefix: str, obj: dict, found: set) -> None:
    for key, value in obj.items():
        path = f"{prefix}.{key}" if prefix else key
        kind = "date" if key == "timestamp" and value is not None else _index_type(value)
        if kind is None:
            continue
        found.add((path, kind))
        if isinstance(value, dict):
            _walk(path, value, found)


def _mapping_counts(frames):
    import json
    from collections import Counter

    import pandas as pd
    for frame in frames:
        counts: Counter = Counter()
        for doc_type, text in zip(frame["doc_type"], frame["document"]):
            found: set = set()
            try:
                obj = json.loads(text)
            except (TypeError, ValueError):
                continue
            if isinstance(obj, dict):
                _walk("", obj, found)
            for path, kind in found:
                counts[(doc_type, path, kind)] += 1
        if counts:
            yield pd.DataFrame([(d, p, k, n) for (d, p, k), n in counts.items()],
                               columns=["doc_type", "path", "index_type", "docs"])


def field_mappings(bulk: DataFrame) -> DataFrame:
    """Every field path of the rendered documents with the type an index gives it.

    A member named ``timestamp`` is a date; other strings are exact-match keywords (never
    guessed as dates); integers are longs, other numbers doubles; booleans, objects and
    arrays keep their kind; nulls are skipped; arrays are not entered.  Each task counts
    the paths of its documents before anything is shuffled, so only (type, path, kind)
    counts cross the network.
    """
    ensure_python_workers_import(bulk.sparkSession)
    counted = bulk.select("doc_type", "document").mapInPandas(
        _mapping_counts, "doc_type string, path string, index_type string, docs bigint")
    return counted.groupBy("doc_type", "path", "index_type").agg(F.sum("docs").alias("docs"))
